WITH rates AS {{current_list_rates}},
sold AS (
    SELECT parent AS product, company, coalesce(min(nullif(default_price_list, '')), 'Standard') AS list
    FROM child_rows JOIN products ON name = parent
    WHERE parenttype = 'Item' AND parentfield = 'item_defaults' AND company IS NOT NULL
    GROUP BY ALL
)
SELECT product, company, list AS price_list,
    CASE WHEN own.item_code IS NULL THEN 'no_rate'
        WHEN own.price_list_rate IS NULL THEN 'null_rate' ELSE 'zero_rate' END AS reason,
    standard.price_list_rate AS standard_rate
FROM sold
LEFT JOIN rates own ON own.item_code = product AND own.price_list = list
LEFT JOIN rates standard ON standard.item_code = product AND standard.price_list = 'Standard'
WHERE coalesce(own.price_list_rate, 0) = 0
