WITH weekly AS (
    SELECT company, item.item_code, date_trunc('week', delivery_date)::DATE AS week_start,
        sum(round(
            coalesce(item.qty, 0)::DECIMAL(38, 6) * coalesce(nullif(item.conversion_factor, 0), 1), 6
        )) AS stock_qty,
        count(DISTINCT name) AS n_orders, count(DISTINCT customer) AS n_customers
    FROM (SELECT *, unnest(items) AS item FROM sales_orders WHERE delivery_date IS NOT NULL)
    GROUP BY ALL
)
SELECT *, sum(stock_qty) OVER (
    PARTITION BY company, item_code ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING
) AS trailing_qty
FROM weekly
