WITH compared AS (
    SELECT cell_id, batch_id, product, price, price_list_rate AS list_rate, modified AS rate_modified
    FROM order_cells JOIN import_batches USING (batch_id)
    JOIN product_prices ON item_code = product AND price_list = 'Standard' AND modified <= submitted_at
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cell_id ORDER BY modified DESC, price_list_rate DESC NULLS LAST
    ) = 1
)
SELECT *, if(price < list_rate, 'low', 'high') AS direction, price::DOUBLE / list_rate::DOUBLE AS ratio
FROM compared
WHERE list_rate > 0
    AND (2 * price::DECIMAL(28, 6) < list_rate OR price > 2 * list_rate::DECIMAL(28, 6))
