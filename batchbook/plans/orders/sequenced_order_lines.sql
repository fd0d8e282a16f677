-- Each cell with its place in its order, its product's own price list and the first one so far.
WITH own AS (
    SELECT parent AS product, company, min(nullif(default_price_list, '')) AS own_list
    FROM child_rows
    WHERE parenttype = 'Item' AND parentfield = 'item_defaults'
        AND parent IN (SELECT name FROM products)
    GROUP BY ALL
)
SELECT *, row_number() OVER so_far AS idx, first_value(own_list IGNORE NULLS) OVER so_far AS first_list
FROM order_cells LEFT JOIN own USING (product, company)
WINDOW so_far AS (
    PARTITION BY batch_id, company, category, reference_1, year_week, currency, reference_2
    ORDER BY product NULLS FIRST, row_no, cell_id ROWS UNBOUNDED PRECEDING
)
