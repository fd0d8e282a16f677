-- One row per waiting batch and order that it would write, numbered in turn per order.
WITH versions AS (
    SELECT batch_id, submitted_at, c.company, b.customer, category, reference_1, year_week,
        currency, reference_2, count(*) AS n_items, sum(coalesce(product_qty, 0)) AS total_qty,
        first(shipping_address ORDER BY product NULLS FIRST, row_no, cell_id)
            FILTER (shipping_address <> '') AS address,
        last(reference_3 ORDER BY product NULLS FIRST, row_no, cell_id) AS last_reference_3
    FROM order_cells c JOIN import_batches b USING (batch_id)
    WHERE import_type = 'qp_tso' AND status <> 'Completed'
        AND c.company || b.customer || category || reference_1 || year_week || currency
            || reference_2 IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT company, customer, category, reference_1, year_week, currency, reference_2,
        min(name) AS stored_name, count(*) AS n_stored
    FROM sales_orders
    GROUP BY ALL
)
SELECT *, row_number() OVER (one_order ORDER BY submitted_at, batch_id) AS turn,
    count(*) OVER one_order AS n_turns,
    last_value(address IGNORE NULLS) OVER (one_order ORDER BY submitted_at, batch_id)
        AS latest_address
FROM versions LEFT JOIN stored
    USING (company, customer, category, reference_1, year_week, currency, reference_2)
WHERE coalesce(n_stored, 0) <= 1
WINDOW one_order AS (
    PARTITION BY company, customer, category, reference_1, year_week, currency, reference_2
)
