WITH incoming AS (
    SELECT batch_id, c.company, category, reference_1, year_week, currency, reference_2,
        b.customer, count(*) AS n_cells
    FROM order_cells c JOIN import_batches b USING (batch_id)
    GROUP BY ALL
)
SELECT i.*, count(name) AS n_matches,
    CASE count(name) WHEN 0 THEN 'new' WHEN 1 THEN 'update' ELSE 'ambiguous' END AS outcome,
    CASE count(name) WHEN 1 THEN min(name) END AS order_name,
    CASE count(name) WHEN 1 THEN min(s.sync_status) END AS sync_status
FROM incoming i LEFT JOIN sales_orders s
    USING (company, customer, category, reference_1, year_week, currency, reference_2)
GROUP BY ALL
