WITH mentions AS (
    SELECT batch_id, submitted_at, b.customer, label AS year_week,
        coalesce(nullif(nullif(c.company, ''), 'None'), b.company) AS company,
        nullif(nullif(c.category, ''), 'None') AS category,
        nullif(nullif(c.reference_1, ''), 'None') AS reference_1,
        nullif(nullif(c.currency, ''), 'None') AS currency,
        coalesce(nullif(c.reference_2, 'None'), '') AS reference_2,
        count(*) AS n_cells,
        count(*) FILTER (
            regexp_full_match(qty, pattern) AND TRY_CAST(split_part(qty, '.', 1) AS BIGINT) >= 1
        ) AS n_ordered
    FROM {{order_sheet_cells}} c JOIN import_batches b USING (batch_id)
    WHERE import_type = 'qp_tso' AND status <> 'Completed' AND product <> ''
    GROUP BY ALL
)
SELECT name AS order_name, batch_id, sync_status, n_cells,
    coalesce(list_sum([item.qty FOR item IN items]), 0)::DECIMAL(28, 6) AS stored_qty
FROM sales_orders
JOIN mentions USING (company, customer, category, reference_1, year_week, currency, reference_2)
WHERE sync_status IS DISTINCT FROM 'closed'
QUALIFY row_number() OVER (PARTITION BY name ORDER BY submitted_at DESC, batch_id DESC) = 1
    AND n_ordered = 0
