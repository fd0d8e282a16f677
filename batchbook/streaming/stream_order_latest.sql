SELECT c.company, b.customer, category, reference_1, year_week, currency, reference_2, batch_id,
    count(*) AS n_items, sum(coalesce(product_qty, 0))::DECIMAL(28, 6) AS total_qty,
    count(*) OVER one_order AS n_versions
FROM order_cells c JOIN import_batches b USING (batch_id)
WHERE c.company || b.customer || category || reference_1 || year_week || currency || reference_2
    IS NOT NULL
GROUP BY c.company, b.customer, category, reference_1, year_week, currency, reference_2,
    batch_id, submitted_at
WINDOW one_order AS (
    PARTITION BY c.company, b.customer, category, reference_1, year_week, currency, reference_2
)
QUALIFY row_number() OVER (one_order ORDER BY submitted_at DESC, batch_id DESC) = 1
