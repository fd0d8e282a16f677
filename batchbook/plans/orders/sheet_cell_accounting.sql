WITH cells AS (
    SELECT batch_id, row_no, qty_number, CASE
        WHEN coalesce(product, '') = '' THEN 'no_product'
        WHEN coalesce(qty, '') = '' THEN 'blank'
        WHEN qty_number IS NULL THEN 'bad'
        WHEN qty_number < 1 THEN 'below_one'
        ELSE 'kept' END AS fate
    FROM {{order_sheet_cells}}
)
SELECT batch_id, count(DISTINCT row_no) AS n_rows, count(fate) AS n_cells,
    count(*) FILTER (fate = 'no_product') AS n_no_product,
    count(*) FILTER (fate = 'blank') AS n_blank,
    count(*) FILTER (fate = 'bad') AS n_bad,
    count(*) FILTER (fate = 'below_one') AS n_below_one,
    count(*) FILTER (fate = 'kept') AS n_kept,
    sum(if(fate = 'kept', qty_number, 0))::DECIMAL(28, 6) AS kept_qty
FROM order_sheets LEFT JOIN cells USING (batch_id, row_no)
GROUP BY batch_id
