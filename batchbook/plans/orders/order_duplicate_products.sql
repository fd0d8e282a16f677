SELECT batch_id, company, category, reference_1, year_week, currency, reference_2, product,
    item_type, count(*) AS n_rows, sum(coalesce(product_qty, 0))::DECIMAL(28, 6) AS total_qty,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM order_cells
WHERE product IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
