SELECT cell_id, batch_id, status, submitted_by, row_no, product, year_week, product_qty
FROM order_cells JOIN import_batches USING (batch_id)
WHERE import_type = 'qp_tso' AND status IN ('Failed', 'Active')
