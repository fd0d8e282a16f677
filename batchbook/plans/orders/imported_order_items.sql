-- The items of the orders that the waiting cells write, as they stand at the end.
SELECT coalesce(v.stored_name, n.name) AS order_name, idx, c.batch_id, e.item_code, e.item_type,
    qty, stock_uom, price_list_rate, rate, warehouse, delivery_date,
    company, category, reference_1, c.year_week, currency, reference_2
FROM (SELECT * EXCLUDE (customer) FROM order_cells) c
JOIN {{waiting_order_versions}} v
    USING (batch_id, company, category, reference_1, year_week, currency, reference_2)
LEFT JOIN (WITH setup_records AS {{setup_with_raised_counters}} FROM {{order_numbering}}) n
    USING (company, customer, category, reference_1, year_week, currency, reference_2)
JOIN {{order_line_pricing}} USING (cell_id)
JOIN {{order_line_enrichment}} e USING (cell_id)
JOIN {{order_period_check}} p ON p.batch_id = c.batch_id AND p.year_week = c.year_week
WHERE turn = n_turns
