SELECT batch_id, s.name AS order_name, c.currency AS new_currency, s.currency AS stored_currency,
    count(*) AS n_cells
FROM order_cells c
JOIN sales_orders s USING (company, category, reference_1, year_week, reference_2)
JOIN import_batches b USING (batch_id)
WHERE s.customer = b.customer AND s.currency <> c.currency
GROUP BY ALL
