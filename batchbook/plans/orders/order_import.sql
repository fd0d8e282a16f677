WITH order_cells AS MATERIALIZED {{accepted_sheet_cells}},
written AS (
    SELECT batch_id AS origin_process, company, category, reference_1, year_week, currency,
        reference_2, order_name, delivery_date, round(sum(qty::DECIMAL(38, 6) * rate), 2) AS value
    FROM {{imported_order_items}}
    GROUP BY ALL
), merged AS (
    SELECT u.*, w.order_name, w.delivery_date, w.value, v.last_reference_3
    FROM {{order_upsert}} u
    LEFT JOIN written w
        USING (origin_process, company, category, reference_1, year_week, currency, reference_2)
    LEFT JOIN (FROM {{waiting_order_versions}} WHERE turn = 1) v
        USING (company, customer, category, reference_1, year_week, currency, reference_2)
)
SELECT coalesce(stored_name, order_name) AS name, action, m.company, m.customer, m.year_week,
    if(action = 'inserted', m.delivery_date, s.delivery_date) AS delivery_date,
    if(action = 'inserted', last_reference_3, s.reference_3) AS reference_3,
    m.shipping_address_name, m.sync_status, m.is_updated, m.origin_process, n_items, total_qty,
    if(action = 'unchanged', s.value, m.value)::DECIMAL(38, 2) AS net_total, n_history
FROM merged m LEFT JOIN {{stored_order_values}} s ON s.name = m.stored_name
