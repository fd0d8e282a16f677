WITH latest AS (FROM {{waiting_order_versions}} WHERE turn = n_turns)
SELECT s.name AS stored_name, s.company, s.customer, s.category, s.reference_1, s.year_week,
    s.currency, s.reference_2, if(turn IS NULL, 'unchanged', 'updated') AS action,
    if(turn IS NOT NULL AND s.sync_status = 'sent', 'updated', s.sync_status) AS sync_status,
    s.is_updated OR turn IS NOT NULL AS is_updated,
    coalesce(batch_id, s.origin_process) AS origin_process,
    coalesce(latest_address, s.shipping_address_name) AS shipping_address_name,
    coalesce(v.n_items, len(items), 0) AS n_items,
    coalesce(v.total_qty, list_sum([item.qty FOR item IN items]), 0)::DECIMAL(28, 6) AS total_qty,
    coalesce(len(process_history), 0) + coalesce(turn, 0) AS n_history
FROM sales_orders s LEFT JOIN latest v ON v.stored_name = s.name
UNION ALL
SELECT NULL, company, customer, category, reference_1, year_week, currency, reference_2,
    'inserted', 'registered', turn > 1, batch_id, latest_address, n_items,
    total_qty::DECIMAL(28, 6), turn - 1
FROM latest
WHERE stored_name IS NULL
