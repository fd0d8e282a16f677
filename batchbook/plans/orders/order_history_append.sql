SELECT name AS order_name, generate_subscripts(process_history, 1) AS position,
    unnest(process_history).date AS changed_at,
    unnest(process_history).origin_process AS origin_process, NULL::BIGINT AS replaced_by
FROM sales_orders
UNION ALL
SELECT name, coalesce(len(process_history), 0) + turn, submitted_at,
    lag(batch_id, 1, origin_process) OVER (PARTITION BY name ORDER BY turn), batch_id
FROM {{waiting_order_versions}} JOIN sales_orders ON name = stored_name
