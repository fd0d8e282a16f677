WITH versions AS (
    SELECT name, generate_subscripts(process_history, 1) AS version,
        unnest(process_history).origin_process AS origin, unnest(process_history).date AS valid_to,
        false AS is_current
    FROM sales_orders
    UNION ALL
    SELECT name, coalesce(len(process_history), 0) + 1, origin_process, NULL, true FROM sales_orders
)
SELECT name AS order_name, version, origin AS origin_process,
    lag(valid_to) OVER (PARTITION BY name ORDER BY version) AS valid_from,
    valid_to, is_current, submitted_by
FROM versions LEFT JOIN import_batches ON batch_id = origin
