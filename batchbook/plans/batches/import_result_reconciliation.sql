WITH traces AS (
    SELECT batch_id FROM import_batches
    UNION ALL BY NAME
    SELECT batch_id, voucher_no FROM ledger_entries
    UNION ALL BY NAME
    SELECT origin_process AS batch_id, name AS current_order, name AS any_order FROM sales_orders
    UNION ALL BY NAME
    SELECT unnest(process_history).origin_process AS batch_id, name AS any_order FROM sales_orders
), counts AS (
    SELECT batch_id, count(DISTINCT voucher_no) AS n_vouchers, count(voucher_no) AS n_ledger_rows,
        count(current_order) AS n_current_orders, count(DISTINCT any_order) AS n_orders
    FROM traces
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT batch_id, import_type, status, n_vouchers, n_ledger_rows, n_current_orders,
    n_orders - n_current_orders AS n_replaced_orders,
    CASE
        WHEN status IS NULL THEN 'unknown_job'
        WHEN (n_vouchers > 0 AND import_type <> 'qp_je')
            OR (n_orders > 0 AND import_type <> 'qp_tso') THEN 'wrong_kind'
        WHEN n_vouchers + n_orders > 0 AND status <> 'Completed' THEN 'unrecorded'
        WHEN n_vouchers + n_orders = 0 AND status = 'Completed' THEN 'no_output'
        WHEN n_vouchers > 1 THEN 'posted_twice'
        WHEN n_orders > 0 AND n_current_orders = 0 THEN 'overwritten'
        ELSE 'ok'
    END AS finding
FROM counts LEFT JOIN import_batches USING (batch_id)
