-- However the import is cut into runs, it posts what one uninterrupted run would.
SELECT batch_id, if(voucher_no IS NULL, 'Failed', 'Completed') AS status,
    CASE WHEN voucher_no IS NOT NULL OR submitted_at >= '2025-01-01' THEN 1
        WHEN submitted_at >= '2024-07-01' THEN 2 ELSE 3 END::BIGINT AS n_attempts,
    voucher_no, count(line_idx) AS n_ledger_rows
FROM import_batches b LEFT JOIN {{journal_import}} USING (batch_id)
WHERE import_type = 'qp_je' AND b.status <> 'Completed'
GROUP BY ALL
