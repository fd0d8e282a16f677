WITH staged AS (
    SELECT 'journal_lines' AS source, batch_id FROM journal_lines
    UNION ALL
    SELECT 'order_cells', batch_id FROM order_cells
), judged AS (
    SELECT source, batch_id,
        CASE
            WHEN status IS NULL THEN 'deleted'
            WHEN status = 'Completed' THEN 'completed'
            WHEN batch_id IN (SELECT batch_id FROM import_files)
                OR (source = 'order_cells' AND batch_id IN (SELECT batch_id FROM order_sheets))
                THEN 'superseded'
        END AS reason
    FROM staged LEFT JOIN import_batches USING (batch_id)
)
SELECT source, batch_id, reason, count(*) AS rows_before,
    count(*) FILTER (reason IS NULL) AS rows_after
FROM judged
GROUP BY ALL
