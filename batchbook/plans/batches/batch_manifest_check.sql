SELECT batch_id, 'no_file' AS rule, NULL AS value FROM import_batches
WHERE coalesce(import_file, '') = ''
UNION ALL
SELECT batch_id, 'no_company', NULL FROM import_batches WHERE coalesce(company, '') = ''
UNION ALL
SELECT batch_id, 'no_journal_type', NULL FROM import_batches
WHERE import_type = 'qp_je' AND coalesce(journal_type, '') = ''
UNION ALL
SELECT batch_id, 'extension', import_file FROM import_batches
WHERE import_file <> '' AND CASE import_type
    WHEN 'qp_je' THEN import_file NOT LIKE '%.csv'
    WHEN 'qp_tso' THEN import_file NOT LIKE '%.xlsx' AND import_file NOT LIKE '%.xls' END
UNION ALL
SELECT batch_id, 'import_type', import_type FROM import_batches
WHERE import_type NOT IN ('qp_je', 'qp_tso')
