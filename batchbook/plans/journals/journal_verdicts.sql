WITH balance AS {{journal_balance_check}},
failures AS (
    SELECT batch_id, unnest([
        CASE WHEN n_headers <> 1 THEN 'header_count' END,
        CASE WHEN NOT matches_batch THEN 'header_mismatch' END,
        CASE WHEN NOT series_ok THEN 'series' END,
        CASE WHEN NOT book_ok THEN 'finance_book' END,
        CASE WHEN n_headers = 1 AND fiscal_year IS NULL THEN 'fiscal_year' END,
        CASE WHEN NOT totals_ok THEN 'header_totals' END,
        CASE WHEN n_headers = 1 AND NOT control_ok THEN 'control_total' END,
        CASE WHEN NOT balanced THEN 'unbalanced' END
    ]) AS rule
    FROM {{journal_header_resolution}} JOIN balance USING (batch_id)
    UNION SELECT batch_id, rule FROM {{journal_unknown_references}}
    UNION SELECT batch_id, 'account_side' FROM {{account_side_violations}}
    UNION SELECT batch_id, if(rule = 'equal_sides', rule, 'line_name')
        FROM {{journal_line_violations}}
), listed AS (
    SELECT batch_id, string_agg(rule, ',' ORDER BY rule) AS rules FROM failures GROUP BY batch_id
)
SELECT batch_id, coalesce(balance.n_lines, 0) AS n_lines,
    balance.n_lines IS NOT NULL AND rules IS NULL AS accepted,
    if(balance.n_lines IS NULL, 'no_lines', coalesce(rules, '')) AS failed_rules
FROM import_batches LEFT JOIN balance USING (batch_id) LEFT JOIN listed USING (batch_id)
WHERE import_type = 'qp_je'
