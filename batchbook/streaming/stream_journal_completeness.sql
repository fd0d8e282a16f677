SELECT batch_id, count(*) AS n_lines, count(c.name) AS n_headers,
    sum(coalesce(debit, 0))::DECIMAL(28, 6) AS debit_sum,
    sum(coalesce(credit, 0))::DECIMAL(28, 6) AS credit_sum,
    CASE
        WHEN n_headers = 0 THEN 'no_header'
        WHEN n_headers > 1 THEN 'several_headers'
        WHEN round(min(total_debit) FILTER (c.name IS NOT NULL), 2) = round(debit_sum, 2)
            AND round(min(total_credit) FILTER (c.name IS NOT NULL), 2) = round(credit_sum, 2)
            THEN 'complete'
        ELSE 'open'
    END AS state
FROM journal_lines l LEFT JOIN setup_records c ON c.doctype = 'Company' AND c.name = l.company
GROUP BY batch_id
