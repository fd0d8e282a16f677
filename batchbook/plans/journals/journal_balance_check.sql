WITH journals AS (
    SELECT l.batch_id, count(*) AS n_lines,
        sum(coalesce(debit, 0)) AS debits, sum(coalesce(credit, 0)) AS credits,
        CASE WHEN count(c.name) = 1
            THEN round(max(total_debit) FILTER (c.name IS NOT NULL), 2) END AS declared
    FROM journal_lines l LEFT JOIN setup_records c ON c.doctype = 'Company' AND c.name = l.company
    GROUP BY l.batch_id
)
SELECT batch_id, n_lines,
    round(debits, 2)::DECIMAL(28, 2) AS debit_sum,
    round(credits, 2)::DECIMAL(28, 2) AS credit_sum,
    round(debits - credits, 2)::DECIMAL(28, 2) AS difference,
    abs(debits - credits) < 0.005 AS balanced,
    declared::DECIMAL(18, 2) AS declared_debit,
    coalesce(declared = round(debits, 2), false) AS control_ok
FROM journals
