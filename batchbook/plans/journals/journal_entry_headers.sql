WITH accepted AS (
    SELECT batch_id, submitted_at, 'ACC-JV-' || year(submitted_at) || '-' AS prefix,
        row_number() OVER (PARTITION BY year(submitted_at) ORDER BY submitted_at, batch_id) AS n
    FROM import_batches JOIN {{journal_verdicts}} v USING (batch_id)
    WHERE status <> 'Completed' AND v.accepted
)
SELECT a.prefix || printf('%05d', a.n + coalesce(s.last_number, 0)) AS name,
    a.batch_id, h.company, h.posting_date, l.title, h.finance_book, h.fiscal_year,
    round(l.total_debit, 2)::DECIMAL(18, 2) AS total_debit,
    round(l.total_credit, 2)::DECIMAL(18, 2) AS total_credit,
    round(l.total_credit, 2)::DECIMAL(18, 2) AS total_amount,
    l.entry_type AS voucher_type, if(l.entry_type = 'Opening Entry', 'Yes', 'No') AS is_opening,
    'COP' AS currency, 'Administrator' AS owner, a.submitted_at AS creation
FROM accepted a
JOIN {{journal_header_resolution}} h ON h.batch_id = a.batch_id
JOIN journal_lines l ON l.batch_id = a.batch_id AND l.company = h.company
LEFT JOIN setup_records s ON s.doctype = 'Series' AND s.name = a.prefix
