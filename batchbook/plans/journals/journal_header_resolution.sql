WITH headers AS (
    SELECT l.*, c.default_finance_book, count(*) OVER (PARTITION BY l.batch_id) AS n
    FROM journal_lines l JOIN setup_records c ON c.doctype = 'Company' AND c.name = l.company
), resolved AS (
    SELECT h.batch_id, h.company, h.posting_date,
        coalesce(nullif(h.finance_book, ''), h.default_finance_book) AS finance_book,
        coalesce(h.finance_book, '') = ''
            OR h.finance_book IN (SELECT name FROM setup_records WHERE doctype = 'Finance Book')
            AS book_ok,
        y.fiscal_year,
        h.series IS NOT DISTINCT FROM 'ACC-JV-.YYYY.-' AS series_ok,
        coalesce(round(h.total_debit, 2) = round(h.total_credit, 2), false) AS totals_ok,
        coalesce(h.company = b.company AND h.entry_type = b.journal_type, false) AS matches_batch
    FROM headers h
    LEFT JOIN import_batches b ON b.batch_id = h.batch_id
    LEFT JOIN {{fiscal_year_of_day}} y ON y.posting_date = h.posting_date
    WHERE h.n = 1
)
SELECT batch_id, coalesce(n, 0) AS n_headers, resolved.* EXCLUDE (batch_id)
FROM (SELECT DISTINCT batch_id FROM journal_lines)
LEFT JOIN (SELECT DISTINCT batch_id, n FROM headers) USING (batch_id)
LEFT JOIN resolved USING (batch_id)
