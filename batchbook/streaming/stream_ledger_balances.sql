SELECT company, account, date_trunc('month', posting_date)::DATE AS month, count(*) AS n_postings,
    sum(debit)::DECIMAL(28, 6) AS debit, sum(credit)::DECIMAL(28, 6) AS credit,
    (sum(debit) - sum(credit))::DECIMAL(28, 6) AS net
FROM (
    SELECT DISTINCT voucher_no, line_idx, company, account, posting_date, debit, credit
    FROM ledger_entries
    WHERE NOT is_cancelled
)
GROUP BY ALL
