WITH posted AS MATERIALIZED (
    SELECT company, finance_book, account, posting_date, debit, credit, false AS is_cancelled
    FROM {{journal_ledger_rows}}
), added AS (
    SELECT company, finance_book, account, date_trunc('month', posting_date)::DATE AS month,
        count(*) AS n_new, sum(debit::DECIMAL(28, 6) - credit) AS new_net
    FROM posted
    GROUP BY ALL
), whole AS (
    FROM ledger_entries UNION ALL BY NAME FROM posted
)
SELECT b.company, b.finance_book, b.account, b.month, n_entries, coalesce(n_new, 0) AS n_new,
    opening, debit, credit, closing, coalesce(new_net, 0)::DECIMAL(28, 6) AS new_net
FROM (WITH ledger_entries AS (FROM whole) FROM {{ledger_monthly_balances}}) b
LEFT JOIN added a ON a.company = b.company AND a.account = b.account AND a.month = b.month
    AND a.finance_book IS NOT DISTINCT FROM b.finance_book
