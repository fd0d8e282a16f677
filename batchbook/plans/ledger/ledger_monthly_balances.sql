WITH posted AS (
    SELECT *, date_trunc('month', posting_date) AS posted_in FROM ledger_entries WHERE NOT is_cancelled
), months AS (
    SELECT company, finance_book, account,
        unnest(generate_series(min(posted_in), max(posted_in), INTERVAL 1 MONTH))::DATE AS month
    FROM posted
    GROUP BY company, finance_book, account
)
SELECT m.*, count(*) FILTER (posted_in = month) AS n_entries,
    sum(if(posted_in < month, debit::DECIMAL(28, 6) - credit, 0))::DECIMAL(28, 6) AS opening,
    sum(if(posted_in = month, debit, 0))::DECIMAL(28, 6) AS debit,
    sum(if(posted_in = month, credit, 0))::DECIMAL(28, 6) AS credit,
    sum(debit::DECIMAL(28, 6) - credit)::DECIMAL(28, 6) AS closing
FROM months m JOIN posted p ON p.company = m.company AND p.account = m.account
    AND p.finance_book IS NOT DISTINCT FROM m.finance_book AND posted_in <= month
GROUP BY ALL
