WITH nets AS (
    SELECT company, coalesce(l.finance_book, '') AS finance_book, account, party_type, party,
        sum(debit) - sum(credit) AS net
    FROM ledger_entries l
    WHERE NOT is_cancelled AND posting_date < '2025-01-01'
    GROUP BY ALL
    HAVING net <> 0
)
SELECT company, finance_book,
    1 + row_number() OVER (book ORDER BY account, party_type NULLS FIRST, party NULLS FIRST) AS name,
    account, party_type, party,
    greatest(net, 0)::DECIMAL(28, 6) AS debit, greatest(-net, 0)::DECIMAL(28, 6) AS credit,
    if(name = 2, sum(greatest(net, 0)) OVER book, NULL)::DECIMAL(28, 6) AS total_debit,
    if(name = 2, sum(greatest(-net, 0)) OVER book, NULL)::DECIMAL(28, 6) AS total_credit
FROM nets
WINDOW book AS (PARTITION BY company, finance_book)
