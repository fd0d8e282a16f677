WITH nets AS (
    SELECT company, party, entry_id, debit::DECIMAL(28, 6) - credit AS net,
        DATE '2024-12-31' - posting_date AS age
    FROM ledger_entries
    WHERE NOT is_cancelled AND age >= 0 AND party_type = 'Customer' AND party IS NOT NULL
        AND account IN (
            SELECT name FROM setup_records WHERE doctype = 'Account' AND account_type = 'Receivable'
        )
), settled AS (
    SELECT *, greatest(0, least(
        net,
        sum(greatest(net, 0)) OVER (PARTITION BY company, party ORDER BY age DESC, entry_id)
            + sum(least(net, 0)) OVER (PARTITION BY company, party)
    )) AS unpaid
    FROM nets
)
SELECT company, party, sum(net)::DECIMAL(28, 6) AS balance,
    sum(if(age <= 30, unpaid, 0))::DECIMAL(28, 6) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DECIMAL(28, 6) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DECIMAL(28, 6) AS days_61_90,
    sum(if(age > 90, unpaid, 0))::DECIMAL(28, 6) AS days_over_90,
    (sum(unpaid) - sum(net))::DECIMAL(28, 6) AS unapplied
FROM settled
GROUP BY ALL
