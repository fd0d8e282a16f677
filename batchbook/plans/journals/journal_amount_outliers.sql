WITH history AS (
    SELECT account, count(*) AS n, list_sort(list(abs(debit::DECIMAL(27, 6) - credit))) AS amounts
    FROM ledger_entries
    WHERE NOT is_cancelled AND debit <> credit
    GROUP BY account
    HAVING n >= 20
), quartiles AS (
    SELECT account, n, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS q2,
        amounts[(3 * n + 3) // 4] AS q3
    FROM history
)
SELECT batch_id, name, account,
    abs(coalesce(debit, 0)::DECIMAL(27, 6) - coalesce(credit, 0)) AS amount,
    q2 AS median, (q3 + 20 * (q3 - q1))::DECIMAL(28, 6) AS fence, n AS n_history
FROM journal_lines JOIN quartiles USING (account)
WHERE amount > fence
