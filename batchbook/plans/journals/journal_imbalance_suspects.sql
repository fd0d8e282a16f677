WITH lines AS (
    SELECT batch_id, name, account, net, sum(net) OVER (PARTITION BY batch_id) AS off
    FROM (SELECT *, coalesce(debit, 0)::DECIMAL(27, 6) - coalesce(credit, 0) AS net FROM journal_lines)
)
SELECT batch_id,
    CASE off WHEN net THEN 'surplus_line' WHEN 2 * net THEN 'wrong_side' ELSE 'missing_twin' END
        AS cause,
    name, account, net, off::DECIMAL(28, 6) AS difference, count(*) AS n_rows
FROM lines
WHERE abs(off) >= 0.005 AND off IN (net, 2 * net, -net)
GROUP BY ALL
