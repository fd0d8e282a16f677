WITH per_batch AS (
    SELECT batch_id, kind, value, count(*) AS n,
        sum(coalesce(debit, 0)) AS d, sum(coalesce(credit, 0)) AS c,
        count(*) OVER (PARTITION BY batch_id) AS n_missing
    FROM {{lines_with_missing_masters}}
    GROUP BY batch_id, kind, value
)
SELECT kind, value, sum(n)::BIGINT AS n_rows,
    sum(d)::DECIMAL(28, 6) AS debit, sum(c)::DECIMAL(28, 6) AS credit, count(*) AS n_batches,
    count(*) FILTER (n_missing = 1) AS n_sole_batches, sum(n_lines)::BIGINT AS n_held_lines
FROM per_batch
JOIN (SELECT batch_id, count(*) AS n_lines FROM journal_lines GROUP BY ALL) USING (batch_id)
GROUP BY ALL
