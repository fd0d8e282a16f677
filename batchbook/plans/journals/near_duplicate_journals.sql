WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS size
    FROM (
        SELECT DISTINCT batch_id,
            row(account, party_type, party, coalesce(debit, 0), coalesce(credit, 0)) AS posting
        FROM journal_lines
    )
)
SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM postings a JOIN postings b ON a.posting IS NOT DISTINCT FROM b.posting
WHERE a.batch_id < b.batch_id
GROUP BY a.batch_id, b.batch_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
