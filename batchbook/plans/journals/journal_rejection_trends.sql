WITH judged AS (
    SELECT company, date_trunc('month', submitted_at)::DATE AS month, n_lines, failed_rules,
        count(*) OVER (PARTITION BY company, date_trunc('month', submitted_at)) AS n_batches
    FROM {{journal_verdicts}} JOIN import_batches USING (batch_id)
    WHERE n_lines > 0
)
SELECT company, month, rule, count(*) AS n_failed, count(*) FILTER (rule = failed_rules) AS n_only,
    sum(n_lines)::BIGINT AS n_lines, n_batches, count(*) / n_batches AS share
FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS rule FROM judged)
WHERE rule <> ''
GROUP BY company, month, rule, n_batches
