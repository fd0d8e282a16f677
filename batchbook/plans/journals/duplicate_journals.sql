SELECT batch_id, min(batch_id) OVER same AS first_batch_id, count(*) OVER same AS group_size,
    n_lines, debit_sum
FROM {{journal_contents}}
WINDOW same AS (PARTITION BY content)
QUALIFY group_size > 1
