SELECT batch_id, 'equal_sides' AS rule, name, count(*) AS n_rows FROM journal_lines
WHERE coalesce(debit, 0) = coalesce(credit, 0) GROUP BY ALL
UNION ALL
SELECT batch_id, 'null_name', name, count(*) FROM journal_lines WHERE name IS NULL GROUP BY ALL
UNION ALL
SELECT batch_id, 'repeated_name', name, count(*) FROM journal_lines
WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
