-- What each staged journal posts, as a sorted list.
SELECT batch_id, count(*) AS n_lines, sum(coalesce(debit, 0))::DECIMAL(28, 6) AS debit_sum,
    list_sort(list(row(account, party_type, party, coalesce(debit, 0), coalesce(credit, 0))))
        AS content
FROM journal_lines
GROUP BY batch_id
