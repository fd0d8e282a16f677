SELECT batch_id, account, balance_must_be,
    sum(coalesce(debit, 0)::DECIMAL(28, 6) - coalesce(credit, 0))::DECIMAL(28, 6) AS net,
    count(*) AS n_lines
FROM journal_lines l JOIN setup_records a ON a.doctype = 'Account' AND a.name = l.account
GROUP BY ALL
HAVING (balance_must_be = 'Debit' AND net < 0) OR (balance_must_be = 'Credit' AND net > 0)
