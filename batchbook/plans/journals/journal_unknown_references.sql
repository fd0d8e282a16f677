SELECT batch_id, rule, value, count(*) AS n_rows
FROM (
    SELECT batch_id, 'party_type' AS rule, party_type AS value FROM journal_lines
    WHERE party_type IS NOT NULL
        AND party_type NOT IN (SELECT name FROM setup_records WHERE doctype = 'Party Type')
    UNION ALL
    SELECT batch_id, lower(party_type), party FROM journal_lines l
    WHERE party_type IN ('Customer', 'Supplier') AND party IS NOT NULL
        AND NOT EXISTS (FROM party_records p WHERE p.doctype = l.party_type AND p.name = l.party)
    UNION ALL
    SELECT batch_id, 'account', account FROM journal_lines l
    WHERE NOT EXISTS (FROM setup_records s WHERE s.doctype = 'Account' AND s.name = l.account)
)
GROUP BY ALL
