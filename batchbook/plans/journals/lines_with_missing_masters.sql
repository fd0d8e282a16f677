-- One row per staged line and unknown customer, supplier or account on it.
SELECT batch_id, party_type AS kind, party AS value, debit, credit FROM journal_lines l
WHERE party_type IN ('Customer', 'Supplier') AND party IS NOT NULL
    AND NOT EXISTS (FROM party_records p WHERE p.doctype = l.party_type AND p.name = l.party)
UNION ALL
SELECT batch_id, 'Account', account, debit, credit FROM journal_lines
WHERE account IS NOT NULL
    AND account NOT IN (SELECT name FROM setup_records WHERE doctype = 'Account')
