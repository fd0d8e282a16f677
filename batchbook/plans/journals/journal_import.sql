SELECT e.name AS voucher_no, l.name - 1 AS line_idx, batch_id, e.company, e.posting_date,
    account, party_type, party, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
FROM {{journal_entry_headers}} e JOIN journal_lines l USING (batch_id)
