SELECT parent AS voucher_no, idx AS line_idx, line_id, batch_id, company, finance_book,
    posting_date, fiscal_year, is_opening, false AS is_cancelled, creation, owner,
    'Journal Entry' AS voucher_type, account, party_type, party, debit, credit, account_currency,
    is_advance
FROM {{journal_entry_lines}} JOIN {{journal_entry_headers}} ON name = parent
