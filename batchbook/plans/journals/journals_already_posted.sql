WITH vouchers AS (
    SELECT voucher_no, min(posting_date) AS posting_date,
        list_sort(list(row(account, party_type, party, debit, credit))) AS content
    FROM ledger_entries
    WHERE NOT is_cancelled
    GROUP BY voucher_no
)
SELECT batch_id, voucher_no, n_lines, debit_sum, posting_date
FROM {{journal_contents}} j JOIN vouchers v ON j.content IS NOT DISTINCT FROM v.content
