WITH vouchers AS (
    SELECT voucher_no, min(creation) AS created, count(*) AS n, sum(debit) AS debits,
        sum(credit) AS credits,
        list_sort(list(row(company, finance_book, account, party_type, party, debit, credit)))
            AS content
    FROM ledger_entries
    WHERE NOT is_cancelled
    GROUP BY voucher_no
), judged AS (
    SELECT *, first(voucher_no) OVER same AS first_voucher_no, row_number() OVER same > 1 AS repeats
    FROM vouchers
    WINDOW same AS (PARTITION BY content ORDER BY created, voucher_no)
), counter AS (
    SELECT coalesce(max(last_number), 0) AS last_number
    FROM setup_records
    WHERE doctype = 'Series' AND name = 'ACC-JV-2025-'
)
SELECT voucher_no, first_voucher_no,
    if(repeats, printf('ACC-JV-2025-%05d',
        last_number + row_number() OVER (PARTITION BY repeats ORDER BY created, voucher_no)
    ), NULL) AS reversal_no,
    if(repeats, 2 * n, n) AS n_rows,
    (debits + if(repeats, credits, 0))::DECIMAL(28, 6) AS debit_sum,
    (credits + if(repeats, debits, 0))::DECIMAL(28, 6) AS credit_sum
FROM judged, counter
