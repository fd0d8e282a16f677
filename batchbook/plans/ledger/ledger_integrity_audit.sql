SELECT voucher_no, count(*) AS n_rows,
    round(sum(debit) - sum(credit), 2)::DECIMAL(28, 2) AS difference,
    count(*) - count(DISTINCT line_idx) AS n_repeated,
    greatest(max(line_idx), 0) - count(DISTINCT line_idx) FILTER (line_idx > 0) AS n_missing
FROM ledger_entries
GROUP BY voucher_no
HAVING difference <> 0 OR n_repeated <> 0 OR n_missing <> 0
