SELECT *, count(*) OVER (PARTITION BY line_id) AS n_sharing
FROM (
    SELECT DISTINCT voucher_no, line_idx,
        right(sha1(lower(voucher_no) || (line_idx::HUGEINT + 1)), 10) AS line_id
    FROM ledger_entries
)
QUALIFY n_sharing > 1
