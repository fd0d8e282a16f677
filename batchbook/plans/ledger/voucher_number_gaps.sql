WITH numbers AS (
    SELECT DISTINCT voucher_no[:12] AS prefix, voucher_no[13:]::BIGINT AS number
    FROM ledger_entries
    WHERE regexp_full_match(voucher_no, 'ACC-JV-[0-9]{4}-[0-9]{1,18}')
), fenced AS (
    FROM numbers
    UNION
    SELECT prefix, greatest(max(number), max(last_number)) + 1
    FROM numbers LEFT JOIN setup_records ON doctype = 'Series' AND name = prefix
    GROUP BY prefix
)
SELECT prefix, lag(number, 1, 0) OVER (PARTITION BY prefix ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing
FROM fenced
QUALIFY n_missing > 0
