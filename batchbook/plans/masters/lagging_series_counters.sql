WITH documents AS (
    SELECT rtrim(name, '0123456789') AS prefix, split_part(name, '-', -1)::BIGINT AS number
    FROM (SELECT name FROM sales_orders UNION ALL SELECT DISTINCT voucher_no FROM ledger_entries)
    WHERE regexp_full_match(name, '(ACC-JV|SO)-.*-[0-9]{1,18}')
)
SELECT prefix, last_number, max(number) AS highest_number, count(*) AS n_taken
FROM documents LEFT JOIN setup_records ON doctype = 'Series' AND name = prefix
WHERE number > coalesce(last_number, 0)
GROUP BY ALL
