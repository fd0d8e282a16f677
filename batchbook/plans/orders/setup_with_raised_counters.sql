-- The setup records, with each counter at least at the highest number in a stored order's name.
SELECT doctype, name, max(abbr) AS abbr, max(last_number) AS last_number
FROM (
    SELECT doctype, name, abbr, last_number FROM setup_records
    UNION ALL
    SELECT 'Series', rtrim(name, '0123456789'), NULL, split_part(name, '-', -1)::BIGINT
    FROM sales_orders
    WHERE regexp_matches(name, '-[0-9]{1,18}$')
)
GROUP BY ALL
