-- The enabled fiscal year of every day that has one; the latest start wins.
SELECT day::DATE AS posting_date, first(name ORDER BY year_start_date DESC, name DESC) AS fiscal_year
FROM (
    SELECT *, unnest(generate_series(year_start_date, year_end_date, INTERVAL 1 DAY)) AS day
    FROM setup_records
    WHERE doctype = 'Fiscal Year' AND NOT disabled
)
GROUP BY 1
