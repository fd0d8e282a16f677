-- The Monday of each week label in use, counting weeks from the year's first Monday.
SELECT year_week, CASE WHEN week = 0 THEN date_trunc('week', new_year)::DATE
    ELSE new_year + ((8 - isodow(new_year)) % 7 + 7 * (week - 1))::INT END AS monday
FROM (
    SELECT DISTINCT year_week, make_date(TRY_CAST(year_week[:4] AS INT), 1, 1) AS new_year,
        TRY_CAST(year_week[6:] AS INT) AS week
    FROM order_cells
    WHERE regexp_full_match(year_week, '[0-9]{4}-([0-4][0-9]|5[0-3])')
)
