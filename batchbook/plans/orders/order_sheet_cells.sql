-- Every cell of every sheet, with the numbers that its texts spell.
SELECT * EXCLUDE (periods, period), period.label, period.qty,
    CASE WHEN regexp_full_match(period.qty, pattern) THEN TRY_CAST(period.qty AS DECIMAL(18, 6)) END
        AS qty_number,
    CASE WHEN regexp_full_match(price, pattern) THEN TRY_CAST(price AS DECIMAL(18, 6)) END
        AS price_number,
    CASE WHEN regexp_full_match(discount, pattern) THEN TRY_CAST(discount AS DECIMAL(18, 6)) END
        AS discount_number
FROM (
    SELECT *, unnest(periods) AS period, generate_subscripts(periods, 1) AS period_no,
        '-?[0-9]{1,12}(\.[0-9]+)?' AS pattern
    FROM order_sheets
)
