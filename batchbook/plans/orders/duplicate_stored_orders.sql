SELECT name, min(name) OVER same AS first_name, count(*) OVER same AS group_size,
    reference_2 IS NOT NULL AND count(reference_2) OVER same > 1 AS ambiguous_now
FROM sales_orders
WHERE category IS NOT NULL AND reference_1 IS NOT NULL AND year_week IS NOT NULL
WINDOW same AS (
    PARTITION BY company, customer, category, reference_1, year_week, currency,
        coalesce(reference_2, '')
)
QUALIFY group_size > 1
