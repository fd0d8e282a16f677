SELECT company, customer, category, reference_1, coalesce(o.reference_2, '') AS reference_2,
    currency, item.item_code, coalesce(item.item_type, '') AS item_type,
    year_week[:4]::INT AS year, (week + 12) // 13 AS block,
    (sum(item.qty) FILTER (week % 13 = 1))::DECIMAL(28, 6) AS w01,
    (sum(item.qty) FILTER (week % 13 = 2))::DECIMAL(28, 6) AS w02,
    (sum(item.qty) FILTER (week % 13 = 3))::DECIMAL(28, 6) AS w03,
    (sum(item.qty) FILTER (week % 13 = 4))::DECIMAL(28, 6) AS w04,
    (sum(item.qty) FILTER (week % 13 = 5))::DECIMAL(28, 6) AS w05,
    (sum(item.qty) FILTER (week % 13 = 6))::DECIMAL(28, 6) AS w06,
    (sum(item.qty) FILTER (week % 13 = 7))::DECIMAL(28, 6) AS w07,
    (sum(item.qty) FILTER (week % 13 = 8))::DECIMAL(28, 6) AS w08,
    (sum(item.qty) FILTER (week % 13 = 9))::DECIMAL(28, 6) AS w09,
    (sum(item.qty) FILTER (week % 13 = 10))::DECIMAL(28, 6) AS w10,
    (sum(item.qty) FILTER (week % 13 = 11))::DECIMAL(28, 6) AS w11,
    (sum(item.qty) FILTER (week % 13 = 12))::DECIMAL(28, 6) AS w12,
    (sum(item.qty) FILTER (week % 13 = 0))::DECIMAL(28, 6) AS w13
FROM (
    SELECT *, unnest(items) AS item, year_week[6:]::INT AS week
    FROM sales_orders
    WHERE regexp_full_match(year_week, '[0-9]{4}-(0[1-9]|[1-4][0-9]|5[0-3])')
) o
GROUP BY ALL
