SELECT batch_id, rule, company, category, reference_1, year_week, reference_2, currency,
    count(DISTINCT value) AS n_values, string_agg(DISTINCT value, '|' ORDER BY value) AS conflicting,
    count(*) AS n_cells
FROM (
    SELECT *, 'address' AS rule, shipping_address AS value FROM order_cells
    UNION ALL
    SELECT * REPLACE (NULL AS currency), 'currency', c.currency FROM order_cells c
)
GROUP BY ALL
HAVING n_values > 1
