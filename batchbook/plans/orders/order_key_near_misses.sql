WITH folded AS (
    SELECT *, [
        rtrim(lower(strip_accents(part)), ' ')
        FOR part IN [company, customer, category, reference_1, year_week, currency, reference_2]
    ] AS loose_key
    FROM (FROM {{order_matching}} WHERE outcome = 'new' UNION ALL BY NAME FROM sales_orders)
)
SELECT i.batch_id, i.company, i.category, i.reference_1, i.year_week, i.currency, i.reference_2,
    s.name AS order_name, i.customer, i.n_cells
FROM folded i JOIN folded s USING (loose_key)
WHERE i.batch_id IS NOT NULL AND s.name IS NOT NULL AND list_count(loose_key) = 7
