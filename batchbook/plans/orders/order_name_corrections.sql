WITH uses AS (
    SELECT batch_id,
        unnest([
            'company', 'customer', 'store', 'product', 'category', 'currency', 'uom',
            'shipping_address'
        ]) AS field,
        unnest([c.company, c.customer, store, product, category, currency, uom, shipping_address])
            AS value,
        unnest([
            'Company', 'Customer', 'Store of ' || b.company, 'Item', 'Item Group', 'Currency',
            'UOM', 'Address'
        ]) AS kind
    FROM order_cells c JOIN {{respelt_batches}} b USING (batch_id)
)
SELECT batch_id, field, value, min(name) AS known_name, n_rows
FROM (SELECT *, count(*) AS n_rows FROM uses GROUP BY ALL) u
JOIN {{known_spellings}} k ON k.kind = u.kind AND folded = rtrim(lower(strip_accents(value)), ' ')
GROUP BY batch_id, field, value, n_rows
HAVING NOT bool_or(name = value)
