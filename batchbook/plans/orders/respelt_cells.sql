-- The staged cells of all sheets, with their names spelt as the masters spell them.
WITH staged AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_id, row_no, period_no) AS cell_id, *
    FROM {{order_sheet_staging}}
), uses AS (
    SELECT cell_id, unnest(range(8)) AS place,
        unnest([c.company, c.customer, store, product, category, currency, uom, shipping_address])
            AS typed,
        unnest([
            'Company', 'Customer', 'Store of ' || b.company, 'Item', 'Item Group', 'Currency',
            'UOM', 'Address'
        ]) AS kind
    FROM staged c JOIN import_batches b USING (batch_id)
), meant AS (
    SELECT cell_id, place, coalesce(min_by(name, row(name <> typed, name)), typed) AS spelling
    FROM uses u LEFT JOIN {{known_spellings}} k
        ON k.kind = u.kind AND folded = rtrim(lower(strip_accents(typed)), ' ')
    GROUP BY cell_id, place, typed
)
SELECT staged.* REPLACE (
    n[1] AS company, n[2] AS customer, n[3] AS store, n[4] AS product, n[5] AS category,
    n[6] AS currency, n[7] AS uom, n[8] AS shipping_address
)
FROM staged
JOIN (SELECT cell_id, list(spelling ORDER BY place) AS n FROM meant GROUP BY ALL) USING (cell_id)
