WITH cells AS (
    SELECT batch_id, product, store, c.company, b.company AS job_company, b.customer
    FROM order_cells c JOIN import_batches b USING (batch_id)
)
SELECT batch_id, 'product_owner' AS rule, product AS value, count(*) AS n_rows FROM cells c
WHERE product IS NOT NULL AND NOT EXISTS (
    FROM child_rows d
    WHERE parenttype = 'Item' AND parentfield = 'item_defaults'
        AND d.parent = c.product AND d.company = c.company
) GROUP BY ALL
UNION ALL
SELECT batch_id, 'store', store, count(*) FROM cells c
WHERE store IS NOT NULL AND NOT EXISTS (
    FROM setup_records w
    WHERE doctype = 'Warehouse' AND w.company = job_company AND split_part(w.name, ' - ', 1) = store
) GROUP BY ALL
UNION ALL
SELECT batch_id, 'customer_owner', customer, count(*) FROM cells c
WHERE NOT EXISTS (
    FROM child_rows a
    WHERE parenttype = 'Customer' AND parentfield = 'accounts'
        AND a.parent = c.customer AND a.company = job_company
) GROUP BY ALL
