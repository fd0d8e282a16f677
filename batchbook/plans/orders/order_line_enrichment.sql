SELECT cell_id, product AS item_code, item_name,
    'PROD: ' || product || ' - CAT: ' || category AS description,
    coalesce(item_type, '') AS item_type, product_qty AS qty,
    coalesce(nullif(c.uom, ''), p.stock_uom) AS stock_uom,
    coalesce(nullif((
        SELECT max(u.conversion_factor) FROM child_rows u
        WHERE parenttype = 'Item' AND parentfield = 'uoms' AND u.parent = c.product
            AND u.uom = coalesce(nullif(c.uom, ''), p.stock_uom)
    ), 0), 1) AS conversion_factor,
    nullif(store, '') || ' - ' || abbr AS warehouse
FROM order_cells c
LEFT JOIN products p ON p.name = c.product
LEFT JOIN setup_records s ON s.doctype = 'Company' AND s.name = c.company
