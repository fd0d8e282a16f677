SELECT batch_id, row_no, period_no,
    coalesce(nullif(nullif(c.company, ''), 'None'), b.company) AS company,
    nullif(nullif(c.customer, ''), 'None') AS customer,
    nullif(nullif(store, ''), 'None') AS store,
    nullif(product, 'None') AS product,
    nullif(nullif(item_type, ''), 'None') AS item_type,
    nullif(nullif(category, ''), 'None') AS category,
    nullif(nullif(uom, ''), 'None') AS uom,
    price_number AS price,
    coalesce(c.price, '') IN ('', 'None') AS empty_price,
    discount_number AS discount,
    nullif(nullif(currency, ''), 'None') AS currency,
    nullif(nullif(shipping_address, ''), 'None') AS shipping_address,
    nullif(nullif(reference_1, ''), 'None') AS reference_1,
    coalesce(nullif(reference_2, 'None'), '') AS reference_2,
    coalesce(nullif(reference_3, 'None'), '') AS reference_3,
    label AS year_week, qty_number AS product_qty
FROM {{order_sheet_cells}} c LEFT JOIN import_batches b USING (batch_id)
WHERE c.product <> '' AND qty_number >= 1
