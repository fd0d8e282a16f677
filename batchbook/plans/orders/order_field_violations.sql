WITH fields AS (
    SELECT batch_id, unnest([
        {field: 'company', value: company, required: true, doctype: 'Company'},
        {field: 'store', value: store, required: true, doctype: NULL},
        {field: 'product', value: product, required: true, doctype: 'Item'},
        {field: 'category', value: category, required: true, doctype: 'Item Group'},
        {field: 'reference_1', value: reference_1, required: true, doctype: NULL},
        {field: 'year_week', value: year_week, required: true, doctype: NULL},
        {field: 'currency', value: currency, required: true, doctype: 'Currency'},
        {field: 'product_qty', value: product_qty::VARCHAR, required: true, doctype: NULL},
        {field: 'uom', value: uom, required: false, doctype: 'UOM'},
        {field: 'shipping_address', value: shipping_address, required: false, doctype: 'Address'}
    ], recursive := true)
    FROM order_cells
), known AS (
    SELECT doctype, name FROM setup_records
    UNION SELECT doctype, name FROM party_records
    UNION SELECT 'Item', name FROM products
)
SELECT batch_id, if(value IS NULL, 'required', 'unknown') AS rule, field, value, count(*) AS n_rows
FROM fields f LEFT JOIN known k ON k.doctype = f.doctype AND k.name = f.value
WHERE if(value IS NULL, required, f.doctype IS NOT NULL AND k.name IS NULL)
GROUP BY ALL
