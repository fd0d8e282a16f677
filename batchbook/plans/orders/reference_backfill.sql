SELECT source, cell_id, name AS order_name, reference_1,
    coalesce(t.reference_2, '') AS reference_2, coalesce(t.reference_3, '') AS reference_3,
    (t.reference_2 IS NULL)::BIGINT + (t.reference_3 IS NULL)::BIGINT AS n_changed
FROM (
    SELECT 'order_cells' AS source, * FROM order_cells
    UNION ALL BY NAME
    SELECT 'sales_orders' AS source, * FROM sales_orders
) t
