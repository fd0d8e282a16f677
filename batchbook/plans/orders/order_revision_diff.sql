WITH latest AS (FROM {{waiting_order_versions}} WHERE turn = n_turns AND stored_name IS NOT NULL),
earlier AS (
    SELECT name AS order_name, item.item_code, coalesce(item.item_type, '') AS item_type, batch_id,
        sum(coalesce(item.qty, 0))::DECIMAL(28, 6) AS old_qty
    FROM (SELECT name, unnest(items) AS item FROM sales_orders) JOIN latest ON name = stored_name
    GROUP BY ALL
), later AS (
    SELECT stored_name AS order_name, product AS item_code, coalesce(c.item_type, '') AS item_type,
        batch_id, sum(coalesce(product_qty, 0))::DECIMAL(28, 6) AS new_qty
    FROM order_cells c
    JOIN latest USING (batch_id, company, category, reference_1, year_week, currency, reference_2)
    GROUP BY ALL
)
SELECT coalesce(e.order_name, l.order_name) AS order_name,
    coalesce(e.item_code, l.item_code) AS item_code,
    coalesce(e.item_type, l.item_type) AS item_type, coalesce(e.batch_id, l.batch_id) AS batch_id,
    CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    old_qty, new_qty, (coalesce(new_qty, 0) - coalesce(old_qty, 0))::DECIMAL(28, 6) AS delta
FROM earlier e FULL JOIN later l ON e.order_name = l.order_name AND e.item_type = l.item_type
    AND e.item_code IS NOT DISTINCT FROM l.item_code
WHERE old_qty IS DISTINCT FROM new_qty
