SELECT batch_id, company, category, reference_1, year_week, currency, reference_2,
    first(shipping_address ORDER BY idx) FILTER (shipping_address <> '') AS shipping_address,
    last(reference_3 ORDER BY idx) AS reference_3,
    last(first_list ORDER BY idx) AS selling_price_list,
    count(*) AS n_items, sum(coalesce(product_qty, 0))::DECIMAL(28, 6) AS total_qty,
    string_agg(coalesce(product, ''), '|' ORDER BY idx) AS item_codes
FROM {{sequenced_order_lines}}
GROUP BY ALL
