WITH listed AS (
    SELECT *, CASE WHEN price IS NULL THEN coalesce(own_list, first_list, 'Standard') END AS chosen
    FROM {{sequenced_order_lines}}
), priced AS (
    SELECT l.*, coalesce(price, price_list_rate, 0) AS gross,
        round(gross::DECIMAL(38, 6) * coalesce(discount, 0) * 0.01, 6) AS off
    FROM listed l LEFT JOIN {{current_list_rates}} ON item_code = product AND price_list = chosen
)
SELECT cell_id, batch_id, idx, product, chosen AS price_list, gross AS price_list_rate,
    off::DECIMAL(28, 6) AS discount_amount, (gross - off)::DECIMAL(28, 6) AS rate
FROM priced
