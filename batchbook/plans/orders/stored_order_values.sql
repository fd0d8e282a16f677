-- Each stored order with the value of its items, rounded once.
SELECT *,
    round(coalesce(list_sum([item.qty::DECIMAL(38, 6) * item.rate FOR item IN items]), 0), 2) AS value
FROM sales_orders
