SELECT (3 - grouping(company) - grouping(category) - grouping(sync_status))::INT AS level,
    currency, company, category, sync_status, count(*) AS n_orders,
    count(DISTINCT customer) AS n_customers, count(*) FILTER (is_updated) AS n_updated,
    sum(value)::DECIMAL(38, 2) AS order_value
FROM {{stored_order_values}}
GROUP BY currency, ROLLUP (company, category, sync_status)
