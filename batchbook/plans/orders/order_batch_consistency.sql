SELECT batch_id, count(cell_id) AS n_cells, count(DISTINCT c.company) AS n_companies,
    count(DISTINCT c.customer) AS n_customers,
    count(cell_id) - count(c.customer) AS n_blank_customers,
    n_cells > 0 AND count(*) FILTER (c.company = b.company) = n_cells AS company_ok,
    n_cells > 0 AND n_cells IN (n_blank_customers, count(*) FILTER (c.customer = b.customer))
        AS customer_ok
FROM import_batches b LEFT JOIN order_cells c USING (batch_id)
WHERE import_type = 'qp_tso'
GROUP BY batch_id
