SELECT product, count(*) AS est_cells, (sum(count(*)) OVER ())::BIGINT AS total_cells
FROM order_cells
WHERE product IS NOT NULL
GROUP BY product
QUALIFY 200 * est_cells >= total_cells
