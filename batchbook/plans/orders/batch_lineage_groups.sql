WITH RECURSIVE named AS (
    SELECT name, origin_process AS batch_id FROM sales_orders
    UNION SELECT name, unnest(process_history).origin_process FROM sales_orders
), links AS (
    SELECT DISTINCT a.batch_id AS a, b.batch_id AS b FROM named a JOIN named b USING (name)
    WHERE a.batch_id IS NOT NULL AND b.batch_id IS NOT NULL
), reached AS (
    SELECT a AS batch_id, a AS start FROM links
    UNION
    SELECT b, start FROM reached JOIN links ON a = batch_id WHERE start < b
), members AS (
    SELECT * FROM named
    JOIN (SELECT batch_id, min(start) AS group_id FROM reached GROUP BY ALL) USING (batch_id)
), lineages AS (
    SELECT group_id, count(DISTINCT batch_id) AS group_size, count(DISTINCT name) AS group_orders
    FROM members GROUP BY ALL
)
SELECT batch_id, group_id, group_size, count(*) AS n_orders, group_orders
FROM members JOIN lineages USING (group_id)
GROUP BY ALL
