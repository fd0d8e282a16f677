WITH events AS (
    SELECT *, attempt.start_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM (SELECT import_type, unnest(attempts) AS attempt FROM import_batches)
    WHERE attempt.start_date IS NOT NULL
)
SELECT import_type, window_start, count(*) AS n_attempts,
    count(*) FILTER (attempt.status = 'Failed') AS n_failed,
    count(*) FILTER (attempt.finish_date IS NULL) AS n_unfinished,
    n_failed / n_attempts AS failure_rate
FROM events
GROUP BY import_type, window_start
