WITH tries AS (
    SELECT batch_id, unnest(attempts) AS attempt, generate_subscripts(attempts, 1) AS place
    FROM import_batches
), summary AS (
    SELECT batch_id, status, count(place) AS n_attempts,
        count(*) FILTER (attempt.status = 'Failed') AS n_failed,
        count(*) FILTER (attempt.status = 'Completed') AS n_completed,
        last(attempt ORDER BY coalesce(attempt.finish_date, attempt.start_date) NULLS FIRST, place)
            AS latest,
        coalesce(sum(epoch_us(attempt.finish_date) - epoch_us(attempt.start_date)), 0) AS micros
    FROM import_batches LEFT JOIN tries USING (batch_id)
    GROUP BY ALL
)
SELECT batch_id, n_attempts, n_failed, n_completed, latest.status AS last_status,
    latest.result_message AS last_message, micros::BIGINT AS busy_micros,
    coalesce(latest.status <> status, false) AS status_differs, n_completed > 1 AS imported_twice
FROM summary
