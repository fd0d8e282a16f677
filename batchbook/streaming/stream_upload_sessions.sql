WITH uploads AS (
    SELECT *, submitted_at > lag(submitted_at) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM import_batches
    WHERE import_type = 'qp_tso' AND company IS NOT NULL AND customer IS NOT NULL
    WINDOW in_time AS (PARTITION BY company, customer ORDER BY submitted_at, batch_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_time AS session_no
    FROM uploads
    WINDOW in_time AS (PARTITION BY company, customer ORDER BY submitted_at, batch_id)
)
SELECT company, customer, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
    count(*) AS n_uploads, last(batch_id ORDER BY submitted_at, batch_id) AS last_batch_id
FROM numbered
GROUP BY company, customer, session_no
