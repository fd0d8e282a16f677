WITH labels AS (
    SELECT batch_id, year_week, count(*) AS n_cells, submitted_at::DATE AS today,
        strftime(submitted_at, '%G-%V-%u') AS today_label
    FROM order_cells JOIN import_batches USING (batch_id)
    GROUP BY ALL
)
SELECT batch_id, year_week, n_cells, today_label,
    CASE
        WHEN monday IS NOT NULL THEN if(year_week > today_label[:7], 'ok', 'past')
        WHEN regexp_full_match(year_week, '[0-9]{4}-([0-4][0-9]|5[0-3])-[1-7]') IS NOT true
            THEN 'malformed'
        WHEN year_week < today_label THEN 'past'
        WHEN year_week <= today_label[:8] || '7' THEN 'ok'
        ELSE 'unresolvable'
    END AS status,
    CASE WHEN status = 'ok'
        THEN coalesce(monday, try_strptime(year_week, '%G-%V-%u')::DATE) END AS delivery_date
FROM labels LEFT JOIN {{week_label_mondays}} USING (year_week)
