WITH weeks AS (
    SELECT year_week, monday, list_filter(
        [monday, monday - 7], lambda day: strftime(day, '%G-%V') = year_week
    )[1] AS iso_date
    FROM {{week_label_mondays}}
    WHERE year_week[:4] BETWEEN '1900' AND '9998'
)
SELECT year_week, count(*) AS n_cells, count(DISTINCT batch_id) AS n_batches,
    sum(coalesce(product_qty, 0))::DECIMAL(28, 6) AS total_qty,
    monday AS import_date, iso_date, (monday - iso_date)::INT AS shift_days
FROM order_cells JOIN weeks USING (year_week)
GROUP BY ALL
