WITH created AS (
    SELECT v.*, 'SO-' || abbr || '-' || year_week || '-' AS prefix
    FROM {{waiting_order_versions}} v
    JOIN setup_records c ON c.doctype = 'Company' AND c.name = v.company
    WHERE turn = 1 AND stored_name IS NULL AND abbr IS NOT NULL
)
SELECT prefix || printf('%07d', coalesce(last_number, 0) + row_number() OVER (
        PARTITION BY prefix
        ORDER BY submitted_at, batch_id, o.company, category, reference_1, year_week, currency,
            reference_2
    )) AS name,
    prefix, batch_id, o.company, customer, category, reference_1, year_week, currency, reference_2
FROM created o LEFT JOIN setup_records s ON s.doctype = 'Series' AND s.name = prefix
