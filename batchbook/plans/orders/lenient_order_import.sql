WITH import_batches AS MATERIALIZED {{respelt_batches}},
stored AS MATERIALIZED (
    SELECT *, [
        rtrim(lower(strip_accents(part)), ' ')
        FOR part IN [company, customer, category, reference_1, year_week, currency, reference_2]
    ] AS loose_key
    FROM {{stored_order_values}}
), keyed AS (
    SELECT c.*, [
        rtrim(lower(strip_accents(part)), ' ')
        FOR part IN [c.company, b.customer, category, reference_1, year_week, currency, reference_2]
    ] AS loose_key
    FROM {{respelt_cells}} c JOIN import_batches b USING (batch_id)
), order_cells AS MATERIALIZED (
    SELECT * REPLACE (
        first(category) OVER lines AS category, first(reference_1) OVER lines AS reference_1,
        first(currency) OVER lines AS currency, first(reference_2) OVER lines AS reference_2,
        rtrim(lower(strip_accents(item_type)), ' ') AS item_type
    )
    FROM keyed
    WINDOW lines AS (PARTITION BY batch_id, loose_key ORDER BY product NULLS FIRST, cell_id)
), rejected AS (
    SELECT batch_id FROM {{order_sheet_cells}}
    WHERE product <> '' AND (
        (qty <> '' AND qty_number IS NULL)
        OR (qty_number >= 1 AND price NOT IN ('', 'None') AND price_number IS NULL)
        OR (qty_number >= 1 AND discount NOT IN ('', 'None') AND discount_number IS NULL)
    )
    UNION SELECT batch_id FROM order_cells
    WHERE loose_key IN (SELECT loose_key FROM stored GROUP BY ALL HAVING count(*) > 1)
), versions AS (
    SELECT loose_key, c.batch_id, submitted_at, c.company, b.customer, category, reference_1,
        c.year_week, currency, reference_2, delivery_date, abbr, count(*) AS n_items,
        sum(product_qty) AS total_qty, round(sum(product_qty::DECIMAL(38, 6) * rate), 2) AS value,
        first(shipping_address ORDER BY idx) FILTER (shipping_address <> '') AS address
    FROM order_cells c
    JOIN import_batches b USING (batch_id)
    JOIN {{order_line_pricing}} USING (cell_id)
    JOIN {{order_period_check}} p ON p.batch_id = c.batch_id AND p.year_week = c.year_week
    JOIN setup_records s ON doctype = 'Company' AND s.name = c.company AND abbr IS NOT NULL
    WHERE c.batch_id IN (SELECT batch_id FROM {{order_verdicts}} WHERE accepted)
        AND c.batch_id NOT IN (FROM rejected)
    GROUP BY ALL
), written AS (
    SELECT loose_key, count(*) AS n_turns,
        first(v ORDER BY submitted_at, batch_id) AS created,
        last(v ORDER BY submitted_at, batch_id) AS latest,
        last(address ORDER BY submitted_at, batch_id) FILTER (address IS NOT NULL) AS address
    FROM versions v
    GROUP BY loose_key
), inserted AS (
    SELECT created.* EXCLUDE (address), latest, n_turns, address,
        'SO-' || created.abbr || '-' || created.year_week || '-' AS prefix
    FROM written ANTI JOIN stored USING (loose_key)
)
SELECT name, if(n_turns IS NULL, 'unchanged', 'updated') AS action, company, customer, category,
    reference_1, year_week, currency, reference_2, delivery_date,
    coalesce(address, shipping_address_name) AS shipping_address_name,
    if(n_turns IS NOT NULL AND sync_status = 'sent', 'updated', sync_status) AS sync_status,
    is_updated OR n_turns IS NOT NULL AS is_updated,
    coalesce(latest.batch_id, origin_process) AS origin_process,
    coalesce(latest.n_items, len(items), 0) AS n_items,
    coalesce(latest.total_qty, list_sum([item.qty FOR item IN items]), 0)::DECIMAL(28, 6)
        AS total_qty,
    coalesce(latest.value, value)::DECIMAL(38, 2) AS net_total,
    coalesce(len(process_history), 0) + coalesce(n_turns, 0) AS n_history
FROM stored LEFT JOIN written USING (loose_key)
UNION ALL
SELECT prefix || printf('%07d', coalesce(last_number, 0) + row_number() OVER (
        PARTITION BY prefix
        ORDER BY submitted_at, batch_id, company, category, reference_1, year_week, currency,
            reference_2
    )),
    'inserted', company, customer, category, reference_1, year_week, currency, reference_2,
    delivery_date, address, 'registered', n_turns > 1, latest.batch_id, latest.n_items,
    latest.total_qty::DECIMAL(28, 6), latest.value::DECIMAL(38, 2), n_turns - 1
FROM inserted LEFT JOIN {{setup_with_raised_counters}} s ON s.doctype = 'Series' AND s.name = prefix
