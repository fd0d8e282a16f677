-- The staged cells of the waiting sheets that pass every check.
WITH order_cells AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_id, row_no, period_no) AS cell_id, *
    FROM {{order_sheet_staging}}
), misspelt_numbers AS (
    SELECT batch_id FROM {{order_sheet_cells}}
    WHERE product <> '' AND (
        (qty <> '' AND qty_number IS NULL)
        OR (qty_number >= 1 AND price NOT IN ('', 'None') AND price_number IS NULL)
        OR (qty_number >= 1 AND discount NOT IN ('', 'None') AND discount_number IS NULL)
    )
)
FROM order_cells
WHERE batch_id IN (SELECT batch_id FROM {{order_verdicts}} WHERE accepted)
    AND batch_id NOT IN (FROM misspelt_numbers)
    AND company IN (SELECT name FROM setup_records WHERE doctype = 'Company' AND abbr IS NOT NULL)
