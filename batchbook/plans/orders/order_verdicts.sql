WITH consistency AS {{order_batch_consistency}},
failures AS (
    SELECT batch_id, CASE WHEN rule = 'required' THEN rule
        WHEN field = 'shipping_address' THEN 'address' ELSE 'link' END AS rule
    FROM {{order_field_violations}}
    UNION SELECT batch_id, 'required' FROM order_cells WHERE reference_2 IS NULL
    UNION SELECT batch_id, rule FROM {{order_ownership_violations}}
    UNION SELECT batch_id, rule FROM {{order_header_conflicts}} WHERE rule = 'address'
    UNION SELECT batch_id, outcome FROM {{order_matching}} WHERE outcome = 'ambiguous'
    UNION SELECT batch_id, 'period' FROM {{order_period_check}}
        WHERE year_week IS NOT NULL AND status <> 'ok'
    UNION SELECT batch_id, 'company' FROM order_cells c JOIN import_batches b USING (batch_id)
        WHERE c.company IS NOT NULL AND c.company IS DISTINCT FROM b.company
    UNION SELECT batch_id, 'duplicate_product' FROM order_cells
        GROUP BY batch_id, company, category, reference_1, year_week, currency, reference_2,
            product, item_type
        HAVING count(*) > 1
    UNION SELECT batch_id, if(n_cells = 0, 'no_cells', 'customer') FROM consistency
        WHERE NOT customer_ok
)
SELECT batch_id, n_cells, count(rule) = 0 AS accepted,
    coalesce(string_agg(rule, ',' ORDER BY rule), '') AS failed_rules
FROM import_batches JOIN consistency USING (batch_id) LEFT JOIN failures USING (batch_id)
WHERE status <> 'Completed'
GROUP BY batch_id, n_cells
