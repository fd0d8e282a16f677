WITH children AS (
    SELECT *, CASE [parenttype, parentfield]
        WHEN ['Item', 'item_defaults'] THEN 'item_default'
        WHEN ['Item', 'uoms'] THEN 'unit_conversion'
        WHEN ['Customer', 'accounts'] THEN 'party_account' END AS kind
    FROM child_rows
), reduced AS (
    SELECT kind, parent, if(kind = 'unit_conversion', uom, company) AS scope, count(*) AS n_rows,
        min(nullif(default_price_list, '')) FILTER (kind = 'item_default') AS price_list,
        max(conversion_factor) FILTER (kind = 'unit_conversion') AS factor
    FROM children
    WHERE kind IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(
    kind = 'party_account',
    parent IN (SELECT name FROM party_records WHERE doctype = 'Customer'),
    parent IN (SELECT name FROM products)
) AS parent_known
FROM reduced
