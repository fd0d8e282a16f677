-- Every name that an order may use, with its folded form. A store's kind names its company.
SELECT *, rtrim(lower(strip_accents(name)), ' ') AS folded
FROM (
    SELECT doctype AS kind, name FROM setup_records
    WHERE doctype IN ('Company', 'Item Group', 'Currency', 'UOM')
    UNION SELECT doctype, name FROM party_records WHERE doctype IN ('Customer', 'Address')
    UNION SELECT 'Item', name FROM products
    UNION SELECT 'Store of ' || company, split_part(name, ' - ', 1) FROM setup_records
    WHERE doctype = 'Warehouse'
)
