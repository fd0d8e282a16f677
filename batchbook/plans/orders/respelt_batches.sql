-- The batches, with company and customer spelt as the masters spell them.
WITH known AS {{known_spellings}}
SELECT * REPLACE (
    coalesce((
        SELECT min_by(name, row(name <> company, name)) FROM known
        WHERE kind = 'Company' AND folded = rtrim(lower(strip_accents(company)), ' ')
    ), company) AS company,
    coalesce((
        SELECT min_by(name, row(name <> customer, name)) FROM known
        WHERE kind = 'Customer' AND folded = rtrim(lower(strip_accents(customer)), ' ')
    ), customer) AS customer
)
FROM import_batches
