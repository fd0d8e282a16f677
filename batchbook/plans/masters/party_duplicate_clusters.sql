-- Compares every pair of names. DuckDB counts edits in bytes, so each letter that stays outside
-- ASCII is first given a one-byte stand-in.
WITH RECURSIVE folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(name)), ' +', ' ', 'g'), ' ') AS text,
        row_number() OVER (ORDER BY length(name), name, doctype) AS id
    FROM (SELECT DISTINCT doctype, name FROM party_records)
    WHERE doctype IN ('Customer', 'Supplier')
), parties AS (
    SELECT * REPLACE (translate(text, (
        SELECT coalesce(string_agg(DISTINCT letter, ''), '')
        FROM (SELECT unnest(regexp_extract_all(text, '[^\x00-\x7f]')) AS letter FROM folded)
    ), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text)
    FROM folded
), links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM parties a JOIN parties b USING (doctype)
    WHERE abs(length(a.text) - length(b.text)) <= 1 AND levenshtein(a.text, b.text) <= 1
), reached AS (
    SELECT id, id AS start FROM parties
    UNION
    SELECT b, start FROM reached JOIN links ON a = id WHERE start < b
)
SELECT p.doctype, p.name, head.name AS cluster_name, count(*) OVER (PARTITION BY start) AS cluster_size
FROM parties p
JOIN (SELECT id, min(start) AS start FROM reached GROUP BY id) USING (id)
JOIN parties head ON head.id = start
