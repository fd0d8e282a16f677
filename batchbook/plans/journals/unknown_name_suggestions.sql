-- Compares every unknown name with every known one. DuckDB counts edits in bytes, so each
-- letter that stays outside ASCII is first given a one-byte stand-in.
WITH unknown AS (SELECT kind, value, count(*) AS n_rows FROM {{lines_with_missing_masters}} GROUP BY ALL),
folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(value)), ' +', ' ', 'g'), ' ') AS text
    FROM (
        SELECT kind, value, false AS known FROM unknown
        UNION ALL SELECT doctype, name, true FROM party_records WHERE doctype <> 'Address'
        UNION ALL SELECT doctype, name, true FROM setup_records WHERE doctype = 'Account'
    )
), narrow AS (
    SELECT * REPLACE (translate(text, (
        SELECT coalesce(string_agg(DISTINCT letter, ''), '')
        FROM (SELECT unnest(regexp_extract_all(text, '[^\x00-\x7f]')) AS letter FROM folded)
    ), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text)
    FROM folded
), nearest AS (
    SELECT u.kind, u.value, k.value AS suggestion, levenshtein(u.text, k.text) AS distance
    FROM narrow u JOIN narrow k ON k.kind = u.kind AND k.known AND NOT u.known
    WHERE abs(length(u.text) - length(k.text)) <= 2 AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.kind, u.value ORDER BY distance, k.value) = 1
)
SELECT * FROM unknown LEFT JOIN nearest USING (kind, value)
