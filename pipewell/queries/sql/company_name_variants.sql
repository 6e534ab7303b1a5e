-- uses: folded_company_names
-- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
WITH alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS stand_ins
    FROM (SELECT letter, (row_number() OVER ())::INT AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '.')) AS letter FROM folded_company_names))
), coded AS MATERIALIZED (
    SELECT name, n, translate(name, letters, stand_ins) AS code FROM folded_company_names, alphabet
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.code, b.code)::INT AS edit_distance,
    a.n AS rows_a, b.n AS rows_b
FROM coded a JOIN coded b ON a.name < b.name AND abs(len(a.code) - len(b.code)) <= 2
WHERE edit_distance <= 2
