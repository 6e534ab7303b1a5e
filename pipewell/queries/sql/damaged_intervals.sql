-- uses: converted_well_rows
-- A stretch starts at each top that no interval from further up reaches.
WITH spans AS (
    SELECT licence_number, top, bottom FROM converted_well_rows WHERE fault IS NULL AND top BETWEEN 0 AND bottom
), starts AS (
    SELECT DISTINCT licence_number, top AS top_mkb FROM spans a
    WHERE NOT EXISTS (FROM spans b WHERE b.licence_number = a.licence_number AND b.top < a.top AND b.bottom >= a.top)
)
SELECT spans.licence_number,
    (row_number() OVER (PARTITION BY spans.licence_number ORDER BY top_mkb))::INT AS stretch_no,
    top_mkb, max(bottom) AS bottom_mkb, count(*) AS reports
FROM spans ASOF JOIN starts ON spans.licence_number = starts.licence_number AND top >= top_mkb
GROUP BY spans.licence_number, top_mkb
