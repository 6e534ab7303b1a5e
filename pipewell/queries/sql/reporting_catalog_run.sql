-- uses: segments_strict_clean, wells_strict_clean
WITH typed AS (
    SELECT *, nullif(regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS company_key,
        CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN [floor(lat * 2), floor(lon * 2)] END AS cell
    FROM (
        SELECT true AS is_segment, company_name, approx_lat_degrees AS lat, approx_lon_degrees AS lon,
            permit_approval_date AS day, 19 - list_count([UNPACK(COLUMNS(*)::TEXT)]) AS gaps
        FROM segments_strict_clean
        UNION ALL
        SELECT false, company_name, approx_lat_degrees, approx_lon_degrees, detection_date,
            17 - list_count([UNPACK(COLUMNS(*)::TEXT)])
        FROM wells_strict_clean)
)
SELECT table_name, count(day) AS row_count, column_count,
    coalesce(sum(gaps + (company_key IS NULL)::INT + 2 * (cell IS NULL)::INT), 0)::BIGINT AS null_cells,
    NULL::BIGINT AS segments_matched, NULL::BIGINT AS failures_matched
FROM (VALUES ('pipelines_mod', 22, true), ('well_failures_mod', 20, false)) AS t(table_name, column_count, is_segment)
LEFT JOIN typed USING (is_segment) GROUP BY table_name, column_count
UNION ALL SELECT 'companies', count(DISTINCT company_key), 2, 0,
    count(company_key) FILTER (is_segment), count(company_key) FILTER (NOT is_segment) FROM typed
UNION ALL SELECT 'cells', count(DISTINCT cell), 4, 0,
    count(cell) FILTER (is_segment), count(cell) FILTER (NOT is_segment) FROM typed
UNION ALL SELECT 'calendar', coalesce(max(day) - min(day) + 1, 0), 4, 0,
    count(day) FILTER (is_segment), count(day) FILTER (NOT is_segment) FROM typed
