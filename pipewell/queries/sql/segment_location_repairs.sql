-- uses: labelled_segments
-- Coordinates are held in whole hundredths of a degree, so that means round exactly.
WITH ends AS (
    SELECT DISTINCT segment_id, (100 * s.approx_lat_degrees)::BIGINT AS y, (100 * s.approx_lon_degrees)::BIGINT AS x,
        located AND abs(x) + abs(y) > 0 AS is_placed,
        unnest([raw.segment_from_facility, raw.segment_to_facility]) AS facility
    FROM labelled_segments s JOIN converted_segment_rows raw USING (row_id)
), facilities AS (
    SELECT facility, round(avg(y)) AS mean_y, round(avg(x)) AS mean_x
    FROM ends WHERE is_placed AND facility <> ''
    GROUP BY facility HAVING max(y) - min(y) <= 20 AND max(x) - min(x) <= 20
), proposals AS (
    SELECT segment_id, y, x, round(avg(mean_y)) AS near_y, round(avg(mean_x)) AS near_x,
        CASE WHEN abs(y) BETWEEN 9001 AND 18000 AND abs(x) <= 9000 THEN 'swapped'
            WHEN max(mean_y) - min(mean_y) <= 20 AND max(mean_x) - min(mean_x) <= 20 THEN 'neighbours'
            ELSE 'none' END AS method
    FROM ends LEFT JOIN facilities USING (facility) WHERE NOT is_placed GROUP BY segment_id, y, x
)
SELECT segment_id,
    (CASE method WHEN 'swapped' THEN x WHEN 'neighbours' THEN near_y END / 100)::DECIMAL(9,2) AS proposed_lat,
    (CASE method WHEN 'swapped' THEN y WHEN 'neighbours' THEN near_x END / 100)::DECIMAL(9,2) AS proposed_lon,
    method
FROM proposals
