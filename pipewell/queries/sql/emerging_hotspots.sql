-- uses: located_failures
WITH cells AS (
    SELECT cell_row, cell_col, count(*) FILTER (age <= 4) AS recent_failures,
        count(*) FILTER (age BETWEEN 5 AND 9) AS earlier_failures, max(age) <= 4 AS is_new
    FROM (SELECT *, max(year(detection_date)) OVER () - year(detection_date) AS age FROM located_failures)
    GROUP BY ALL HAVING min(age) <= 9
)
SELECT * EXCLUDE (is_new),
    recent_failures / nullif(sum(recent_failures) OVER (), 0) AS recent_share,
    earlier_failures / nullif(sum(earlier_failures) OVER (), 0) AS earlier_share,
    recent_share / nullif(earlier_share, 0) AS share_ratio, is_new
FROM cells
