-- uses: linked_segments
SELECT CASE WHEN environment IS NULL THEN 'material' WHEN material IS NULL THEN 'environment' ELSE 'both' END
        AS factor_level,
    material, environment, count(*) AS segments, count(*) FILTER (exposed) AS exposed_segments,
    exposed_segments / segments AS exposed_share,
    exposed_share / (SELECT nullif(avg(exposed::INT), 0) FROM linked_segments) AS risk_ratio
FROM linked_segments
GROUP BY GROUPING SETS (material, environment, (material, environment))
