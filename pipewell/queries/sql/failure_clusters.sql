-- uses: located_failures
WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.licence_number, b.licence_number AS other
    FROM located_failures a JOIN located_failures b ON b.lat BETWEEN a.lat - 0.03 AND a.lat + 0.03
    WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 3
), counted AS (
    SELECT licence_number, count(*) AS neighbours FROM near GROUP BY ALL
), core_links AS MATERIALIZED (
    SELECT near.* FROM near JOIN counted USING (licence_number) WHERE neighbours >= 5
), labels(core, label) USING KEY (core) AS (
    SELECT licence_number, licence_number FROM counted WHERE neighbours >= 5
    UNION ALL
    SELECT known.core, min(news.label)
    FROM labels news JOIN core_links ON other = news.core JOIN recurring.labels known ON known.core = licence_number
    WHERE news.label < known.label GROUP BY known.core
)
SELECT licence_number, neighbours,
    CASE WHEN neighbours >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
    min(label) AS cluster_id
FROM counted JOIN near USING (licence_number) LEFT JOIN labels ON core = other
GROUP BY licence_number, neighbours
