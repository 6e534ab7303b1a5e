-- uses: segment_ends
WITH RECURSIVE pipes AS (
    SELECT * FROM segment_ends WHERE source IS NOT NULL AND target IS NOT NULL
), links AS MATERIALIZED (
    SELECT source, target FROM pipes UNION SELECT target, source FROM pipes
), labels(facility, network_id) USING KEY (facility) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(news.network_id)
    FROM labels news JOIN links ON source = news.facility JOIN recurring.labels known ON known.facility = target
    WHERE news.network_id < known.network_id GROUP BY target
)
SELECT network_id, count(DISTINCT facility) AS facilities, count(source) AS segments,
    count(*) FILTER (exposed) AS exposed_segments, coalesce(sum(segment_length_km), 0)::DECIMAL(19,2) AS total_km
FROM labels LEFT JOIN pipes ON source = facility
GROUP BY network_id
