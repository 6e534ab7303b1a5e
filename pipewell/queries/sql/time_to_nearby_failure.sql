-- uses: exposure_since_permit
WITH years AS (
    SELECT material, ((coalesce(first_since, last_day) - e.permit_approval_date) // 365)::INT AS year_no,
        (sum(count(*)) OVER (PARTITION BY material ORDER BY year_no DESC))::BIGINT AS at_risk,
        count(first_since) AS events, count(*) - count(first_since) AS censored
    FROM exposure_since_permit e JOIN labelled_segments s ON e.segment_id IS NOT DISTINCT FROM s.segment_id,
        (SELECT max(detection_date) AS last_day FROM wells_strict_clean)
    WHERE e.permit_approval_date <= last_day
    GROUP BY material, year_no
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY material ORDER BY year_no) AS survival FROM years
