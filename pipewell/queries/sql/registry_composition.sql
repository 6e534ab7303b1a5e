-- uses: labelled_segments
SELECT material, substance, permit_decade, count(*) AS segments,
    count(DISTINCT company_name) FILTER (company_name <> '') AS companies,
    coalesce(sum(segment_length_km), 0)::DECIMAL(19,2) AS total_km,
    sum(pipe_max_operating_pressure_kpa::DOUBLE * segment_length_km) FILTER (segment_length_km > 0)
        / sum(segment_length_km::DOUBLE) FILTER (segment_length_km > 0 AND pipe_max_operating_pressure_kpa IS NOT NULL)
        AS mean_pressure_kpa
FROM labelled_segments
GROUP BY CUBE (material, substance, permit_decade)
HAVING count(*) > 0
