-- uses: wells_strict_clean
SELECT coalesce(nullif(lower(trim(failure_cause, ' ')), ''), 'unknown') AS cause, band::INT AS band_top_m,
    count(*) AS failures,
    sum(least(failure_bottom_depth_mkb, band + 100) - greatest(failure_top_depth_mkb, band))::DECIMAL(20,2) AS damaged_m
FROM wells_strict_clean
JOIN range(0, 10001, 100) AS bands(band) ON failure_top_depth_mkb < band + 100 AND failure_bottom_depth_mkb >= band
WHERE failure_top_depth_mkb BETWEEN 0 AND failure_bottom_depth_mkb AND failure_bottom_depth_mkb <= 10000
GROUP BY ALL
