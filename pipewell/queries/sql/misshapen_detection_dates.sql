-- uses: text_rules
SELECT detection_date FROM well_failures_raw, text_rules WHERE NOT regexp_full_match(detection_date, dmy)
