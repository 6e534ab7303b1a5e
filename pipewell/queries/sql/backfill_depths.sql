-- uses: wells_strict_clean
WITH latest AS (
    SELECT licence_number, correction_id,
        try_cast(regexp_extract(failure_top_depth_mkb, number, 1) AS DECIMAL(10,2)) AS top,
        try_cast(regexp_extract(failure_bottom_depth_mkb, number, 1) AS DECIMAL(10,2)) AS bottom
    FROM depth_corrections, text_rules
    QUALIFY row_number() OVER (PARTITION BY licence_number ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT licence_number, if(correction_id IS NULL, w.failure_top_depth_mkb, top) AS failure_top_depth_mkb,
    if(correction_id IS NULL, w.failure_bottom_depth_mkb, bottom) AS failure_bottom_depth_mkb, correction_id
FROM wells_strict_clean w LEFT JOIN latest USING (licence_number)
