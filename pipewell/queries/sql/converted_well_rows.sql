-- uses: text_rules
-- Failure reports with their converted values and the first rule that each fails on its own.
WITH typed AS (
    SELECT *, row_number() OVER (ORDER BY load_seq) AS row_id,
        row_number() OVER (PARTITION BY licence_number ORDER BY load_seq) = 1 AS is_first,
        [try_strptime(d[:-3] || if(d[-2:] >= '70', '19', '20') || d[-2:], '%d-%b-%Y')::DATE
            FOR d IN [detection_date, report_date, final_drill_date]] AS days,
        try_cast(regexp_extract(failure_top_depth_mkb, number, 1) AS DECIMAL(10,2)) AS top,
        try_cast(regexp_extract(failure_bottom_depth_mkb, number, 1) AS DECIMAL(10,2)) AS bottom,
        try_cast(regexp_extract(approx_lat, number, 1) AS DECIMAL(9,2)) AS approx_lat_degrees,
        try_cast(regexp_extract(approx_lon, number, 1) AS DECIMAL(9,2)) AS approx_lon_degrees
    FROM well_failures_raw, text_rules
)
SELECT *,
    [v FOR v IN [
        ('detection_date', detection_date, days[1] IS NULL),
        ('report_date', report_date, days[2] IS NULL),
        ('final_drill_date', final_drill_date, days[3] IS NULL),
        ('failure_top_depth_mkb', failure_top_depth_mkb, top IS NULL),
        ('failure_bottom_depth_mkb', failure_bottom_depth_mkb, bottom IS NULL),
        ('approx_lat', approx_lat, approx_lat_degrees IS NULL),
        ('approx_lon', approx_lon, approx_lon_degrees IS NULL)
    ]::STRUCT(name TEXT, raw TEXT, failed BOOL)[] IF v.raw IS NOT NULL AND v.failed] AS bad_values,
    CASE WHEN coalesce(licence_number, '') = '' THEN 'no_licence'
        WHEN '' IN (coalesce(failure_top_depth_mkb, ''), coalesce(failure_bottom_depth_mkb, '')) THEN 'no_depth'
        WHEN '' IN (coalesce(detection_date, ''), coalesce(report_date, ''), coalesce(final_drill_date, ''))
            THEN 'no_date'
        WHEN NOT (regexp_full_match(detection_date, dmy) AND regexp_full_match(report_date, dmy)
            AND regexp_full_match(final_drill_date, dmy)) THEN 'date_shape'
        WHEN len(bad_values) > 0 THEN 'unconvertible' END AS fault,
    struct_pack(
        licence_number, well_name, company_name := licensee_name, field_name, detection_date := days[1],
        report_date := days[2], failure_type, failure_cause, casing_string, repair_status, remarks,
        final_drill_date := days[3], approx_lat_degrees, approx_lon_degrees) AS clean
FROM typed
