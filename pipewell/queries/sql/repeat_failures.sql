-- uses: converted_well_rows
SELECT licence_number, (row_number() OVER by_date)::INT AS event_no, day AS detection_date, count(*) AS reports,
    arg_min(top, load_seq) AS failure_top_depth_mkb, (day - lag(day) OVER by_date)::INT AS days_since_previous
FROM (SELECT licence_number, load_seq, top, days[1] AS day FROM converted_well_rows WHERE fault IS NULL)
GROUP BY licence_number, day
WINDOW by_date AS (PARTITION BY licence_number ORDER BY day)
QUALIFY count(*) OVER (PARTITION BY licence_number) > 1
