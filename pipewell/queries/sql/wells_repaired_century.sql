-- uses: converted_well_rows
SELECT licence_number, moved[1] AS detection_date, moved[2] AS report_date, moved[3] AS final_drill_date,
    len([d FOR d IN days IF d > loaded_at::DATE])::INT AS dates_moved, (moved[1] - moved[3])::INT AS age_days
FROM (
    SELECT licence_number, loaded_at, days,
        [if(d > loaded_at::DATE, (d - INTERVAL 100 YEARS)::DATE, d) FOR d IN days] AS moved
    FROM converted_well_rows WHERE is_first AND fault IS NULL
)
