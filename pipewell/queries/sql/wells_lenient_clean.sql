-- uses: csv_rows
WITH firsts AS (
    SELECT cells,
        [CASE WHEN isfinite(n) THEN n END
            FOR n IN [try_cast(regexp_extract(c, number, 1) AS DOUBLE) FOR c IN cells]] AS numbers,
        [CASE WHEN regexp_full_match(c, dmy)
            THEN try_strptime(c[:-3] || if(c[-2:] >= '69', '19', '20') || c[-2:], '%d-%b-%Y')::DATE END
            FOR c IN cells] AS days
    FROM csv_rows, text_rules
    WHERE dataset = 'wells'
    QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY row_no) = 1
)
SELECT cells[1] AS licence_number, cells[3] AS company_name,
    numbers[10] AS failure_top_depth_mkb, numbers[11] AS failure_bottom_depth_mkb,
    numbers[17] AS lat, numbers[18] AS lon,
    days[6] AS detection_date, days[7] AS report_date, days[16] AS final_drill_date
FROM firsts
