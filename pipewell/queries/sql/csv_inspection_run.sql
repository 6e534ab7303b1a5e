-- uses: csv_rows
WITH counted AS (
    SELECT dataset, column_name, v, count(*) AS n, split_part(v, ' ', 1) AS day
    FROM (SELECT dataset, unnest(header) AS column_name, unnest(cells) AS v FROM csv_rows)
    GROUP BY dataset, column_name, v
), kinds AS (
    SELECT counted.*, CASE
        WHEN isfinite(try_cast(regexp_extract(v, number, 1) AS DOUBLE)) THEN 'number'
        WHEN regexp_full_match(day, mdy) AND year(try_strptime(day, '%m/%d/%Y')) >= 1 THEN 'date'
        WHEN regexp_full_match(day, iso) AND year(try_cast(day AS DATE)) >= 1 THEN 'date'
        WHEN regexp_full_match(v, dmy)
            AND try_strptime(v[:-3] || if(v[-2:] >= '69', '19', '20') || v[-2:], '%d-%b-%Y') IS NOT NULL THEN 'date'
        WHEN v IS NOT NULL THEN 'text' END AS kind
    FROM counted, text_rules
), types AS (
    SELECT dataset, column_name,
        sum(if(kind = 'number', n, 0))::BIGINT AS number_values, sum(if(kind = 'date', n, 0))::BIGINT AS date_values,
        sum(if(kind = 'text', n, 0))::BIGINT AS text_values,
        CASE greatest(number_values, date_values, text_values)
            WHEN text_values THEN 'text' WHEN number_values THEN 'number' ELSE 'date' END AS suggested_type
    FROM (SELECT DISTINCT dataset, unnest(header) AS column_name FROM csv_records WHERE is_header)
    LEFT JOIN kinds USING (dataset, column_name)
    GROUP BY dataset, column_name
)
SELECT types.*, count(v) AS distinct_misfits, first(v ORDER BY n DESC, v) AS commonest_misfit
FROM types LEFT JOIN kinds ON (kinds.dataset, kinds.column_name) = (types.dataset, types.column_name)
    AND suggested_type <> 'text' AND suggested_type <> kind
GROUP BY ALL
