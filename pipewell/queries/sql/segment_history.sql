-- uses: segment_events
WITH events AS (
    SELECT pipeline_licence_segment_id AS segment_id, company_name, segment_status, pipe_max_operating_pressure_kpa,
        issued_at, withdrawn
    FROM segment_events
    QUALIFY row_number() OVER (PARTITION BY segment_id, issued_at ORDER BY amendment_id DESC) = 1
), effective AS (
    SELECT * FROM events
    WINDOW replay AS (PARTITION BY segment_id ORDER BY issued_at NULLS FIRST)
    QUALIFY withdrawn OR lag(withdrawn, 1, true) OVER replay
        OR lag(company_name) OVER replay IS DISTINCT FROM company_name
        OR lag(segment_status) OVER replay IS DISTINCT FROM segment_status
        OR lag(pipe_max_operating_pressure_kpa) OVER replay IS DISTINCT FROM pipe_max_operating_pressure_kpa
)
SELECT segment_id, (count(*) FILTER (NOT withdrawn) OVER replay)::INT AS version_no, company_name, segment_status,
    pipe_max_operating_pressure_kpa, issued_at AS valid_from, lead(issued_at) OVER replay AS valid_to
FROM effective
WINDOW replay AS (PARTITION BY segment_id ORDER BY issued_at NULLS FIRST)
QUALIFY NOT withdrawn
