-- uses: converted_segment_rows
SELECT load_seq, pipeline_licence_segment_id, company_name, segment_status, segment_to_facility, substance_1,
    operating_environment, pipe_material, segment_length AS segment_length_km,
    h2s_content AS h2s_content_mol_percentage, pipe_outside_diameter AS pipe_outside_diameter_mm,
    pipe_wall_thickness AS pipe_wall_thickness_mm, pipe_max_operating_pressure AS pipe_max_operating_pressure_kpa,
    pipe_stress_level AS pipe_stress_level_yield_strength, date_text AS permit_approval_date, last_occurrence_year,
    shape_length AS shape_length_meters, approx_lat AS approx_lat_degrees, approx_lon AS approx_lon_degrees, raw_date
FROM (
    SELECT *, permit_approval_date AS raw_date,
        CASE WHEN NOT regexp_full_match(raw_date, '[0-9]+') THEN raw_date
            WHEN raw_date::DOUBLE - 1 <= DATE '9999-12-31' - DATE '1900-01-01'
            THEN (DATE '1900-01-01' + (raw_date::INT - 1))::TEXT END AS date_text
    FROM converted_segment_rows WHERE is_first AND licence_number <> ''
)
WHERE contains(date_text, '-')
