"""Schemas for the raw tables and change feeds. Source values are always strings."""

DATASETS = ("segments", "wells")
SEGMENT_KEY = "pipeline_licence_segment_id"
WELL_KEY = "licence_number"

# Ingestion metadata added by the loader: a unique sequence number in source order and the load timestamp.
LOAD_COLUMNS = ("load_seq", "loaded_at")

SEGMENT_COLUMNS = (
    "pipeline_licence_segment_id",
    "licence_number",
    "segment_line_number",
    "licence_line_number",
    "ba_code",
    "company_name",
    "neb_pipeline_indicator",
    "pipeline_specification_id",
    "segment_status",
    "segment_from_facility",
    "segment_to_facility",
    "substance_1",
    "substance_2",
    "substance_3",
    "operating_environment",
    "pipe_material",
    "segment_length",
    "h2s_content",
    "h2s_release_volume",
    "h2s_release_level",
    "pipe_outside_diameter",
    "pipe_wall_thickness",
    "pipe_max_operating_pressure",
    "pipe_stress_level",
    "pipe_technical_standard",
    "pipe_internal_protection",
    "pipeline_external_protection",
    "pipeline_class_location",
    "bidirectional_pipeline_ind",
    "hdd_bored_ind",
    "liner_type",
    "liner_grade",
    "original_licence_number",
    "original_pipe_specification_id",
    "original_segment_line_number",
    "original_licence_issue_date",
    "licence_approval_date",
    "permit_approval_date",
    "permit_expiry_date",
    "last_occurrence_year",
    "mapped_unmapped",
    "geometry_source",
    "shape_length",
    "approx_lat",
    "approx_lon",
)

# Maps each raw well failure column to its normalised header in the source CSV files.
WELL_CSV_HEADERS = {
    "licence_number": "01.licence_number",
    "well_name": "02.well_name",
    "licensee_name": "03.licensee_name",
    "orig_ba_code": "04.orig_ba_code",
    "field_name": "05.field_name",
    "detection_date": "06.detection_date",
    "report_date": "07.report_date",
    "failure_type": "08.failure_type",
    "failure_cause": "09.failure_cause",
    "failure_top_depth_mkb": "10.failure_top_depth_(mkb)",
    "failure_bottom_depth_mkb": "11.failure_depth_bottom_(mkb)",
    "casing_string": "12.casing_string",
    "repair_status": "13.repair_status",
    "steam_scheme_type": "14.steam_scheme_type",
    "remarks": "15.remarks",
    "final_drill_date": "16.final_drill_date",
    "approx_lat": "approx_lat",
    "approx_lon": "approx_lon",
}
WELL_COLUMNS = tuple(WELL_CSV_HEADERS)
DEPTH_COLUMNS = ("failure_top_depth_mkb", "failure_bottom_depth_mkb")

AMENDMENT_COLUMNS = (
    "change_type",
    "pipeline_licence_segment_id",
    "licence_number",
    "company_name",
    "segment_status",
    "segment_to_facility",
    "substance_1",
    "operating_environment",
    "pipe_material",
    "segment_length",
    "h2s_content",
    "pipe_outside_diameter",
    "pipe_wall_thickness",
    "pipe_max_operating_pressure",
    "pipe_stress_level",
    "permit_approval_date",
    "last_occurrence_year",
    "shape_length",
    "approx_lat",
    "approx_lon",
)


def _build_ddl(typed_columns: str, string_columns: tuple[str, ...]) -> str:
    return ", ".join([typed_columns, *(f"{name} string" for name in string_columns)])


SEGMENTS_RAW_SCHEMA = _build_ddl(
    "load_seq bigint, loaded_at timestamp_ntz", SEGMENT_COLUMNS
)
WELLS_RAW_SCHEMA = _build_ddl("load_seq bigint, loaded_at timestamp_ntz", WELL_COLUMNS)
AMENDMENTS_SCHEMA = _build_ddl(
    "amendment_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz",
    AMENDMENT_COLUMNS,
)
CORRECTIONS_SCHEMA = _build_ddl(
    "correction_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz",
    (WELL_KEY, *DEPTH_COLUMNS),
)
