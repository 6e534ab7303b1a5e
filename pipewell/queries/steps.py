"""Individual cleaning steps, each applied in isolation to a full raw table to show its effect."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.functions import dates, numbers, text
from pipewell.operators import (
    aggregates,
    columns,
    dedup,
    filters,
    ordering,
    profiling,
    updates,
)
from pipewell.plans import strict
from pipewell.queries import inputs
from pipewell.schemas import DEPTH_COLUMNS, SEGMENT_KEY, WELL_COLUMNS, WELL_KEY
from pipewell.sources.csv_dataset import CsvDataset, read_csv
from pipewell.sources.csv_records import read_archived_records
from pipewell.sources.tables import CsvExport, StoredTable, scan_table

_PERMIT_DATE_COLUMN = "permit_approval_date"
_SEGMENT_PROFILE = strict.SEGMENTS


def _select_raw_segments(
    spark: SparkSession, data_dir: str, *expressions: str
) -> DataFrame:
    return inputs.raw_segments(spark, data_dir).selectExpr("load_seq", *expressions)


def _select_raw_wells(
    spark: SparkSession, data_dir: str, *expressions: str
) -> DataFrame:
    return inputs.raw_wells(spark, data_dir).selectExpr("load_seq", *expressions)


def registry_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry CSV files as string columns, treating empty fields and missing-value tokens as null."""
    return read_csv(spark, inputs.csv_folder(spark, data_dir, "segment_csv")).rows()


def failure_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the normalized column names of the failure CSV files with their non-null counts."""
    csv_dataset = CsvDataset(
        read_archived_records(scan_table(spark, data_dir, "well_csv"))
    )
    return profiling.profile_columns(csv_dataset.rows(keep=())).select(
        "column_no", "column_name", "non_null_count"
    )


def raw_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows and columns of the raw registry."""
    return inputs.raw_segments(spark, data_dir)


def appended_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the depth correction schema and append the corrections to it."""
    corrections_df = inputs.read_correction_feed(spark, data_dir)
    table = StoredTable(spark, inputs.resolve_output_dir(spark))
    table.create_like(corrections_df)
    table.append(corrections_df)
    return table.read()


def reloaded_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the registry's working copy with the raw rows."""
    working_copy = StoredTable(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/segments_working_copy"
    )
    return working_copy.replace(inputs.raw_segments(spark, data_dir))


def exported_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the raw failure reports through CSV. Empty strings become null, as CSV does not distinguish them."""
    reports_df = columns.blank_to_null(
        _select_raw_wells(spark, data_dir, *WELL_COLUMNS), WELL_COLUMNS
    )
    return CsvExport(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/reports"
    ).replace(reports_df)


def raw_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of both raw tables."""
    return inputs.apply_to_raw_tables(
        spark, data_dir, lambda raw_df, _: profiling.shape(raw_df)
    )


def raw_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column with its data type and non-null count."""
    return inputs.apply_to_raw_tables(
        spark, data_dir, lambda raw_df, _: profiling.profile_columns(raw_df)
    )


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column and rank the columns by ascending null count."""
    return inputs.apply_to_raw_tables(
        spark, data_dir, lambda raw_df, _: profiling.count_nulls(raw_df)
    )


def permits_with_a_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw permit dates that contain a space, which usually precedes a time component."""
    return profiling.audit_like(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        _PERMIT_DATE_COLUMN,
        "% %",
    )


def misshapen_detection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw detection dates that do not match the day-month-year format, e.g. 5-Jan-85."""
    return profiling.audit_pattern(
        inputs.raw_wells(spark, data_dir), "detection_date", dates.DMY
    )


def measured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the registry key and the columns that cleaning casts to numeric or date types."""
    column_names = [SEGMENT_KEY, *_SEGMENT_PROFILE.converted_columns]
    return columns.select_columns(inputs.raw_segments(spark, data_dir), column_names)


def columns_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the registry's measurement columns to include their units."""
    return columns.rename_columns(
        _select_raw_segments(spark, data_dir, *_SEGMENT_PROFILE.renamed),
        _SEGMENT_PROFILE.renamed,
    )


def without_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the registry columns that no analysis uses."""
    return columns.drop_columns(
        inputs.raw_segments(spark, data_dir), _SEGMENT_PROFILE.dropped
    )


def with_correction_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null ``correction_id`` column to the reported depths."""
    return columns.add_column(
        _select_raw_wells(spark, data_dir, WELL_KEY, *DEPTH_COLUMNS),
        "correction_id",
        "bigint",
    )


def numbered_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row IDs 1..n to the raw registry rows in source order."""
    return ordering.add_row_id(
        _select_raw_segments(spark, data_dir, SEGMENT_KEY), "load_seq"
    )


def permits_without_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate permit dates at the first space, leaving values without a space unchanged."""
    permits_df = _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN)
    return columns.update_where(
        permits_df,
        _PERMIT_DATE_COLUMN,
        text.first_token(_PERMIT_DATE_COLUMN),
        f"{_PERMIT_DATE_COLUMN} LIKE '% %'",
    )


def zero_filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty H2S content, wall thickness and stress level values with '0'."""
    column_names = _SEGMENT_PROFILE.zero_if_empty
    return columns.fill_blank(
        _select_raw_segments(spark, data_dir, *column_names), column_names
    )


def nulled_empty_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty permit dates with null."""
    return columns.blank_to_null(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        [_PERMIT_DATE_COLUMN],
    )


def nulled_invalid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set mapped lengths and occurrence years to null unless they are unsigned numbers."""
    column_names = _SEGMENT_PROFILE.null_unless_unsigned
    return columns.invalid_to_null(
        _select_raw_segments(spark, data_dir, *column_names),
        column_names,
        numbers.UNSIGNED,
    )


def exactly_typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the registry's numeric columns to their decimal and integer types, returning null on failure."""
    column_types = _SEGMENT_PROFILE.number_types
    return columns.cast_columns(
        _select_raw_segments(spark, data_dir, *column_types),
        column_types,
        on_error="null",
    )


def reports_with_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports where the licence or either depth is null or empty."""
    required_columns = [WELL_KEY, *DEPTH_COLUMNS]
    return filters.drop_missing(
        _select_raw_wells(spark, data_dir, *required_columns), required_columns
    )


def non_null_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registry rows whose permit date is null."""
    return filters.drop_null(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        [_PERMIT_DATE_COLUMN],
    )


def unhyphenated_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registry rows whose permit date contains a hyphen."""
    return filters.drop_like(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        _PERMIT_DATE_COLUMN,
        "%-%",
    )


def well_shaped_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registry rows whose permit date is present but not in month/day/year format."""
    return filters.drop_not_matching(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        _PERMIT_DATE_COLUMN,
        dates.MDY,
    )


def unamended_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registry rows whose segment ID appears in the amendment feed."""
    segments_df = _select_raw_segments(spark, data_dir, SEGMENT_KEY)
    return updates.delete_matching(
        segments_df, inputs.read_amendment_feed(spark, data_dir), [SEGMENT_KEY]
    )


def reports_with_first_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every report with the depths from its well's first report."""
    reports_df = _select_raw_wells(spark, data_dir, WELL_KEY, *DEPTH_COLUMNS)
    return updates.update_from(
        reports_df, reports_df, [WELL_KEY], DEPTH_COLUMNS, ["load_seq"]
    )


def reports_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count and average top depth per field."""
    depths_df = _select_raw_wells(
        spark,
        data_dir,
        "field_name",
        f"{numbers.coerce_numeric(DEPTH_COLUMNS[0])} AS depth",
    )
    return aggregates.group_summary(
        depths_df, "field_name", "depth", "reports", "avg_top_depth"
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of raw material and environment values."""
    return aggregates.distinct_values(
        inputs.raw_segments(spark, data_dir), ["pipe_material", "operating_environment"]
    )


def numbered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers to each well's reports in source order."""
    return dedup.add_row_number(
        _select_raw_wells(spark, data_dir, WELL_KEY), [WELL_KEY], ["load_seq"]
    )


def first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by well, keeping all columns of the first report."""
    return dedup.dedup_keep_first(
        inputs.raw_wells(spark, data_dir), [WELL_KEY], ["load_seq"]
    )


def reports_by_licensee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the reports by licensee (nulls last), then by source order, and add a ``position`` column."""
    reports_df = _select_raw_wells(spark, data_dir, "licensee_name", WELL_KEY)
    sort_columns = ["licensee_name", "load_seq"]
    return ordering.sort_rows(
        dedup.add_row_number(
            reports_df, [], ordering.sort_keys(sort_columns), "position"
        ),
        sort_columns,
    )


def first_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw registry rows."""
    return ordering.head(inputs.raw_segments(spark, data_dir), ["load_seq"])


def last_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five raw registry rows."""
    return ordering.tail(inputs.raw_segments(spark, data_dir), ["load_seq"])


def licence_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null, empty and blank licence numbers. ``is_empty`` is null when the licence is null."""
    flag_expressions = (
        "licence_number IS NULL AS is_null",
        "licence_number = '' AS is_empty",
    )
    return _select_raw_segments(
        spark,
        data_dir,
        *flag_expressions,
        f"{text.is_blank('licence_number')} AS is_blank",
    )


def permit_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag permit dates that contain a hyphen or a space."""
    return _select_raw_segments(
        spark,
        data_dir,
        f"{_PERMIT_DATE_COLUMN} LIKE '%-%' AS has_hyphen",
        f"{_PERMIT_DATE_COLUMN} LIKE '% %' AS has_space",
    )


def permit_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each permit date against the numeric and date patterns used by the cleaning rules."""
    patterns = {
        "signed": numbers.SIGNED,
        "unsigned": numbers.UNSIGNED,
        "digits": numbers.DIGITS,
        "mdy": dates.MDY,
        "dmy": dates.DMY,
    }
    match_expressions = (
        f"{text.matches_fully(_PERMIT_DATE_COLUMN, pattern)} AS is_{name}"
        for name, pattern in patterns.items()
    )
    return _select_raw_segments(spark, data_dir, *match_expressions)


def trimmed_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs, from the wall thickness."""
    return _select_raw_segments(
        spark, data_dir, "trim(pipe_wall_thickness) AS pipe_wall_thickness"
    )


def permit_day_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substring before the first space in each permit date."""
    return _select_raw_segments(
        spark, data_dir, f"{text.first_token(_PERMIT_DATE_COLUMN)} AS day_text"
    )


def permits_as_iso_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format month/day/year permit dates as YYYY-MM-DD strings."""
    return _select_raw_segments(
        spark, data_dir, f"string({dates.parse_mdy(_PERMIT_DATE_COLUMN)}) AS iso_text"
    )


def leniently_typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the registry's numeric columns to double, returning null for unparseable values."""
    column_names = list(_SEGMENT_PROFILE.number_types)
    return columns.map_columns(
        _select_raw_segments(spark, data_dir, *column_names),
        column_names,
        numbers.coerce_numeric,
    )


def serial_permit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all-digit permit dates as serial dates, using both the 1900-01-01 and spreadsheet epochs."""
    return _select_raw_segments(
        spark,
        data_dir,
        f"{dates.serial_to_date(_PERMIT_DATE_COLUMN)} AS calendar_date",
        f"{dates.serial_to_date(_PERMIT_DATE_COLUMN, dates.SPREADSHEET_EPOCH)} AS spreadsheet_date",
    )


def strict_permit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse permit dates that exactly match the month/day/year format."""
    return columns.map_columns(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        [_PERMIT_DATE_COLUMN],
        dates.parse_mdy,
    )


def strict_well_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three report date columns, mapping two-digit years 70-99 to the 1900s."""
    column_names = strict.WELLS.date_columns
    return columns.map_columns(
        _select_raw_wells(spark, data_dir, *column_names),
        column_names,
        strict.WELLS.parse_date,
    )


def lenient_permit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse permit dates in month/day/year or ISO format, ignoring any time component."""
    return columns.map_columns(
        _select_raw_segments(spark, data_dir, _PERMIT_DATE_COLUMN),
        [_PERMIT_DATE_COLUMN],
        dates.parse_date_any,
    )
