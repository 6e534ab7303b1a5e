"""Data quality audits of the raw and cleaned tables, intended for data stewards."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import strict_tables
from pipewell.operators import dedup, sketches
from pipewell.operators.columns import text_columns
from pipewell.operators.ordering import add_row_id
from pipewell.plans import amendments, cleaning_audits, networks, quality, strict
from pipewell.plans.strict import StrictProfile
from pipewell.queries import inputs
from pipewell.schemas import SEGMENT_KEY


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate segment IDs and well licences."""
    return inputs.apply_to_raw_tables(spark, data_dir, cleaning_audits.repeated_keys)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw row dropped by deduplication, with the row retained for the same key."""

    def select_keys_with_row_id(raw_df: DataFrame, profile: StrictProfile) -> DataFrame:
        return add_row_id(
            raw_df.select("load_seq", profile.key), "load_seq"
        ).selectExpr("row_id", f"{profile.key} AS key_value")

    return dedup.find_duplicate_rows(
        inputs.apply_to_raw_tables(spark, data_dir, select_keys_with_row_id),
        ["dataset", "key_value"],
        "row_id",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per column, the conflicting values lost by keeping only the first row per key."""
    return inputs.apply_to_raw_tables(
        spark,
        data_dir,
        lambda raw_df, profile: quality.duplicate_conflicts(raw_df, profile.key),
    )


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ only in case, surrounding spaces or leading zeros."""
    return inputs.apply_to_raw_tables(
        spark,
        data_dir,
        lambda raw_df, profile: quality.find_key_spelling_collisions(
            raw_df, profile.key
        ),
    )


def keys_lost_to_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments and wells dropped because their first row is invalid, even though a later row is valid."""
    return inputs.apply_to_raw_tables(
        spark, data_dir, cleaning_audits.keys_lost_to_first_row
    )


def audit_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct wall thickness values that are not plain numbers."""
    return cleaning_audits.find_non_numeric_wall_thicknesses(
        inputs.raw_segments(spark, data_dir)
    )


def audit_hyphen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the segments that strict cleaning drops for a hyphenated or serial permit date."""
    return cleaning_audits.find_hyphenated_dates(inputs.raw_segments(spark, data_dir))


def audit_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the other malformed permit dates that strict cleaning drops."""
    return cleaning_audits.find_malformed_dates(inputs.raw_segments(spark, data_dir))


def strict_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows rejected by strict cleaning and return the rejection reason for each."""
    base_dir = inputs.resolve_output_dir(spark, output_dir)

    def write_rejects(raw_df: DataFrame, profile: StrictProfile) -> DataFrame:
        rejects_df = strict_tables.store_rejects(
            raw_df, profile, f"{base_dir}/{profile.dataset}_rejects"
        )
        return rejects_df.selectExpr(
            "load_seq", f"{profile.key} AS key_value", "reason"
        )

    return inputs.apply_to_raw_tables(spark, data_dir, write_rejects)


def strict_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that fails to cast, so that all can be fixed in one pass."""
    return inputs.apply_to_raw_tables(spark, data_dir, cleaning_audits.cast_violations)


def lenient_strict_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of lenient and strict cleaning for each registry measure."""
    return cleaning_audits.compare_profiles(inputs.raw_segments(spark, data_dir))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string formats in each raw numeric and date column."""
    return inputs.apply_to_raw_tables(
        spark,
        data_dir,
        lambda raw_df, profile: quality.profile_value_formats(
            raw_df, profile.converted_columns
        ),
    )


def plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned rows with correctly typed but implausible values."""
    checks_by_dataset = {
        "segments": quality.SEGMENT_CHECKS,
        "wells": quality.WELL_CHECKS,
    }

    def run_checks(raw_df: DataFrame, profile: StrictProfile) -> DataFrame:
        return quality.find_failed_checks(
            strict.clean(raw_df, profile),
            profile.key,
            checks_by_dataset[profile.dataset],
        )

    return inputs.apply_to_raw_tables(spark, data_dir, run_checks)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diameter, wall thickness and pressure outliers within each material."""
    return quality.find_measure_outliers(inputs.segments(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants among the company names in both datasets."""
    return quality.find_company_name_variants(_read_company_names(spark, data_dir))


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each likely company name variant to its most frequent spelling, so that totals can be merged."""
    return quality.cluster_company_names(company_name_variants(spark, data_dir))


def _read_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    owners_df = inputs.raw_segments(spark, data_dir).select("company_name")
    return owners_df.union(inputs.raw_wells(spark, data_dir).select("licensee_name"))


def segment_location_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose locations for segments that cannot be spatially joined because they lack valid coordinates."""
    return networks.propose_locations(
        inputs.segments(spark, data_dir, *networks.ENDPOINT_COLUMNS)
    )


def amendment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct amendments that fail validation, with the rejection reason."""
    rejects_df = amendments.get_rejected_amendments(
        amendments.validate_amendments(inputs.read_amendment_feed(spark, data_dir))
    )
    return rejects_df.select(
        "amendment_id", "change_type", SEGMENT_KEY, "problem"
    ).distinct()


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify key, categorical and constant or empty columns."""
    return inputs.apply_to_raw_tables(
        spark,
        data_dir,
        lambda raw_df, _: sketches.estimate_column_cardinality(
            raw_df, text_columns(raw_df)
        ),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IDs, licences, companies and destination facilities occur in at least 1% of raw registry rows."""
    columns = [
        SEGMENT_KEY,
        "licence_number",
        "ba_code",
        "company_name",
        "segment_to_facility",
    ]
    return sketches.estimate_frequent_values(
        inputs.raw_segments(spark, data_dir), columns
    )
