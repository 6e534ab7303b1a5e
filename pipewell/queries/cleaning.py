"""Queries that transform raw deliveries into clean tables."""

import zlib
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import csv_export, reporting_catalog, risk_report, strict_tables
from pipewell.operators.profiling import profile_columns
from pipewell.plans import cleaning_audits, lenient, repairs, strict
from pipewell.plans.strict import StrictProfile
from pipewell.queries import inputs
from pipewell.session import map_concurrently
from pipewell.sources.csv_dataset import CsvDataset
from pipewell.sources.csv_records import read_archived_records
from pipewell.sources.scratch import stage
from pipewell.sources.tables import read_table, scan_table


def segments_lenient_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the registry files as one typed row per segment, replacing invalid values with null."""
    csv_dataset = csv_export.open_delivery(
        spark, inputs.csv_folder(spark, data_dir, "segment_csv"), lenient.SEGMENTS
    )
    exported, _ = csv_export.export_clean(
        csv_dataset, lenient.SEGMENTS, inputs.resolve_output_dir(spark, output_dir)
    )
    return exported


def wells_lenient_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the failure files as one typed row per well licence, replacing invalid values with null."""
    csv_dataset = csv_export.open_delivery(
        spark, inputs.csv_folder(spark, data_dir, "well_csv"), lenient.WELLS
    )
    exported, _ = csv_export.export_clean(
        csv_dataset, lenient.WELLS, inputs.resolve_output_dir(spark, output_dir)
    )
    return exported


def failures_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's failed wells in the failure files, and average their top depth."""
    csv_dataset = CsvDataset(
        read_archived_records(scan_table(spark, data_dir, "well_csv"))
    )
    return lenient.failures_by_company(lenient.clean(csv_dataset, lenient.WELLS))


def lenient_export_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full CSV export job and return the size and missing value counts of each export."""
    csv_dirs = map_concurrently(
        spark, partial(inputs.csv_folder, spark, data_dir), inputs.CSV_ARCHIVES
    )
    return csv_export.run_csv_export(
        spark, *csv_dirs, inputs.resolve_output_dir(spark, output_dir)
    )


def segments_strict_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed segment table: unique, licensed segments with a valid permit date."""
    target_path = f"{inputs.resolve_output_dir(spark, output_dir)}/segments"
    return strict_tables.rebuild_table(
        inputs.raw_segments(spark, data_dir), strict.SEGMENTS, target_path
    )


def wells_strict_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed failure table: unique well licences with both depths and all three dates."""
    target_path = f"{inputs.resolve_output_dir(spark, output_dir)}/wells"
    return strict_tables.rebuild_table(
        inputs.raw_wells(spark, data_dir), strict.WELLS, target_path
    )


def strict_rebuild_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full strict rebuild job and reconcile raw row counts at each stage."""
    output_root = inputs.resolve_output_dir(spark, output_dir)
    return strict_tables.run_strict_rebuild(
        inputs.raw_segments(spark, data_dir),
        inputs.raw_wells(spark, data_dir),
        segments_target=f"{output_root}/segments",
        wells_target=f"{output_root}/wells",
        report_dir=f"{output_root}/reports",
    )


def describe_clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both typed tables and list each stored column with its data type and non-null count."""
    output_root = inputs.resolve_output_dir(spark, output_dir)

    def rebuild_and_describe(raw: DataFrame, profile: StrictProfile) -> DataFrame:
        return profile_columns(
            strict_tables.rebuild_table(
                raw, profile, f"{output_root}/{profile.dataset}"
            )
        )

    return inputs.apply_to_raw_tables(spark, data_dir, rebuild_and_describe)


def segments_repaired_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed segment table, also accepting serial, ISO and timestamped permit dates."""
    assessed = stage(
        repairs.assess_with_date_fallbacks(inputs.raw_segments(spark, data_dir))
    )
    return strict_tables.publish(
        assessed, f"{inputs.resolve_output_dir(spark, output_dir)}/segments_repaired"
    )


def wells_repaired_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract a century from two-digit years parsed as future dates, and return each well's age at failure."""
    return repairs.repair_century(inputs.clean_wells(spark, data_dir))


def risk_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish any risk dashboard tables not yet written for this input, and return the dashboard's segment table."""
    raw_tables = inputs.raw_segments(spark, data_dir), inputs.raw_wells(spark, data_dir)
    return risk_report.run_risk_report(
        *raw_tables, inputs.resolve_output_dir(spark, output_dir), run_id
    )


def caseless_rebuild_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild both typed tables with case- and accent-insensitive keys, and count the raw rows per retained key."""
    output_root = inputs.resolve_output_dir(spark, output_dir)
    raw_tables = inputs.raw_segments(spark, data_dir), inputs.raw_wells(spark, data_dir)
    target_paths = (
        f"{output_root}/{name}" for name in ("segments", "wells", "reports")
    )
    strict_tables.run_strict_rebuild(
        *raw_tables, *target_paths, key_collation=strict.CASE_INSENSITIVE_COLLATION
    )

    def count_raw_rows(raw: DataFrame, profile: StrictProfile) -> DataFrame:
        typed = read_table(spark, f"{output_root}/{profile.dataset}")
        return cleaning_audits.count_raw_rows_per_key(
            raw,
            typed,
            replace(profile, key_collation=strict.CASE_INSENSITIVE_COLLATION),
        )

    return inputs.apply_to_raw_tables(spark, data_dir, count_raw_rows)


def csv_link_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read both CSV deliveries and export the failures within 1 km and 5 km of each segment, at full precision."""
    csv_dirs = map_concurrently(
        spark, partial(inputs.csv_folder, spark, data_dir), inputs.CSV_ARCHIVES
    )
    return csv_export.run_csv_link(
        spark, *csv_dirs, inputs.resolve_output_dir(spark, output_dir)
    )


def reporting_catalog_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the typed tables and their company, cell and calendar lookups in a namespace derived from the output path."""
    output_root = inputs.resolve_output_dir(spark, output_dir)
    raw_tables = inputs.raw_segments(spark, data_dir), inputs.raw_wells(spark, data_dir)
    return reporting_catalog.publish_catalog(
        *raw_tables, f"reporting_{zlib.crc32(output_root.encode()):08x}", output_root
    )
