"""Command-line interface for running batch jobs, streaming jobs and named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pipewell import schemas
from pipewell.errors import SchemaError, UnconvertibleValueError
from pipewell.jobs import (
    csv_export,
    csv_inspection,
    raw_tables,
    reporting_catalog,
    risk_report,
    strict_tables,
    table_updates,
)
from pipewell.plans import deliveries, exposure, geography, lenient, strict
from pipewell.plans.facts import segment_facts
from pipewell.queries.catalog import all_queries
from pipewell.session import build_session
from pipewell.sources.csv_records import read_records
from pipewell.sources.tables import StoredTable, read_table
from pipewell.streaming import clean_tables, monitors
from pipewell.streaming.correction_match import match_corrections
from pipewell.streaming.feeds import read_parquet_stream


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of source tables and write its result under --output."""
    query_fn = all_queries()[name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, data_dir, output)
        if accepts_output_dir
        else query_fn(spark, data_dir)
    )
    return (
        StoredTable(spark, f"{output}/results/{name}").replace(result_df)
        if output
        else result_df
    )


def audit_files(
    spark: SparkSession, files: str, *, multiline: bool = False
) -> DataFrame:
    """Check headers and count malformed records for each CSV file in a directory, highest count first."""
    audit_df = deliveries.audit_files(read_records(spark, files, multiline))
    return audit_df.orderBy(
        (audit_df.short_records + audit_df.long_records).desc(), "file_name"
    )


def inspect_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Profile a CSV file or directory: head and tail, nulls, malformed records, column types and type mismatches."""
    reports = csv_inspection.inspect_delivery(spark, files, output)
    reports["preview"].orderBy("side", "row_no").show(truncate=120)
    profile_df = (
        reports["missing_values"]
        .join(reports["column_types"], "column_name")
        .orderBy("column_no")
    )
    profile_df.show(profile_df.count(), truncate=40)
    print(f"Records with too many fields: {reports['long_records'].count()}")
    return reports["misfits"].orderBy("records", ascending=False)


def export_csv(
    spark: SparkSession, segment_files: str, well_files: str, output: str
) -> DataFrame:
    """Clean the segment and well CSV files in lenient mode and export them with the company summary."""
    return csv_export.run_csv_export(spark, segment_files, well_files, output)


def link_csv(
    spark: SparkSession,
    segment_files: str,
    well_files: str,
    output: str,
    *,
    near_km: float = 1.0,
    far_km: float = 5.0,
) -> DataFrame:
    """Clean the segment and well CSV files in lenient mode and export each segment with its nearby failures."""
    return csv_export.run_csv_link(
        spark, segment_files, well_files, output, near_km, far_km
    )


def load_wells(spark: SparkSession, well_files: str, raw_table: str) -> DataFrame:
    """Append new failure files to a raw text table."""
    return raw_tables.load_well_files(spark, well_files, raw_table)


def rebuild(
    spark: SparkSession,
    raw_segments: str,
    raw_wells: str,
    output: str,
    *,
    segments_target: str | None = None,
    wells_target: str | None = None,
    caseless_keys: bool = False,
    stop_at_bad_value: bool = False,
) -> DataFrame:
    """Rebuild both typed tables from the raw tables, writing to the output directory or the given targets."""
    return strict_tables.run_strict_rebuild(
        read_table(spark, raw_segments),
        read_table(spark, raw_wells),
        segments_target=segments_target or f"{output}/segments",
        wells_target=wells_target or f"{output}/wells",
        report_dir=f"{output}/reports",
        on_unconvertible="stop" if stop_at_bad_value else "quarantine",
        key_collation=strict.CASE_INSENSITIVE_COLLATION if caseless_keys else None,
    )


def publish_catalog(
    spark: SparkSession, raw_segments: str, raw_wells: str, namespace: str, storage: str
) -> DataFrame:
    """Publish the typed tables and their lookups as catalog tables for a reporting tool."""
    raw_dfs = read_table(spark, raw_segments), read_table(spark, raw_wells)
    return reporting_catalog.publish_catalog(*raw_dfs, namespace, storage)


def load_batch(
    spark: SparkSession, raw_segments: str, label: str, table: str
) -> DataFrame:
    """Merge one batch of raw registry rows into an incrementally maintained typed table."""
    target = table_updates.IncrementalCleanTable(spark, table, strict.SEGMENTS)
    target.apply(read_table(spark, raw_segments), label)
    return target.rows()


def amend(
    spark: SparkSession, typed_segments: str, amendments: str, table: str
) -> DataFrame:
    """Apply amendments to a table initialized from the typed segments."""
    target = table_updates.AmendedSegments(spark, table)
    target.start_from(table_updates.read_segments(spark, typed_segments))
    target.apply(read_table(spark, amendments))
    return target.rows()


def correct_depths(
    spark: SparkSession, typed_wells: str, corrections: str
) -> DataFrame:
    """Apply depth corrections to the stored typed failure table."""
    return table_updates.backfill_depths(typed_wells, read_table(spark, corrections))


def report(
    spark: SparkSession,
    raw_segments: str,
    raw_wells: str,
    output: str,
    *,
    run_id: str | None = None,
    radius_km: float = exposure.RADIUS_KM,
    cell_deg: float = geography.CELL_DEG,
) -> DataFrame:
    """Publish the risk dashboard tables. Rerunning with the same input or --run-id resumes the previous run."""
    raw_dfs = read_table(spark, raw_segments), read_table(spark, raw_wells)
    return risk_report.run_risk_report(*raw_dfs, output, run_id, radius_km, cell_deg)


def follow_files(
    spark: SparkSession, segment_files: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Clean registry CSV files as they arrive."""
    return clean_tables.clean_arriving_files(
        spark, segment_files, lenient.SEGMENTS, output, every
    ).read()


def follow_reports(
    spark: SparkSession, reports: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Stream raw reports from a directory and update the typed failure table."""
    return clean_tables.clean_arriving_rows(
        _read_report_stream(spark, reports), strict.WELLS, output, every
    )


def follow_amendments(
    spark: SparkSession,
    typed_segments: str,
    amendments: str,
    output: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Stream amendments from a directory and update the typed segment table."""
    amendment_stream = read_parquet_stream(spark, amendments, schemas.AMENDMENTS_SCHEMA)
    segments = table_updates.read_segments(spark, typed_segments)
    return clean_tables.apply_arriving_amendments(
        segments, amendment_stream, output, every
    )


def follow_companies(
    spark: SparkSession, reports: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Stream raw reports from a directory and update the company summary."""
    return monitors.summarize_companies(
        _read_report_stream(spark, reports), output, every
    )


def follow_alerts(
    spark: SparkSession,
    typed_segments: str,
    reports: str,
    output: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Alert the owners of nearby pipe segments as failure reports arrive."""
    segments = segment_facts(table_updates.read_segments(spark, typed_segments))
    return monitors.alert_nearby_companies(
        segments, _read_report_stream(spark, reports), output, every=every
    )


def follow_quality(
    spark: SparkSession, raw_segments: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Stream raw registry rows from a directory and count data quality issues per day."""
    return monitors.monitor_load_quality(
        read_parquet_stream(spark, raw_segments, schemas.SEGMENTS_RAW_SCHEMA),
        output,
        every,
    )


def follow_corrections(
    spark: SparkSession,
    reports: str,
    corrections: str,
    output: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Match the report stream against the depth correction stream."""
    correction_stream = read_parquet_stream(
        spark, corrections, schemas.CORRECTIONS_SCHEMA
    )
    return match_corrections(
        _read_report_stream(spark, reports), correction_stream, output, every=every
    )


def _read_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_stream(spark, folder, schemas.WELLS_RAW_SCHEMA)


_COMMANDS = (
    query,
    audit_files,
    inspect_files,
    export_csv,
    link_csv,
    load_wells,
    rebuild,
    publish_catalog,
    load_batch,
    amend,
    correct_depths,
    report,
    follow_files,
    follow_reports,
    follow_amendments,
    follow_companies,
    follow_alerts,
    follow_quality,
    follow_corrections,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``_COMMANDS``. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog="pipewell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    default=default,
                    type=str if default is None else type(default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit status 1 if the input data is invalid."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:28} {query_fn.__doc__}")
        return 0
    if command is query and arguments["name"] not in all_queries():
        parser.error(
            f"unknown query {arguments['name']!r}; 'pipewell list' names them all"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pipewell").setLevel(logging.INFO)
    try:
        command(build_session(), **arguments).show(truncate=40)
    except (
        SchemaError,
        UnconvertibleValueError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(f"pipewell: {error}", file=sys.stderr)
        return 1
    return 0
