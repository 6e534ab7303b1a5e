"""Incrementally update the clean tables from streams of files, reports and amendments."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs.table_updates import AmendedSegments, IncrementalCleanTable
from pipewell.plans import lenient
from pipewell.plans.lenient import LenientProfile
from pipewell.plans.strict import StrictProfile
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.csv_dataset import FILE_ORDER, CsvDataset
from pipewell.sources.csv_records import assemble_records, scan_lines
from pipewell.sources.keyed_table import KeyedTable
from pipewell.streaming.feeds import for_each_batch, start_stream


def open_cleaned_table(
    spark: SparkSession, profile: LenientProfile, output_dir: str
) -> KeyedTable:
    """Open the output table of ``clean_arriving_files``. It can be read while the stream is running."""
    return KeyedTable(spark, f"{output_dir}/clean", [profile.key], FILE_ORDER)


def clean_arriving_files(
    spark: SparkSession,
    input_dir: str,
    profile: LenientProfile,
    output_dir: str,
    every: str | None = None,
) -> KeyedTable:
    """Apply lenient cleaning to CSV files as they arrive in ``input_dir``. Files must land atomically.

    Deduplication keeps the first record per key by file name and position, not by arrival time, so a
    late-arriving file can replace existing rows.
    """
    table = open_cleaned_table(spark, profile, output_dir)
    quarantine = BatchTable(spark, f"{output_dir}/clean_quarantine")

    def process_batch(lines_df: DataFrame, label: str) -> None:
        dataset = CsvDataset(assemble_records(lines_df, input_dir, profile.multiline))
        if dataset.columns:
            typed_df, overlong_df = lenient.split_typed_and_overlong_records(
                dataset, profile
            )
            quarantine.append(overlong_df, label)
            table.merge(typed_df, label)

    start_stream(
        for_each_batch(scan_lines(spark.readStream, input_dir), process_batch),
        output_dir,
        every,
    ).awaitTermination()
    return table


def clean_arriving_rows(
    raw: DataFrame, profile: StrictProfile, output_dir: str, every: str | None = None
) -> DataFrame:
    """Apply strict cleaning to a stream of raw rows.

    Rows that fail type conversion are stored with their raw values in the same write as the valid rows;
    ``IncrementalCleanTable.quarantined`` reads them from ``<output_dir>/clean``.
    """
    table = IncrementalCleanTable(raw.sparkSession, f"{output_dir}/clean", profile)
    start_stream(for_each_batch(raw, table.apply), output_dir, every).awaitTermination()
    return table.rows()


def apply_arriving_amendments(
    clean_segments_df: DataFrame,
    amendments_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of amendments to a table initialised from ``clean_segments_df``."""
    table = AmendedSegments(amendments_df.sparkSession, f"{output_dir}/segments")
    table.start_from(clean_segments_df)
    start_stream(
        for_each_batch(amendments_df, table.apply), output_dir, every
    ).awaitTermination()
    return table.rows()
