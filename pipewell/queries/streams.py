"""Backfill the streaming jobs by replaying the source tables in micro-batches.

Each replay creates a new streaming source, so it always writes to a new output directory. To stream from a
live directory, call the functions in ``pipewell.streaming`` or use the ``follow-...`` commands.
"""

from pyspark.sql import DataFrame, SparkSession

from pipewell import schemas
from pipewell.plans import lenient, strict
from pipewell.queries import inputs
from pipewell.sources.csv_records import restore_files
from pipewell.sources.scratch import new_scratch_folder
from pipewell.sources.tables import scan_table
from pipewell.streaming import clean_tables, monitors
from pipewell.streaming.correction_match import match_corrections
from pipewell.streaming.feeds import replay_table

_NUM_FILE_BATCHES = 3


def _replay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(inputs.raw_wells(spark, data_dir), schemas.WELLS_RAW_SCHEMA)


def stream_segment_csv_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the leniently cleaned segments as registry files arrive in reverse order."""
    staging_dir = new_scratch_folder(spark, "restored")
    landing_dir = new_scratch_folder(spark, "landing")
    restore_files(scan_table(spark, data_dir, "segment_csv"), staging_dir.path)
    landing_dir.create()
    output_dir = inputs.resolve_output_dir(spark)
    pending_files = [
        file_name
        for file_name in reversed(staging_dir.names())
        if file_name != "_SUCCESS"
    ]
    batch_size = max(1, len(pending_files) // _NUM_FILE_BATCHES)
    while pending_files:
        for file_name in pending_files[:batch_size]:
            staging_dir.move_entry(file_name, landing_dir)
        pending_files = pending_files[batch_size:]
        clean_tables.clean_arriving_files(
            spark, landing_dir.path, lenient.SEGMENTS, output_dir
        )
    return (
        clean_tables.open_cleaned_table(spark, lenient.SEGMENTS, output_dir)
        .read()
        .drop("record_seq")
    )


def stream_wells_strict_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the typed failure table as reports arrive."""
    return clean_tables.clean_arriving_rows(
        _replay_reports(spark, data_dir), strict.WELLS, inputs.resolve_output_dir(spark)
    )


def stream_segment_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amendment stream to the typed segment table, handling late and redelivered records."""
    amendments_stream = replay_table(
        inputs.read_amendment_feed(spark, data_dir), schemas.AMENDMENTS_SCHEMA
    )
    segments_df = inputs.clean_segments(spark, data_dir)
    return clean_tables.apply_arriving_amendments(
        segments_df, amendments_stream, inputs.resolve_output_dir(spark)
    )


def stream_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each company's failed well count and mean depth as reports arrive."""
    return monitors.summarize_companies(
        _replay_reports(spark, data_dir), inputs.resolve_output_dir(spark)
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every company with a segment within 5 km of a newly reported failure."""
    segments_df = inputs.segments(spark, data_dir)
    return monitors.alert_nearby_companies(
        segments_df, _replay_reports(spark, data_dir), inputs.resolve_output_dir(spark)
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming registry rows and data quality issues per day to detect bad loads early."""
    segments_stream = replay_table(
        inputs.raw_segments(spark, data_dir), schemas.SEGMENTS_RAW_SCHEMA
    )
    return monitors.monitor_load_quality(
        segments_stream, inputs.resolve_output_dir(spark)
    )


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming report to the depth corrections issued for its well within the next 30 days."""
    corrections_stream = replay_table(
        inputs.read_correction_feed(spark, data_dir), schemas.CORRECTIONS_SCHEMA
    )
    return match_corrections(
        _replay_reports(spark, data_dir),
        corrections_stream,
        inputs.resolve_output_dir(spark),
    )
