"""Queries that update stored tables: working copies, incremental loads, amendments and corrections."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import raw_tables, strict_tables, table_updates
from pipewell.operators.profiling import fingerprint
from pipewell.plans import amendments, strict
from pipewell.queries import inputs
from pipewell.schemas import DEPTH_COLUMNS, WELL_KEY

_NUM_LOAD_BATCHES = 3


def clone_and_reload_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clone the raw failure reports to a working copy, then overwrite it from the source."""
    raw_df = inputs.raw_wells(spark, data_dir)
    return raw_tables.clone_table(
        raw_df, f"{inputs.resolve_output_dir(spark, output_dir)}/wells_working_copy"
    ).replace(raw_df)


def backfill_depths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed failure table, then backfill each well's depths from its latest correction."""
    target_path = f"{inputs.resolve_output_dir(spark, output_dir)}/wells"
    strict_tables.rebuild_table(
        inputs.raw_wells(spark, data_dir), strict.WELLS, target_path
    )
    updated_df = table_updates.backfill_depths(
        target_path, inputs.read_correction_feed(spark, data_dir)
    )
    return updated_df.select(WELL_KEY, *DEPTH_COLUMNS, "correction_id")


def segments_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the typed segment table incrementally, applying batches in load time order."""
    target_path = f"{inputs.resolve_output_dir(spark, output_dir)}/segments_incremental"
    table = table_updates.IncrementalCleanTable(spark, target_path, strict.SEGMENTS)
    for time_range, batch_df in _split_by_load_time(
        inputs.raw_segments(spark, data_dir)
    ).items():
        # Late-arriving rows change the fingerprint in the batch ID, so an already applied time range is merged again.
        table.apply(
            batch_df,
            "{}-{}-{:x}".format(time_range, *fingerprint(batch_df, "load_seq")),
        )
    return table.rows()


def _split_by_load_time(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Split the rows into equal-width ``loaded_at`` ranges, keyed by their bounds."""
    lower_bound, upper_bound = raw_df.selectExpr(
        "min(loaded_at)", "max(loaded_at) + INTERVAL 1 SECOND"
    ).first()
    if lower_bound is None:
        return {"empty": raw_df}
    boundaries = [
        lower_bound + (upper_bound - lower_bound) * i / _NUM_LOAD_BATCHES
        for i in range(_NUM_LOAD_BATCHES + 1)
    ]
    return {
        f"{start:%Y%m%dT%H%M%S.%f}-{stop:%Y%m%dT%H%M%S.%f}": raw_df.where(
            f"loaded_at >= TIMESTAMP_NTZ '{start}' AND loaded_at < TIMESTAMP_NTZ '{stop}'"
        )
        for start, stop in pairwise(boundaries)
    }


def merge_segment_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed segment table, then merge the amendments as updates, inserts and deletes."""
    table = table_updates.AmendedSegments(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/segments_amended"
    )
    table.start_from(inputs.clean_segments(spark, data_dir))
    table.apply(inputs.read_amendment_feed(spark, data_dir))
    return table.rows()


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each segment's owner, status and pressure."""
    return table_updates.store_segment_history(
        inputs.clean_segments(spark, data_dir),
        inputs.read_amendment_feed(spark, data_dir),
        f"{inputs.resolve_output_dir(spark, output_dir)}/segment_history",
    )


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment ownership transfers per month, so that inspection responsibility can be reassigned."""
    return amendments.count_ownership_transfers(segment_history(spark, data_dir))


def exposure_after_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that become exposed or unexposed after amendments, with the reason for each change."""
    changes_df = amendments.get_valid_changes(
        amendments.validate_amendments(inputs.read_amendment_feed(spark, data_dir))
    )
    segments_df = inputs.clean_segments(spark, data_dir)
    failures_df = inputs.failures(spark, data_dir)
    return amendments.find_exposure_changes(segments_df, changes_df, failures_df)
