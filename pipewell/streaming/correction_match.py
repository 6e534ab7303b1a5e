"""Join two streams: failure reports and the depth corrections issued shortly after them."""

from pyspark.sql import DataFrame

from pipewell.operators.filters import drop_missing
from pipewell.operators.joins import join_tiled
from pipewell.schemas import WELL_KEY
from pipewell.session import map_concurrently
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.scratch import stage, stage_all
from pipewell.streaming.feeds import for_each_batch, start_stream

_REPORT_COLUMNS = ("load_seq", WELL_KEY, "loaded_at")
_CORRECTION_COLUMNS = ("correction_id", WELL_KEY, "issued_at")
_ROWS_PER_TILE_SIDE = 10_000


def match_corrections(
    reports: DataFrame,
    corrections: DataFrame,
    output_dir: str,
    within_days: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Join each report to the corrections issued for its well up to ``within_days`` after it was loaded.

    Either side may arrive first, so three columns of each row are persisted once. Each micro-batch joins only its
    new rows to the stored rows for the same licences, and only skewed licence keys are split. ``within_days`` must
    not change for a given output directory.

    A late correction can always arrive, so an unmatched report is never final. The returned DataFrame includes it
    with a null ``correction_id`` until it has a match.
    """
    spark = reports.sparkSession
    matches_table, *state_tables = (
        BatchTable(spark, f"{output_dir}/{name}")
        for name in ("matches", "reports", "corrections")
    )
    reports_table, corrections_table = state_tables

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = stage(batch_df.distinct())
        new_reports = batch_df.where("load_seq IS NOT NULL").select(*_REPORT_COLUMNS)
        new_corrections = batch_df.where("correction_id IS NOT NULL").select(
            *_CORRECTION_COLUMNS
        )
        if reports_table.exists() and corrections_table.exists():
            stored_reports, stored_corrections = stage_all(
                *(
                    table.read().join(batch_df, WELL_KEY, "left_semi")
                    for table in state_tables
                )
            )
            new_corrections = new_corrections.join(
                stored_corrections, "correction_id", "left_anti"
            )
            new_matches = _join_reports_to_corrections(
                new_reports,
                new_corrections.unionByName(stored_corrections),
                within_days,
            )
            new_matches = new_matches.union(
                _join_reports_to_corrections(
                    stored_reports, new_corrections, within_days
                )
            )
        else:
            new_matches = _join_reports_to_corrections(
                new_reports, new_corrections, within_days
            )
        # Write matches first: they depend on the pre-batch state of both tables, including when a batch is retried.
        matches_table.append(new_matches, batch_label)
        map_concurrently(
            spark,
            lambda table, df: table.append(df, batch_label),
            state_tables,
            (new_reports, new_corrections),
        )

    combined_stream = reports.select(*_REPORT_COLUMNS).unionByName(
        corrections.select(*_CORRECTION_COLUMNS), allowMissingColumns=True
    )
    start_stream(
        for_each_batch(drop_missing(combined_stream, [WELL_KEY]), process_batch),
        output_dir,
        every,
    ).awaitTermination()
    matched_df = matches_table.read()
    unmatched_df = (
        reports_table.read()
        .drop("loaded_at")
        .join(matched_df.select("load_seq").distinct(), "load_seq", "left_anti")
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _join_reports_to_corrections(
    reports: DataFrame, corrections: DataFrame, within_days: int
) -> DataFrame:
    """Range join keyed on licence and time bucket, so each correction probes only two buckets of reports."""

    def time_bucket_expr(timestamp_col: str) -> str:
        return f"floor(unix_date(CAST({timestamp_col} AS date)) / {within_days})"

    bucketed_corrections = corrections.selectExpr(
        "*",
        f"explode(array({time_bucket_expr('issued_at')} - 1, {time_bucket_expr('issued_at')})) AS slot",
    )
    bucketed_reports = reports.selectExpr(
        "*", f"{time_bucket_expr('loaded_at')} AS slot"
    )
    return (
        join_tiled(
            bucketed_reports,
            bucketed_corrections,
            [WELL_KEY, "slot"],
            _ROWS_PER_TILE_SIDE,
        )
        .where(
            f"issued_at - loaded_at BETWEEN INTERVAL 0 DAYS AND INTERVAL {within_days} DAYS"
        )
        .selectExpr(
            "load_seq",
            WELL_KEY,
            "correction_id",
            "CAST(issued_at - loaded_at AS bigint) AS wait_seconds",
        )
    )
