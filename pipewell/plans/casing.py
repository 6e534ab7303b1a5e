"""Frequency and depth analyses of well casing failures."""

from pyspark.sql import DataFrame

from pipewell.operators.aggregates import summarize
from pipewell.operators.ordering import with_preceding_aggregates

_WELL_KEY_COLUMNS = ["licence_number"]
_DEPTH_EXPRS = ("failure_top_depth_mkb AS top", "failure_bottom_depth_mkb AS bottom")


def find_repeat_failures(reports: DataFrame) -> DataFrame:
    """Return the failure events of wells that failed on multiple days, given reports from ``strict.valid_rows``.

    Reports are first aggregated to one row per well and day, which bounds the size of each window partition.
    """
    events = summarize(
        reports,
        [*_WELL_KEY_COLUMNS, "detection_date"],
        "count(*) AS reports",
        "min_by(failure_top_depth_mkb, load_seq) AS failure_top_depth_mkb",
    )
    window_clause = "OVER (PARTITION BY licence_number ORDER BY detection_date)"
    return (
        events.selectExpr(
            *_WELL_KEY_COLUMNS,
            f"row_number() {window_clause} AS event_no",
            "detection_date",
            "reports",
            "failure_top_depth_mkb",
            f"datediff(detection_date, lag(detection_date) {window_clause}) AS days_since_previous",
            f"lead(detection_date) {window_clause} AS next_date",
        )
        .where("event_no > 1 OR next_date IS NOT NULL")
        .drop("next_date")
    )


def damaged_intervals(reports: DataFrame) -> DataFrame:
    """Merge each well's overlapping or touching depth intervals into disjoint intervals.

    In order of increasing depth, a new interval starts at each top that is deeper than every preceding bottom.
    """
    intervals = reports.selectExpr(*_WELL_KEY_COLUMNS, *_DEPTH_EXPRS).where(
        "top BETWEEN 0 AND bottom"
    )
    intervals_by_top = summarize(
        intervals,
        [*_WELL_KEY_COLUMNS, "top"],
        "max(bottom) AS bottom",
        "count(*) AS reports",
    )
    with_start_flags = with_preceding_aggregates(
        intervals_by_top, _WELL_KEY_COLUMNS, ["top"], deepest=("max", "bottom")
    ).selectExpr(
        *intervals_by_top.columns, "int(deepest IS NULL OR top > deepest) AS starts"
    )
    return summarize(
        with_preceding_aggregates(
            with_start_flags,
            _WELL_KEY_COLUMNS,
            ["top"],
            starts_before=("sum", "starts"),
        ),
        [*_WELL_KEY_COLUMNS, "int(starts_before + starts) AS stretch_no"],
        "min(top) AS top_mkb",
        "max(bottom) AS bottom_mkb",
        "sum(reports) AS reports",
    )


def compute_depth_profile(
    failures: DataFrame, band_m: int = 100, max_depth_m: int = 10_000
) -> DataFrame:
    """Count the overlapping failures and sum the damaged metres for each cause and depth band."""
    failure_bands = (
        failures.selectExpr("cause", *_DEPTH_EXPRS)
        .where(f"top BETWEEN 0 AND bottom AND bottom <= {max_depth_m}")
        .selectExpr(
            "*", f"explode(sequence(top div {band_m}, bottom div {band_m})) AS band"
        )
        .selectExpr("*", f"int(band * {band_m}) AS band_top_m")
    )
    overlap_expr = f"least(bottom, band_top_m + {band_m}) - greatest(top, band_top_m)"
    return summarize(
        failure_bands,
        ["cause", "band_top_m"],
        "count(*) AS failures",
        f"CAST(sum({overlap_expr}) AS decimal(20,2)) AS damaged_m",
    )
