"""Risk dashboard job: clean, link and analyse both datasets, and publish each result as a table."""

import hashlib
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from pipewell.jobs.strict_tables import assess_table
from pipewell.operators.profiling import fingerprint
from pipewell.operators.proximity import SITE_COLUMNS
from pipewell.plans import (
    exposure,
    geography,
    inspections,
    risk_factors,
    strict,
    trends,
)
from pipewell.plans.facts import failure_facts, segment_facts
from pipewell.plans.strict import StrictProfile
from pipewell.session import map_concurrently
from pipewell.sources.tables import ValidatedTable, StoredTable

_DASHBOARD_COLUMNS = ("company_name", "material", "environment", "segment_length_km")


def run_risk_report(
    raw_segments: DataFrame,
    raw_wells: DataFrame,
    output_dir: str,
    run_id: str | None = None,
    radius_km: float = exposure.RADIUS_KM,
    cell_deg: float = geography.CELL_DEG,
) -> DataFrame:
    """Publish the dashboard tables under ``output_dir`` and return the dashboard's segment table.

    ``run_id`` identifies the input version, such as its delivery date. It defaults to a hash of all input
    rows, which costs one scan. Each table is labelled with the run ID and settings. Rerunning with the same
    values resumes the run and reuses completed tables. Changing any of them rebuilds every table.
    """
    spark = raw_segments.sparkSession
    raw_segments = strict.checked_for_analysis(raw_segments, strict.SEGMENTS)
    raw_wells = strict.checked_for_analysis(raw_wells, strict.WELLS)
    run_label = f"{run_id or _compute_content_hash(raw_segments, raw_wells)}-{radius_km:g}km-{cell_deg:g}deg"

    def read_or_build(
        name: str,
        build: Callable[[], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        path = f"{output_dir}/{name}"
        table = (
            ValidatedTable(spark, path, validate)
            if validate
            else StoredTable(spark, path)
        )
        return (
            table.read()
            if table.current_label() == run_label
            else table.replace(build(), run_label)
        )

    def publish_typed_table(raw_df: DataFrame, profile: StrictProfile) -> DataFrame:
        get_assessed_df = cache(lambda: assess_table(raw_df, profile, "quarantine"))
        read_or_build(
            f"{profile.dataset}_strict_clean_quarantine",
            lambda: strict.quarantined(get_assessed_df()),
        )
        return read_or_build(
            f"{profile.dataset}_strict_clean",
            lambda: strict.accepted(get_assessed_df()),
        )

    segments, wells = map_concurrently(
        spark,
        publish_typed_table,
        (raw_segments, raw_wells),
        (strict.SEGMENTS, strict.WELLS),
    )
    segments, failures = segment_facts(segments), failure_facts(wells)

    get_site_totals = cache(lambda: geography.stage_site_totals(segments, failures))

    def link_segments() -> DataFrame:
        sites_df = get_site_totals().where("segments > 0").select(*SITE_COLUMNS)
        return exposure.with_exposure(
            segments, failures, _DASHBOARD_COLUMNS, radius_km, sites_df
        )

    linked = read_or_build(
        "linked_segments", link_segments, partial(_validate_linked_segments, segments)
    )
    read_or_build("segment_exposure", lambda: exposure.select_linked_columns(linked))
    hotspots_df = read_or_build(
        "failure_hotspots",
        lambda: geography.compute_failure_hotspots(
            segments, failures, cell_deg, get_site_totals()
        ),
    )
    risk_df = read_or_build(
        "risk_by_factor", lambda: risk_factors.compute_risk_by_factor(linked)
    )
    read_or_build("failure_trend", lambda: trends.failure_trend(failures))
    dashboard_df = read_or_build(
        "dashboard_segments",
        lambda: inspections.build_dashboard_segments(
            linked, risk_df, hotspots_df, cell_deg
        ),
    )
    top_priority_df = dashboard_df.where(
        f"priority_rank <= {inspections.NUM_PRIORITY_SEGMENTS}"
    ).drop("risk_ratio", "priority_rank")
    read_or_build(
        "inspection_priority",
        lambda: inspections.rank_inspection_priority(top_priority_df, risk_df),
    )
    return dashboard_df


def _compute_content_hash(*dfs: DataFrame) -> str:
    # Serialize rows to JSON first, because hashing the columns directly would not capture which ones are null.
    def fingerprint_table(df: DataFrame) -> tuple[int, int]:
        return fingerprint(df.selectExpr("to_json(struct(*)) AS row"), "row")

    return hashlib.sha256(
        repr(map_concurrently(dfs[0].sparkSession, fingerprint_table, dfs)).encode()
    ).hexdigest()[:16]


def _validate_linked_segments(segments: DataFrame, linked: DataFrame) -> None:
    """Raise an error if linking dropped or duplicated a segment."""
    actual, expected = (fingerprint(df, "segment_id") for df in (linked, segments))
    if actual != expected:
        raise RuntimeError(
            f"The linked table's {actual[0]} rows are not the {expected[0]} clean segments"
        )
