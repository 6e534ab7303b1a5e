"""Rules for changes that arrive after the initial load: segment amendments and depth corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from pipewell.functions.sql import literal
from pipewell.functions.text import fold_company, is_blank
from pipewell.operators.aggregates import summarize
from pipewell.operators.columns import add_column, require_columns
from pipewell.operators.dedup import dedup_keep_first
from pipewell.operators.ordering import with_preceding_aggregates
from pipewell.operators.updates import update_from
from pipewell.plans import strict
from pipewell.plans.exposure import with_exposure
from pipewell.plans.facts import segment_facts
from pipewell.schemas import DEPTH_COLUMNS, LOAD_COLUMNS, SEGMENT_KEY, WELL_KEY
from pipewell.sources.scratch import stage, stage_all

_TRACKED_COLUMNS = ("company_name", "segment_status", "pipe_max_operating_pressure_kpa")


def latest_first_order(id_column: str) -> list[Column]:
    """Return the sort order for change precedence: latest ``issued_at`` (nulls last), then highest ID."""
    return [desc_nulls_last("issued_at"), desc(id_column)]


def validate_amendments(feed: DataFrame) -> DataFrame:
    """Return the amendments with typed values, their ``original`` row and a ``problem`` that is null if valid."""
    require_columns(
        feed.columns, ["amendment_id", "issued_at", "change_type"], "The amendment feed"
    )
    problem_expr = f"""CASE
        WHEN {is_blank(SEGMENT_KEY)} THEN 'no_id'
        WHEN change_type = 'withdraw' THEN NULL
        WHEN change_type = 'upsert' THEN reject_reason
        ELSE 'unknown_change_type' END"""
    validated = strict.assess(
        feed.selectExpr("*", "struct(*) AS original"), strict.SEGMENTS
    )
    return validated.selectExpr(
        "* EXCEPT (reject_reason, raw_values)", f"{problem_expr} AS problem"
    )


def get_valid_changes(validated: DataFrame) -> DataFrame:
    """Return the valid amendments as segment rows with ``amendment_id``, ``issued_at`` and ``withdrawn``."""
    valid_changes = validated.where("problem IS NULL").selectExpr(
        "*", "change_type = 'withdraw' AS withdrawn"
    )
    return valid_changes.drop("problem", "original", "change_type", "received_at")


def get_rejected_amendments(validated: DataFrame) -> DataFrame:
    """Return the invalid amendments with their original values and ``problem``."""
    return validated.where("problem IS NOT NULL").select("original.*", "problem")


def as_baseline_changes(clean_segments: DataFrame) -> DataFrame:
    """Convert clean segments to the ``get_valid_changes`` schema, as changes that precede every amendment."""
    return clean_segments.drop("row_id", "amendment_id", *LOAD_COLUMNS).selectExpr(
        "*",
        "bigint(NULL) AS amendment_id",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "false AS withdrawn",
    )


def segment_history(clean_segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each segment's owner, status and pressure. Only amended segments are replayed."""
    state_expr = (
        f"CASE WHEN NOT withdrawn THEN struct({', '.join(_TRACKED_COLUMNS)}) END"
    )
    segment_id_expr = f"{SEGMENT_KEY} AS segment_id"
    baseline, amended = stage_all(
        as_baseline_changes(clean_segments).selectExpr(
            segment_id_expr, "issued_at", f"{state_expr} AS state"
        ),
        summarize(
            changes,
            [segment_id_expr, "issued_at"],
            f"max_by({state_expr}, amendment_id) AS state",
        ),
    )
    amended_ids = amended.select("segment_id").distinct()

    events = baseline.join(amended_ids, "segment_id", "left_semi").unionByName(amended)
    events = with_preceding_aggregates(
        events,
        ["segment_id"],
        ["issued_at"],
        previous=("max", "struct(issued_at, state)"),
    )
    transitions = events.where("NOT (state <=> previous.state)").selectExpr(
        *amended.columns, "false AS is_end"
    )

    # Each transition closes the previous version. An end sentinel with a null timestamp leaves the last one open.
    end_sentinels = amended_ids.selectExpr("segment_id", "true AS is_end")
    closing_events = with_preceding_aggregates(
        transitions.unionByName(end_sentinels, allowMissingColumns=True),
        ["segment_id"],
        ["is_end", "issued_at"],
        opening=("max", "struct(issued_at, state)"),
        versions=("sum", "int(state IS NOT NULL)"),
    )
    replayed = closing_events.where("opening.state IS NOT NULL").selectExpr(
        "segment_id",
        "int(versions) AS version_no",
        "opening.state.*",
        "opening.issued_at AS valid_from",
        "issued_at AS valid_to",
    )
    unchanged = baseline.join(amended_ids, "segment_id", "left_anti").selectExpr(
        "segment_id", "1 AS version_no", "state.*"
    )
    return replayed.unionByName(unchanged, allowMissingColumns=True)


def history_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return the versions valid at a timestamp such as '2026-03-31 23:59:59'."""
    as_of_expr = f"CAST({literal(timestamp)} AS timestamp_ntz)"
    return history.where(
        f"(valid_from IS NULL OR valid_from <= {as_of_expr}) AND (valid_to IS NULL OR valid_to > {as_of_expr})"
    )


def count_ownership_transfers(history: DataFrame) -> DataFrame:
    """Count direct segment transfers between companies per month, ignoring spelling-only name changes."""
    owner_expr = fold_company("company_name")
    sellers = history.selectExpr(
        "segment_id", "valid_to AS at", f"{owner_expr} AS from_company"
    )
    buyers = history.selectExpr(
        "segment_id", "valid_from AS at", f"{owner_expr} AS to_company"
    )
    return summarize(
        sellers.join(buyers, ["segment_id", "at"]).where("from_company <> to_company"),
        [
            "trunc(CAST(at AS date), 'month') AS month_start",
            "from_company",
            "to_company",
        ],
        "count(*) AS transfers",
    )


def apply_depth_corrections(wells: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update both depths of each well from its latest correction. A depth that fails to cast becomes null."""
    require_columns(
        corrections.columns,
        ["correction_id", "issued_at", WELL_KEY, *DEPTH_COLUMNS],
        "The corrections",
    )
    if "correction_id" not in wells.columns:
        wells = add_column(wells, "correction_id", "bigint")
    depth_exprs = (
        f"{strict.WELLS.typed_value(name)} AS {name}" for name in DEPTH_COLUMNS
    )
    typed_corrections = corrections.selectExpr(
        WELL_KEY, "correction_id", "issued_at", *depth_exprs
    )
    return update_from(
        wells,
        typed_corrections,
        [WELL_KEY],
        [*DEPTH_COLUMNS, "correction_id"],
        latest_first_order("correction_id"),
    )


def find_exposure_changes(
    clean_segments: DataFrame, changes: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the segments that became exposed to a failure or clear of all failures, with the cause.

    ``changes`` comes from ``get_valid_changes``. Only amended segments are joined to failures.
    """
    latest_changes = stage(
        dedup_keep_first(changes, [SEGMENT_KEY], latest_first_order("amendment_id"))
    )
    baseline = as_baseline_changes(clean_segments).join(
        latest_changes, SEGMENT_KEY, "left_semi"
    )
    versions = segment_facts(
        baseline.unionByName(latest_changes, allowMissingColumns=True)
    )
    exposure = with_exposure(
        versions, failures, ["amendment_id", "withdrawn", "located", "company_name"]
    )
    state_expr = "struct(nearby_failures, located, company_name, nearest_km)"
    comparison = summarize(
        exposure,
        ["segment_id"],
        "max(amendment_id) AS amendment_id",
        f"max({state_expr}) FILTER (WHERE amendment_id IS NULL) AS old",
        f"max({state_expr}) FILTER (WHERE amendment_id IS NOT NULL AND NOT withdrawn) AS new",
    )
    is_exposed = "coalesce(new.nearby_failures > 0, false)"
    cause_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn'
        WHEN NOT old.located THEN 'location_gained' WHEN NOT new.located THEN 'location_lost' ELSE 'moved' END"""
    return comparison.where(
        f"{is_exposed} <> coalesce(old.nearby_failures > 0, false)"
    ).selectExpr(
        "segment_id",
        f"if({is_exposed}, 'became_exposed', 'became_clear') AS change_kind",
        f"{cause_expr} AS cause",
        "amendment_id",
        f"if({is_exposed}, new, old).company_name AS company_name",
        "old.nearby_failures AS failures_before",
        "new.nearby_failures AS failures_after",
        f"if({is_exposed}, new, old).nearest_km AS nearest_km",
    )
