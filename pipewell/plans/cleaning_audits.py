"""Audit which rows strict cleaning drops and why, so that data stewards can fix them at the source."""

from pyspark.sql import DataFrame

from pipewell.functions.dates import MDY, serial_to_date
from pipewell.functions.numbers import DIGITS, UNSIGNED, is_number
from pipewell.functions.sql import explode_rows, literal, quoted
from pipewell.functions.text import is_blank, matches_fully
from pipewell.operators import columns, filters, profiling
from pipewell.operators.aggregates import stack_labelled, summarize
from pipewell.operators.dedup import dedup_keep_first, find_duplicate_keys, flag_first
from pipewell.operators.joins import join_null_safe
from pipewell.plans import lenient, strict
from pipewell.plans.facts import SEGMENT_MEASURES
from pipewell.plans.strict import StrictProfile
from pipewell.schemas import SEGMENT_KEY

_PERMIT_DATE_COLUMN = "permit_approval_date"


def _get_untyped_segments(raw: DataFrame) -> DataFrame:
    """Return deduplicated, licensed segments with renamed columns and repaired values, still as strings."""
    profile = strict.SEGMENTS
    return (
        dedup_keep_first(
            strict.normalise_and_validate_columns(raw, profile, "load_seq"),
            [SEGMENT_KEY],
            ["load_seq"],
        )
        .transform(filters.drop_missing, ["licence_number"])
        .drop("loaded_at", *profile.dropped)
        .transform(columns.fill_blank, profile.zero_if_empty)
        .transform(columns.invalid_to_null, profile.null_unless_unsigned, UNSIGNED)
        .transform(columns.rename_columns, profile.renamed)
    )


def _get_dated_segments(raw: DataFrame) -> DataFrame:
    """Return untyped segments that have a permit date, with serials as ISO strings and the original in ``raw_date``."""
    iso_date_expr = f"string({serial_to_date(_PERMIT_DATE_COLUMN)})"
    return (
        _get_untyped_segments(raw)
        .selectExpr("*", f"{_PERMIT_DATE_COLUMN} AS raw_date")
        .transform(columns.blank_to_null, [_PERMIT_DATE_COLUMN])
        .transform(filters.drop_null, [_PERMIT_DATE_COLUMN])
        .transform(
            columns.update_where,
            _PERMIT_DATE_COLUMN,
            iso_date_expr,
            matches_fully(_PERMIT_DATE_COLUMN, DIGITS),
        )
    )


def repeated_keys(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return each duplicate key, using the spelling that sorts first, with its raw row count."""
    if not profile.key_collation:
        return find_duplicate_keys(raw, [profile.key]).toDF("key_value", "count_dup")
    counts = summarize(
        raw,
        [profile.compared_key],
        f"min({profile.key}) AS key_value",
        "count(*) AS count_dup",
    )
    return counts.where("count_dup > 1").select("key_value", "count_dup")


def count_raw_rows_per_key(
    raw: DataFrame, typed: DataFrame, profile: StrictProfile
) -> DataFrame:
    """Count the raw rows and distinct key spellings that match each typed row's key."""
    exact_key_counts = summarize(raw, [profile.key], "count(*) AS n")
    join_key_expr = f"{profile.compared_key} AS compared"
    collated_key_counts = summarize(
        exact_key_counts, [join_key_expr], "sum(n) AS raw_rows", "count(*) AS spellings"
    )
    typed_keys = typed.selectExpr(
        "row_id", f"{profile.key} AS key_value", join_key_expr
    )
    return join_null_safe(typed_keys, collated_key_counts, ["compared"]).drop(
        "compared"
    )


def find_non_numeric_wall_thicknesses(raw: DataFrame) -> DataFrame:
    """Return the distinct wall thickness values that are not plain numbers."""
    return profiling.audit_non_numeric(
        _get_untyped_segments(raw), "pipe_wall_thickness_mm"
    )


def find_hyphenated_dates(raw: DataFrame) -> DataFrame:
    """Return the segments dropped for a hyphen in the permit date, including all spreadsheet serial dates."""
    return profiling.audit_like(_get_dated_segments(raw), _PERMIT_DATE_COLUMN, "%-%")


def find_malformed_dates(raw: DataFrame) -> DataFrame:
    """Return the non-hyphenated permit dates rejected for not matching month/day/year."""
    return profiling.audit_pattern(
        filters.drop_like(_get_dated_segments(raw), _PERMIT_DATE_COLUMN, "%-%"),
        _PERMIT_DATE_COLUMN,
        MDY,
    )


def get_rejected_rows(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return every raw row excluded from the clean table, with all its columns and the first applicable ``reason``."""
    raw = strict.normalise_and_validate_columns(raw, profile, "load_seq")
    return (
        strict.with_reject_reason(flag_first(raw, [profile.key], "load_seq"), profile)
        .selectExpr(
            *map(quoted, raw.columns),
            "if(is_first, reject_reason, 'duplicate') AS reason",
        )
        .where("reason IS NOT NULL")
    )


def cast_violations(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return each value that causes its row to be quarantined, with the reason its cast failed."""
    required_columns = dict.fromkeys(
        [
            "load_seq",
            profile.key,
            "licence_number",
            *profile.converted_columns,
            *profile.renamed,
        ]
    )
    projected = strict.normalise_and_validate_columns(
        raw, profile, "load_seq"
    ).selectExpr(*required_columns)

    def build_problem_expr(name: str) -> str:
        error_type = (
            "'bad_date'"
            if name in profile.date_columns
            else f"if({is_number(name)}, 'overflow', 'not_number')"
        )
        cast_failed = f"{profile.repaired_text(name)} IS NOT NULL AND {profile.typed_value(name)} IS NULL"
        return f"CASE WHEN {cast_failed} THEN {error_type} END"

    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "raw_value": name,
            "problem": build_problem_expr(name),
        }
        for name in profile.converted_columns
    )
    quarantined = strict.quarantined(strict.assess_first_rows(projected, profile))
    return quarantined.selectExpr("load_seq", unpivot_expr).where("problem IS NOT NULL")


def keys_lost_to_first_row(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return the keys dropped because their first row is invalid even though a later row is valid."""
    return summarize(
        strict.assess(raw, profile).where(f"NOT {is_blank(profile.key)}"),
        [f"{profile.key} AS key_value"],
        "min(load_seq) AS first_load_seq",
        "min(load_seq) FILTER (WHERE reject_reason IS NULL) AS valid_load_seq",
        "count_if(reject_reason IS NULL) AS valid_rows",
    ).where("valid_load_seq > first_load_seq")


def row_accounting(raw: DataFrame, assessed_first_rows: DataFrame) -> DataFrame:
    """Count the rows removed and remaining at each stage of strict cleaning."""
    counts = assessed_first_rows.selectExpr(
        "count(*) AS unique_rows",
        "count_if(reject_reason IS DISTINCT FROM 'no_licence') AS licensed_rows",
        "count_if(reject_reason IS NULL OR reject_reason = 'unconvertible') AS complete_rows",
        "count_if(reject_reason IS NULL) AS typed_rows",
    ).withColumn("loaded_rows", raw.selectExpr("count(*)").scalar())
    stages = ["loaded", "unique", "licensed", "complete", "typed"]
    return counts.selectExpr(
        explode_rows(
            {
                "stage_no": str(stage_no),
                "stage": literal(stage),
                "rows_removed": f"{previous_stage}_rows - {stage}_rows",
                "rows_left": f"{stage}_rows",
            }
            for stage_no, (previous_stage, stage) in enumerate(
                zip([stages[0], *stages], stages), start=1
            )
        )
    )


def compare_profiles(raw: DataFrame) -> DataFrame:
    """Compare each segment measure's non-null count, zero count and mean under lenient and strict cleaning."""
    cleaned_by_profile = {
        "lenient": lenient.clean_table(raw, lenient.SEGMENTS),
        "strict": strict.clean(raw, strict.SEGMENTS),
    }
    raw_names = {
        clean_name: raw_name for raw_name, clean_name in strict.SEGMENTS.renamed.items()
    }
    metrics_expr = explode_rows(
        {
            "measure_name": literal(raw_names[name]),
            "values": f"count({name})",
            "zeros": f"count_if({name} = 0)",
            "mean": f"try_divide(double(sum({name})), count({name}))",
        }
        for name in SEGMENT_MEASURES
    )
    metrics = stack_labelled(
        "side",
        {
            profile_name: df.selectExpr(metrics_expr)
            for profile_name, df in cleaned_by_profile.items()
        },
    )
    pivot_exprs = (
        f"max(`{metric}`) FILTER (WHERE side = '{profile_name}') AS {profile_name}_{metric}"
        for profile_name in cleaned_by_profile
        for metric in ("values", "zeros", "mean")
    )
    return summarize(metrics, ["measure_name"], *pivot_exprs)
