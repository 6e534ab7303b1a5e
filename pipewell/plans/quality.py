"""Data quality checks for suspect keys, names and values that the cleaning rules do not catch."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from pipewell.functions.sql import explode_rows, literal, sql_literal_list, quoted
from pipewell.functions.text import fold_company, fold_key, is_blank, value_shape
from pipewell.operators.aggregates import constant_rows, summarize
from pipewell.operators.columns import text_columns
from pipewell.operators.components import connected_components
from pipewell.operators.dedup import dedup_keep_first, split_unique
from pipewell.operators.joins import join_spread
from pipewell.operators.near_spellings import find_near_spellings
from pipewell.operators.quantiles import exact_quantiles
from pipewell.sources.scratch import stage

_LOCATION_CHECKS = {
    "no_location": "approx_lat_degrees IS NULL OR approx_lon_degrees IS NULL",
    "bad_location": """abs(approx_lat_degrees) > 90 OR abs(approx_lon_degrees) > 180
        OR (approx_lat_degrees = 0 AND approx_lon_degrees = 0)""",
}
SEGMENT_CHECKS = _LOCATION_CHECKS | {
    "no_length": "segment_length_km <= 0",
    "wall_too_thick": "2 * pipe_wall_thickness_mm >= pipe_outside_diameter_mm",
    "percent_range": """pipe_stress_level_yield_strength NOT BETWEEN 0 AND 100
        OR h2s_content_mol_percentage NOT BETWEEN 0 AND 100""",
}
WELL_CHECKS = _LOCATION_CHECKS | {
    "negative_depth": "failure_top_depth_mkb < 0 OR failure_bottom_depth_mkb < 0",
    "depths_reversed": "failure_top_depth_mkb > failure_bottom_depth_mkb",
    "reported_before_detected": "report_date < detection_date",
    "detected_before_drilled": "detection_date < final_drill_date",
}

OUTLIER_MEASURES = (
    "pipe_outside_diameter_mm",
    "pipe_wall_thickness_mm",
    "pipe_max_operating_pressure_kpa",
)


def find_failed_checks(
    clean: DataFrame, key: str, checks: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and failed check. A check fails when its condition is true."""
    check_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {literal(name)} END"
        for name, condition in checks.items()
    )
    check_results = clean.selectExpr(
        f"{key} AS key_value", f"explode(array({check_exprs})) AS check_name"
    )
    return check_results.where("check_name IS NOT NULL")


def profile_value_formats(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each text format per column, with the minimum value as an example."""
    unpivoted = raw.unpivot([], list(columns), "column_name", "value")
    value_counts = summarize(unpivoted, ["column_name", "value"], "count(*) AS n")
    format_expr = f"{value_shape('value')} AS shape"
    return summarize(
        value_counts,
        ["column_name", format_expr],
        "sum(n) AS row_count",
        "min(value) AS example_value",
    )


def duplicate_conflicts(raw: DataFrame, key: str) -> DataFrame:
    """Count, per text column, the conflicting values lost by deduplicating to the first row per key.

    Duplicate keys are detected from the key column alone, and only their rows are compared.
    """
    compared_columns = [name for name in text_columns(raw) if name != key]
    _, duplicates = split_unique(raw.where(f"NOT {is_blank(key)}"), [key])
    duplicates = stage(
        duplicates.selectExpr(
            key,
            "load_seq",
            f"array({', '.join(map(quoted, compared_columns))}) AS cells",
        )
    )
    first_rows = dedup_keep_first(duplicates, [key], ["load_seq"]).toDF(
        key, "first_seq", "first_cells"
    )
    conflicts = (
        join_spread(duplicates, first_rows, [key], may_broadcast=False)
        .where("load_seq > first_seq")
        .selectExpr(key, "first_cells", "posexplode(cells) AS (position, cell)")
        .where("NOT (cell <=> first_cells[position])")
    )
    conflicts_per_key = summarize(
        conflicts,
        [key, "position"],
        "count(*) AS differing_rows",
        f"count_if({is_blank('first_cells[position]')} AND cell <> '') > 0 AS fillable",
    ).selectExpr(
        f"array({sql_literal_list(compared_columns)})[position] AS column_name",
        "differing_rows",
        "fillable",
    )
    zero_count_rows = constant_rows(
        raw.sparkSession,
        (
            {"column_name": name, "differing_rows": 0, "fillable": False}
            for name in compared_columns
        ),
    )
    return summarize(
        conflicts_per_key.unionByName(zero_count_rows),
        ["column_name"],
        "sum(differing_rows) AS differing_rows",
        "count_if(differing_rows > 0) AS differing_keys",
        "count_if(fillable) AS fillable_keys",
    )


def find_key_spelling_collisions(raw: DataFrame, key: str) -> DataFrame:
    """Return keys that differ from another key only in case, surrounding spaces or leading zeros."""
    spellings = stage(
        summarize(
            raw,
            [f"{key} AS key_value"],
            "count(*) AS row_count",
            "min(load_seq) AS first_seq",
        )
        .selectExpr("*", f"{fold_key('key_value')} AS folded_key")
        .where("folded_key <> ''")
    )
    collisions = summarize(
        spellings,
        ["folded_key"],
        "count(*) AS n",
        "min_by(key_value, first_seq) AS first_spelling",
    ).where("n > 1")
    return join_spread(spellings, collisions, ["folded_key"]).select(
        "key_value", "folded_key", "row_count", "first_spelling"
    )


def find_measure_outliers(
    segments: DataFrame,
    measures: Sequence[str] = OUTLIER_MEASURES,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return positive measurements more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their material."""
    unpivot_expr = explode_rows(
        {
            "measure_name": literal(name),
            "measure_value": f"CAST({name} AS decimal(10,2))",
        }
        for name in measures
    )
    measurements = (
        stage(segments.selectExpr("segment_id", "material", *measures))
        .selectExpr("segment_id", "material", unpivot_expr)
        .where("measure_value > 0")
    )
    group_keys = ["material", "measure_name"]
    quartiles = exact_quantiles(
        measurements, group_keys, "measure_value", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    return (
        join_spread(measurements, stage(quartiles), group_keys)
        .where(
            f"measure_value NOT BETWEEN q1 - {iqr_multiplier} * (q3 - q1) AND q3 + {iqr_multiplier} * (q3 - q1)"
        )
        .selectExpr(
            "segment_id", "measure_name", "material", "measure_value", "q1", "q3"
        )
    )


def find_company_name_variants(names: DataFrame) -> DataFrame:
    """Return pairs of normalised ``company_name`` values within an edit distance of two, with their row counts."""
    spelling_counts = summarize(names, ["company_name"], "count(*) AS n")
    normalised = summarize(
        spelling_counts, [f"{fold_company('company_name')} AS name"], "sum(n) AS n"
    )
    name_counts = stage(normalised).where("name IS NOT NULL")
    return (
        find_near_spellings(name_counts, "name")
        .toDF("name_a", "name_b", "edit_distance")
        .join(name_counts.toDF("name_a", "rows_a"), "name_a")
        .join(name_counts.toDF("name_b", "rows_b"), "name_b")
        .select("name_a", "name_b", "edit_distance", "rows_a", "rows_b")
    )


def cluster_company_names(
    variants: DataFrame, min_chars_per_edit: int = 6
) -> DataFrame:
    """Cluster the pairs from ``find_company_name_variants`` and map each name to its cluster's most frequent name.

    Short names often match by chance, so a pair is clustered only if both names have at least ``min_chars_per_edit``
    characters per edit. A name with only weaker matches is flagged ``is_doubtful``: the most frequent name among
    itself and its matches is suggested, but its rows are not counted towards that name's cluster.
    """
    variants = stage(variants)
    strong_matches = variants.where(
        f"least(length(name_a), length(name_b)) >= {min_chars_per_edit} * edit_distance"
    )
    name_counts = strong_matches.selectExpr(
        "stack(2, name_a, rows_a, name_b, rows_b) AS (node, name_rows)"
    ).distinct()
    members = stage(
        connected_components(
            strong_matches.selectExpr("name_a AS source", "name_b AS target")
        ).join(name_counts, "node")
    )
    clusters = summarize(
        members,
        ["component"],
        "min_by(node, struct(-name_rows, node)) AS canonical_name",
        "sum(name_rows) AS group_rows",
    )
    with_canonical_name = join_spread(members, clusters, ["component"])
    clustered = with_canonical_name.selectExpr(
        "node AS name",
        "canonical_name",
        "name_rows",
        "group_rows",
        "false AS is_doubtful",
    )
    candidates = variants.selectExpr(
        "stack(2, name_a, rows_a, name_b, rows_b) AS (node, name_rows)",
        "least(struct(-rows_a AS rank, name_a AS name), struct(-rows_b AS rank, name_b AS name)) AS better",
    )
    unclustered = summarize(
        candidates, ["node", "name_rows"], "min(better).name AS suggestion"
    ).join(members, "node", "left_anti")
    return clustered.union(
        unclustered.selectExpr("node", "suggestion", "name_rows", "name_rows", "true")
    )
