"""Risk factors for segment exposure to well failures. Inputs come from ``exposure.with_exposure``.

No pipe failure data is available, so these statistics measure proximity to failed wells, not pipe damage.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from pipewell.functions.sql import explode_rows, literal
from pipewell.operators.aggregates import constant_rows, summarize, with_totals
from pipewell.operators.filters import drop_null
from pipewell.operators.joins import join_spread
from pipewell.operators.quantiles import compute_value_positions
from pipewell.plans.facts import SEGMENT_MEASURES
from pipewell.sources.scratch import stage

RISK_GROUP = ("material", "environment")
FACTORS = ("material", "environment", "substance", "status", "permit_decade")


def compute_risk_by_factor(
    exposure: DataFrame, factors: tuple[str, str] = RISK_GROUP, weight: str = "1"
) -> DataFrame:
    """Compute the exposure rate by each of two factors and by both, and its ratio to the overall rate.

    ``weight`` is a SQL expression for the number of segments each row represents.
    """
    count_exprs = (
        f"sum({weight}) AS segments",
        f"sum(if(exposed, {weight}, 0)) AS exposed_segments",
    )
    group_counts = summarize(exposure, factors, *count_exprs)
    grouping_sets_expr = explode_rows(
        {"factor_level": literal(level)}
        | {name: name if level in (name, "both") else "NULL" for name in factors}
        for level in (*factors, "both")
    )
    exposure_rate = "sum(exposed_segments) / sum(segments)"
    return summarize(
        with_totals(group_counts, f"{exposure_rate} AS overall").selectExpr(
            grouping_sets_expr, "segments", "exposed_segments", "overall"
        ),
        ["factor_level", *factors],
        "sum(segments) AS segments",
        "sum(exposed_segments) AS exposed_segments",
        f"{exposure_rate} AS exposed_share",
        f"try_divide({exposure_rate}, max(overall)) AS risk_ratio",
    )


def compute_steel_odds_ratios(
    exposure: DataFrame, critical_z: float = 1.96, weight: str = "1"
) -> DataFrame:
    """Compute the exposure odds ratio of steel versus other known materials, per environment and pooled.

    Confidence intervals use Woolf's method. The pooled ratio is the Mantel-Haenszel estimate, stratified by
    environment. ``weight`` is a SQL expression for the number of segments each row represents.
    """
    contingency_tables = summarize(
        exposure.where("material <> 'unknown'"),
        ["environment"],
        f"sum(if(material = 'steel' AND exposed, {weight}, 0)) AS steel_exposed",
        f"sum(if(material = 'steel' AND NOT exposed, {weight}, 0)) AS steel_clear",
        f"sum(if(material <> 'steel' AND exposed, {weight}, 0)) AS other_exposed",
        f"sum(if(material <> 'steel' AND NOT exposed, {weight}, 0)) AS other_clear",
    )
    a, b, c, d = (f"double({name})" for name in contingency_tables.columns[1:])
    n = f"({a} + {b} + {c} + {d})"
    all_cells_positive = f"least({a}, {b}, {c}, {d}) > 0"
    margin = f"{literal(critical_z)} * sqrt(1 / {a} + 1 / {b} + 1 / {c} + 1 / {d})"
    pooled_ratio_expr = (
        f"try_divide(sum({a} * {d} / {n}), sum({b} * {c} / {n})) AS pooled_odds_ratio"
    )
    return with_totals(contingency_tables, pooled_ratio_expr).selectExpr(
        *contingency_tables.columns,
        f"CASE WHEN {all_cells_positive} THEN {a} * {d} / ({b} * {c}) END AS odds_ratio",
        f"CASE WHEN {all_cells_positive} THEN odds_ratio * exp(-{margin}) END AS ci_low",
        f"CASE WHEN {all_cells_positive} THEN odds_ratio * exp({margin}) END AS ci_high",
        "pooled_odds_ratio",
    )


def compute_factor_association(
    exposure: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each factor and exposure."""
    unpivot_expr = explode_rows(
        {"factor": literal(name), "level": f"string({name})"} for name in factors
    )
    level_counts = summarize(
        exposure.selectExpr("exposed", unpivot_expr),
        ["factor", "level"],
        "count(*) AS n",
        "count_if(exposed) AS hits",
    )
    all_factors = constant_rows(
        exposure.sparkSession, ({"factor": name} for name in factors)
    )
    level_stats = with_totals(level_counts, "sum(hits) / sum(n) AS share").unionByName(
        all_factors, allowMissingColumns=True
    )
    return summarize(
        level_stats,
        ["factor"],
        "coalesce(sum(n), 0) AS segments",
        "int(count(n)) AS levels",
        """CASE WHEN count(n) > 1
            THEN sum(try_divide(pow(hits - n * share, 2), n * share * (1 - share))) END AS chi_square""",
    ).selectExpr("*", "sqrt(try_divide(chi_square, segments)) AS cramers_v")


def measure_correlations(
    exposure: DataFrame,
    measures: Sequence[str] = (*SEGMENT_MEASURES, "nearby_failures"),
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over segments with no null measures."""
    measures = sorted(measures)
    complete_rows = drop_null(exposure, measures).selectExpr(
        *(f"double({name}) AS {name}" for name in measures)
    )
    keyed_rows = stage(
        complete_rows.withColumn("row_key", monotonically_increasing_id())
    )
    unpivoted = keyed_rows.selectExpr(
        "row_key", f"posexplode(array({', '.join(measures)})) AS (measure, value)"
    )
    ranks = compute_value_positions(unpivoted, ["measure"], "value").selectExpr(
        "measure", "value", "below + (copies + 1) / 2 AS mean_rank"
    )
    ranked = summarize(
        join_spread(unpivoted, ranks, ["measure", "value"]),
        ["row_key"],
        *(
            f"max(if(measure = {index}, {column}, NULL)) AS {column}_{index}"
            for index in range(len(measures))
            for column in ("value", "mean_rank")
        ),
    )

    def build_corr_expr(x: str, y: str) -> str:
        # Spark's corr fails on a constant column, and rounding error can mask zero variance.
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"CASE WHEN {both_vary} THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"

    return ranked.selectExpr(
        explode_rows(
            {
                "measure_a": literal(measures[a]),
                "measure_b": literal(measures[b]),
                "segments": "count(*)",
                "pearson": build_corr_expr(f"value_{a}", f"value_{b}"),
                "spearman": build_corr_expr(f"mean_rank_{a}", f"mean_rank_{b}"),
            }
            for a, b in combinations(range(len(measures)), 2)
        )
    )


def estimate_time_to_nearby_failure(
    exposure_since_permit: DataFrame, failures: DataFrame
) -> DataFrame:
    """Estimate Kaplan-Meier curves per material from ``exposure.exposure_since_permit`` output with ``material``.

    Segments with no nearby failure since permit approval are censored at the latest detection date in
    ``failures``. The window functions run over one row per material and year.
    """
    observation_end = failures.selectExpr("max(detection_date)").scalar()
    yearly_counts = summarize(
        exposure_since_permit.withColumn("observed_until", observation_end).where(
            "permit_approval_date <= observed_until"
        ),
        [
            "material",
            "int(datediff(coalesce(first_since, observed_until), permit_approval_date) div 365) AS year_no",
        ],
        "count(first_since) AS events",
        "count_if(first_since IS NULL) AS censored",
    )
    cumulative_window = "OVER (PARTITION BY material ORDER BY year_no)"
    return yearly_counts.selectExpr(
        "material",
        "year_no",
        "sum(events + censored) OVER (PARTITION BY material ORDER BY year_no DESC) AS at_risk",
        "events",
        "censored",
    ).selectExpr(
        "*",
        f"if(events = at_risk, 0D, exp(sum(log1p(-events / at_risk)) {cumulative_window})) AS survival",
    )


def summarize_registry_composition(segments: DataFrame) -> DataFrame:
    """Aggregate segments, companies, length and length-weighted pressure by material, substance and permit decade.

    The cube expands its input eightfold, so rows are pre-aggregated to one per group and company.
    """
    dimensions = ["material", "substance", "permit_decade"]
    weighted_mean_filter = "FILTER (WHERE pipe_max_operating_pressure_kpa IS NOT NULL AND segment_length_km > 0)"
    company_totals = summarize(
        segments,
        [*dimensions, "company_name"],
        "count(*) AS n",
        "sum(segment_length_km) AS km",
        f"sum(segment_length_km * pipe_max_operating_pressure_kpa) {weighted_mean_filter} AS pressure_km",
        f"sum(segment_length_km) {weighted_mean_filter} AS weighed_km",
    )
    return company_totals.cube(*dimensions).agg(
        expr("sum(n) AS segments"),
        expr("count(DISTINCT nullif(company_name, '')) AS companies"),
        expr("CAST(coalesce(sum(km), 0) AS decimal(19,2)) AS total_km"),
        expr("double(sum(pressure_km)) / double(sum(weighed_km)) AS mean_pressure_kpa"),
    )
