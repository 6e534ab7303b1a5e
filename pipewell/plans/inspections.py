"""Derive inspection rankings, company plans, crew zones and integrity scores from exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, lit, row_number

from pipewell.functions.sql import literal
from pipewell.operators.aggregates import stack_labelled, summarize, with_totals
from pipewell.operators.dedup import add_row_number
from pipewell.operators.joins import join_spread
from pipewell.operators.ordering import with_preceding_aggregates
from pipewell.operators.proximity import SITE_COLUMNS, aggregate_by_site
from pipewell.operators.zones import cluster_into_zones
from pipewell.plans.exposure import with_exposure
from pipewell.plans.geography import CELL_COLUMNS, CELL_DEG, grid_cell_exprs
from pipewell.plans.risk_factors import RISK_GROUP, compute_risk_by_factor
from pipewell.sources.scratch import stage

NUM_PRIORITY_SEGMENTS = 100
# Threat weights, which sum to 1. They are set manually, not fitted to data.
SCORE_WEIGHTS = {
    "material": 0.20,
    "service": 0.20,
    "stress": 0.15,
    "age": 0.15,
    "failures": 0.30,
}
# Ratings from 0 to 1 for a material's susceptibility to in-service degradation and an environment's corrosivity.
MATERIAL_THREAT = {
    "steel": 1.0,
    "aluminum": 0.6,
    "fibreglass": 0.35,
    "composite": 0.3,
    "polyethylene": 0.2,
}
ENVIRONMENT_THREAT = {"sour": 1.0, "wet": 0.65, "dry": 0.15}
# Unknown threats default to the midpoint so that missing registry data is not treated as low risk.
UNKNOWN_THREAT = 0.5
SCORE_INPUTS = (
    *RISK_GROUP,
    "h2s_content_mol_percentage",
    "pipe_stress_level_yield_strength",
    "permit_approval_date",
)


def _priority_order() -> list[Column]:
    return [desc("risk_ratio"), desc("nearby_failures"), asc_nulls_last("segment_id")]


def _with_risk_ratio(
    exposure: DataFrame, risk: DataFrame, factors: tuple[str, str] = RISK_GROUP
) -> DataFrame:
    ratios = risk.where("factor_level = 'both'").select(*factors, "risk_ratio")
    return join_spread(exposure, ratios, factors)


def rank_inspection_priority(
    exposure: DataFrame,
    risk: DataFrame,
    k: int = NUM_PRIORITY_SEGMENTS,
    factors: tuple[str, str] = RISK_GROUP,
) -> DataFrame:
    """Return the top ``k`` segments to inspect, ranked by ``compute_risk_by_factor`` ratio, then by nearby failures."""
    order_by = _priority_order()
    top_segments = _with_risk_ratio(exposure, risk, factors).orderBy(*order_by).limit(k)
    ranked = top_segments.withColumn(
        "priority_rank", row_number().over(Window.orderBy(*order_by))
    )
    return ranked.selectExpr(
        "priority_rank", "segment_id", *factors, "risk_ratio", "nearby_failures"
    )


def build_dashboard_segments(
    exposure: DataFrame,
    risk: DataFrame,
    hotspots: DataFrame,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Enrich each segment with its grid cell's failure count, its group's risk ratio and its inspection rank."""
    ranked = add_row_number(
        _with_risk_ratio(exposure, risk), [], _priority_order(), "priority_rank"
    )
    cells = hotspots.selectExpr(*CELL_COLUMNS, "failures AS cell_failures")
    return join_spread(
        ranked.selectExpr("*", *grid_cell_exprs(cell_deg)), cells, CELL_COLUMNS, "left"
    ).selectExpr(
        "segment_id",
        "company_name",
        *RISK_GROUP,
        "segment_length_km",
        "nearby_failures",
        "nearest_km",
        *CELL_COLUMNS,
        "cell_failures",
        "risk_ratio",
        "priority_rank",
    )


def backtest(
    segments: DataFrame, failures: DataFrame, holdout_years: int = 5
) -> DataFrame:
    """Rank segments without the last ``holdout_years`` of failures, and count those near a holdout failure by decile.

    The 'priority' strategy uses the order of ``rank_inspection_priority``. 'proximity' uses the same order without
    the material and environment risk. The result is empty if there are no located failures.
    """
    failures = stage(
        failures.where("located").selectExpr(
            *SITE_COLUMNS, "year(detection_date) AS year"
        )
    )
    (latest_year,) = failures.selectExpr("max(year)").first()
    is_holdout = f"year > {literal(latest_year)} - {holdout_years}"
    holdout_exposure = with_exposure(
        segments.where(lit(latest_year is not None)),
        failures.where(is_holdout),
        RISK_GROUP,
    )
    outcomes = holdout_exposure.withColumnRenamed("exposed", "hit")
    historical_exposure = stage(
        with_exposure(
            outcomes, failures.where(f"NOT {is_holdout}"), [*RISK_GROUP, "hit"]
        ).drop(*SITE_COLUMNS)
    )
    strategies = {
        "priority": _with_risk_ratio(
            historical_exposure, compute_risk_by_factor(historical_exposure)
        ),
        "proximity": historical_exposure.selectExpr("*", "1D AS risk_ratio"),
    }
    ranked = add_row_number(
        stack_labelled("strategy", strategies), ["strategy"], _priority_order(), "rank"
    )
    deciles = summarize(
        ranked,
        [
            "strategy",
            f"int(10 * (rank - 1) div {max(historical_exposure.count(), 1)}) + 1 AS decile",
        ],
        "count(*) AS segments",
        "count_if(hit) AS hit_segments",
    )
    total_hits_expr = "sum(hit_segments) OVER (PARTITION BY strategy)"
    return deciles.selectExpr(
        "*",
        f"try_divide(sum(hit_segments) OVER (PARTITION BY strategy ORDER BY decile), {total_hits_expr}) AS captured_share",
        f"try_divide(hit_segments / segments * sum(segments) OVER (PARTITION BY strategy), {total_hits_expr}) AS lift",
    )


def build_company_plans(
    exposure: DataFrame, risk: DataFrame, length_divisor: int = 10
) -> DataFrame:
    """Select each company's highest-risk segments until they cover ``1 / length_divisor`` of its pipe length."""
    valid_segments = exposure.where("segment_length_km > 0 AND company_key IS NOT NULL")
    company_km = summarize(
        valid_segments,
        ["company_key"],
        "CAST(sum(segment_length_km) AS decimal(19,2)) AS company_km",
    )
    candidates = _with_risk_ratio(valid_segments, risk).selectExpr(
        "company_key",
        "segment_id",
        "segment_length_km",
        "risk_ratio",
        "nearby_failures",
    )
    running_totals = with_preceding_aggregates(
        candidates,
        ["company_key"],
        _priority_order(),
        ranks_before=("sum", "1"),
        km_before=("sum", "segment_length_km"),
    )
    return (
        join_spread(running_totals, company_km, ["company_key"])
        .where(f"{length_divisor} * km_before < company_km")
        .selectExpr(
            "company_key",
            "ranks_before + 1 AS plan_rank",
            "segment_id",
            "segment_length_km",
            "CAST(km_before + segment_length_km AS decimal(19,2)) AS cumulative_km",
            "company_km",
        )
    )


def assign_crew_zones(exposure: DataFrame, num_crews: int = 20) -> DataFrame:
    """Cluster the exposed segments into one compact zone per crew. Segments at the same site share a zone."""
    exposed_segments = stage(
        exposure.where("exposed").select("segment_id", *SITE_COLUMNS)
    )
    zones = cluster_into_zones(
        aggregate_by_site(exposed_segments, "count(*) AS weight"), num_crews
    )
    return join_spread(exposed_segments, zones, SITE_COLUMNS).drop(*SITE_COLUMNS)


def compute_integrity_scores(exposure: DataFrame) -> DataFrame:
    """Compute a relative risk index from 0 to 100 as the weighted mean of five threat scores, each from 0 to 1.

    - material: see ``MATERIAL_THREAT``.
    - service: the greater of the environment rating and the H2S score, which reaches 1 at 1 mol %.
    - stress: reaches 1 at 80% of yield strength. Cleaning fills blanks with 0, so 0 is treated as unknown.
    - age: reaches 1 at 60 years before the newest permits, defined as the 99th percentile of permit years.
    - failures: the mean of a saturating nearby-failure count and a distance decay for the nearest failure.

    The output includes the individual threat scores and ``main_threat``, the largest weighted contributor. The
    input must have the ``SCORE_INPUTS`` columns.
    """

    def build_rating_expr(column: str, ratings: dict[str, float]) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN {literal(rating)}"
            for name, rating in ratings.items()
        )
        return f"CASE {column} {when_clauses} ELSE {literal(UNKNOWN_THREAT)} END"

    def scale_and_clamp(expr: str, max_value: int) -> str:
        return f"least(greatest(double({expr}) / {max_value}, 0D), 1D)"

    stress_column = "pipe_stress_level_yield_strength"
    threat_exprs = {
        "material": build_rating_expr("material", MATERIAL_THREAT),
        "service": f"greatest({build_rating_expr('environment', ENVIRONMENT_THREAT)}, {scale_and_clamp('h2s_content_mol_percentage', 1)})",
        "stress": f"if({stress_column} > 0, {scale_and_clamp(stress_column, 80)}, {literal(UNKNOWN_THREAT)})",
        "age": scale_and_clamp("newest_year - year(permit_approval_date)", 60),
        "failures": f"""CASE
            WHEN lat IS NULL THEN {literal(UNKNOWN_THREAT)}
            WHEN exposed THEN (nearby_failures / (nearby_failures + 5) + exp(-nearest_km / 2)) / 2
            ELSE 0D END""",
    }
    weighted_exprs = {
        name: f"{literal(weight)} * {name}_threat"
        for name, weight in SCORE_WEIGHTS.items()
    }
    contribution_structs = ", ".join(
        f"struct({expr} AS part, {literal(name)} AS name)"
        for name, expr in weighted_exprs.items()
    )
    newest_year_expr = "percentile_disc(0.99) WITHIN GROUP (ORDER BY year(permit_approval_date)) AS newest_year"
    return (
        with_totals(exposure, newest_year_expr)
        .selectExpr(
            "segment_id",
            *(f"{expr} AS {name}_threat" for name, expr in threat_exprs.items()),
        )
        .selectExpr(
            "*",
            f"100 * ({' + '.join(weighted_exprs.values())}) AS risk_score",
            "CASE WHEN risk_score >= 65 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_band",
            f"greatest({contribution_structs}).name AS main_threat",
        )
    )
