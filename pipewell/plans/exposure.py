"""Link segments to nearby well failures.

The two datasets share no join key, so they are joined spatially. Inputs are the views of ``pipewell.plans.facts``.
Results are computed between distinct sites and then joined back to the input rows, so only
``link_nearby``, which returns segment-failure pairs, ever materializes them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from pipewell.functions.geo import is_valid_coordinate
from pipewell.functions.sql import explode_rows, literal, sql_literal_list, quoted
from pipewell.operators.aggregates import summarize
from pipewell.operators.dedup import get_top_n_per_key
from pipewell.operators.joins import join_spread, join_tiled
from pipewell.operators.nearest import find_nearest_sites
from pipewell.operators.proximity import (
    CUBE_COLUMNS,
    NEAR_SITE_COLUMNS,
    SITE_COLUMNS,
    aggregate_by_site,
    join_sites_within_radius,
    estimate_cube_skew,
    with_cube,
    explode_regions,
)
from pipewell.operators.sketches import distinct_sketch
from pipewell.sources.scratch import stage, stage_all

RADIUS_KM = 5.0


def _select_located(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.where("located").selectExpr(*SITE_COLUMNS, *columns)


def _count_failures_by_site(failures: DataFrame) -> DataFrame:
    return aggregate_by_site(failures, "count(*) AS n")


def link_nearby(
    segments: DataFrame, failures: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return every segment-failure pair at most ``radius_km`` apart, with its distance."""
    segments, failures = stage_all(
        _select_located(segments, "segment_id"),
        _select_located(failures, "licence_number"),
    )
    site_pairs = join_sites_within_radius(
        aggregate_by_site(segments), aggregate_by_site(failures), radius_km
    )
    nearby_failures = join_spread(
        failures.toDF(*NEAR_SITE_COLUMNS, "licence_number"),
        site_pairs,
        NEAR_SITE_COLUMNS,
        rows_per_task=20_000,
    )
    pairs = join_tiled(
        stage(nearby_failures.drop(*NEAR_SITE_COLUMNS)), segments, SITE_COLUMNS
    )
    return pairs.select("segment_id", "licence_number", "distance_km")


def with_exposure(
    segments: DataFrame,
    failures: DataFrame,
    columns: Sequence[str] = (),
    radius_km: float = RADIUS_KM,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Return each segment's id, site and ``columns``, with ``nearby_failures``, ``nearest_km`` and ``exposed``.

    If the segments are already materialized, pass their ``sites`` to avoid staging and aggregating them again.
    """
    segments = segments.selectExpr("segment_id", *SITE_COLUMNS, *columns)
    failure_sites = _count_failures_by_site(failures)
    if sites is None:
        segments, failure_sites = stage_all(segments, failure_sites)
        sites = aggregate_by_site(segments)
    else:
        (failure_sites,) = stage_all(failure_sites)
    site_pairs = join_sites_within_radius(sites, failure_sites, radius_km)
    per_site = summarize(
        site_pairs, SITE_COLUMNS, "sum(n) AS n", "min(distance_km) AS nearest_km"
    )
    return join_spread(segments, per_site, SITE_COLUMNS, "left").selectExpr(
        *segments.columns,
        "coalesce(n, 0) AS nearby_failures",
        "nearest_km",
        "n IS NOT NULL AS exposed",
    )


def count_segments_by_exposure(
    segments: DataFrame,
    failures: DataFrame,
    factors: Sequence[str],
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return the segment count ``n`` and ``exposed`` flag per site and factors, for callers that only need counts."""
    segment_counts, failure_sites = stage_all(
        summarize(segments, [*SITE_COLUMNS, *factors], "count(*) AS n"),
        aggregate_by_site(failures),
    )
    exposed_sites = aggregate_by_site(
        join_sites_within_radius(
            aggregate_by_site(segment_counts), failure_sites, radius_km
        )
    ).selectExpr("*", "true AS exposed")
    return join_spread(segment_counts, exposed_sites, SITE_COLUMNS, "left").fillna(
        {"exposed": False}
    )


def select_linked_columns(exposure: DataFrame) -> DataFrame:
    """Select the columns of the published linked table."""
    return exposure.selectExpr(
        "segment_id",
        "material",
        "environment",
        "lat IS NOT NULL AS located",
        "nearby_failures",
        "nearest_km",
        "exposed",
    )


def link_lenient(
    segments: DataFrame, wells: DataFrame, near_km: float, far_km: float
) -> DataFrame:
    """Return each leniently cleaned segment with its failed-well counts within two radii and the nearest such well.

    The nearest well is chosen by distance rounded to whole metres, then by licence with nulls last.
    """
    is_located = is_valid_coordinate(*SITE_COLUMNS)
    first_well_expr = "min(struct(licence_number IS NULL AS unnamed, licence_number, detection_date)) AS well"
    segments, well_sites = stage_all(
        segments.selectExpr("pipeline_id", f"{is_located} AS located", *SITE_COLUMNS),
        aggregate_by_site(wells.where(is_located), "count(*) AS n", first_well_expr),
    )
    radius_by_column = {
        quoted(f"failures_{radius:g}km"): radius for radius in (near_km, far_km)
    }
    per_site = summarize(
        join_sites_within_radius(
            aggregate_by_site(segments.where("located")),
            well_sites,
            far_km,
            may_crowd=True,
        ),
        SITE_COLUMNS,
        *(
            f"sum(if(distance_km <= {literal(radius)}, n, 0)) AS {name}"
            for name, radius in radius_by_column.items()
        ),
        "min(struct(floor(distance_km * 1000 + 0.5D) AS metres, well)) AS nearest",
    )
    return join_spread(segments, per_site, SITE_COLUMNS, "left").selectExpr(
        "pipeline_id",
        "located",
        *(f"coalesce({name}, 0) AS {name}" for name in radius_by_column),
        "nearest.metres AS nearest_m",
        "nearest.well.licence_number AS nearest_licence",
        "nearest.well.detection_date AS nearest_detection_date",
    )


def find_nearest_segments(
    segments: DataFrame, failures: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest segments to each located failure, ranked by distance in whole metres, then by id."""
    # Segments at the same site tie on distance, so only the first k ids per site are candidates.
    candidates = get_top_n_per_key(
        _select_located(segments, "segment_id"),
        SITE_COLUMNS,
        [asc_nulls_last("segment_id")],
        k,
    )
    candidates, failures = stage_all(
        candidates, _select_located(failures, "licence_number")
    )
    site_pairs = find_nearest_sites(
        aggregate_by_site(failures),
        aggregate_by_site(candidates, "count(*) AS weight"),
        k,
        tolerance_km=0.001,
    )
    rank_expr = "row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, segment_id NULLS LAST)"
    nearest_segments = (
        site_pairs.join(
            candidates.toDF(*NEAR_SITE_COLUMNS, "segment_id"), list(NEAR_SITE_COLUMNS)
        )
        .selectExpr(
            *SITE_COLUMNS,
            "segment_id",
            "floor(distance_km * 1000 + 0.5D) AS distance_m",
        )
        .selectExpr("*", f"{rank_expr} AS near_rank")
        .where(f"near_rank <= {k}")
    )
    return join_spread(failures, nearest_segments, SITE_COLUMNS).select(
        "licence_number", "near_rank", "segment_id", "distance_m"
    )


def compute_exposure_by_radius(
    segments: DataFrame, failures: DataFrame, radii_km: Sequence[int] = (2, 5, 10, 20)
) -> DataFrame:
    """Compute each material's exposure at several radii, using a single spatial join at the largest radius."""
    segment_counts = aggregate_by_site(
        segments, "count(*) AS segments", keys=["material"]
    )
    segment_counts, failure_sites = stage_all(
        segment_counts, _count_failures_by_site(failures)
    )
    site_pairs = join_sites_within_radius(
        aggregate_by_site(segment_counts), failure_sites, max(radii_km)
    )
    per_site = summarize(
        site_pairs,
        SITE_COLUMNS,
        *(f"sum(if(distance_km <= {r}, n, 0)) AS within_{r}" for r in radii_km),
    )
    explode_radii_expr = explode_rows(
        {"radius_km": str(r), "n": f"coalesce(within_{r}, 0)"} for r in radii_km
    )
    return summarize(
        join_spread(segment_counts, per_site, SITE_COLUMNS, "left").selectExpr(
            "material", "segments", explode_radii_expr
        ),
        ["material", "radius_km"],
        "sum(segments) AS segments",
        "sum(if(n > 0, segments, 0)) AS exposed_segments",
        "sum(segments * n) AS pairs",
    ).selectExpr("*", "exposed_segments / segments AS exposed_share")


def exposure_since_permit(
    segments: DataFrame,
    failures: DataFrame,
    columns: Sequence[str] = (),
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Summarize each located segment's nearby failures before and since its permit date.

    This is an as-of join. Each site's permits are unioned with the daily failure counts of nearby sites and scanned
    by a window, which avoids pairing permits with failures. These timelines are much larger than the input, so they
    are processed in the task that produces them. Only those in skewed cubes are shuffled by site. Their permits are
    deduplicated by day, so the window size is bounded by the number of calendar days and of sites in range.
    """
    segments = _select_located(
        segments, "segment_id", "permit_approval_date AS day", *columns
    )
    detections = aggregate_by_site(
        failures,
        "count(*) AS n",
        "min(licence_number) AS licence",
        keys=["detection_date AS day"],
    )
    segments, detections = stage_all(segments, detections)
    sites = stage(aggregate_by_site(segments, "count(*) AS weight"))
    skewed_cubes, num_partitions = estimate_cube_skew(sites, detections, radius_km)
    filter_unskewed, filter_skewed = (
        partial(join_spread, lookup=skewed_cubes, keys=CUBE_COLUMNS, how=how)
        for how in ("anti", "semi")
    )
    segments = with_cube(segments, radius_km)

    # Co-partition the segments with the site pairs so that the window over their union needs no shuffle.
    nearby_failures = join_sites_within_radius(
        sites, detections, radius_km, in_cubes=filter_unskewed, tasks=num_partitions
    )
    unskewed_exposure = _split_failures_by_permit_date(
        filter_unskewed(segments).repartition(num_partitions, *CUBE_COLUMNS),
        nearby_failures,
        [*SITE_COLUMNS, *CUBE_COLUMNS],
    )

    nearby_failures = join_sites_within_radius(
        sites, detections, radius_km, may_crowd=True, in_cubes=filter_skewed
    )
    per_day = _split_failures_by_permit_date(
        aggregate_by_site(filter_skewed(segments), keys=["day"]),
        nearby_failures,
        SITE_COLUMNS,
    )
    skewed_exposure = join_spread(
        filter_skewed(segments), per_day, [*SITE_COLUMNS, "day"]
    )
    return (
        unskewed_exposure.unionByName(skewed_exposure)
        .drop(*SITE_COLUMNS, *CUBE_COLUMNS)
        .withColumnRenamed("day", "permit_approval_date")
    )


def _split_failures_by_permit_date(
    permits: DataFrame, nearby_failures: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Summarize the failures near each permit's site, split into those before its ``day`` and those on or after it."""
    detections = nearby_failures.selectExpr(
        *partition_columns, "day", "day AS detected", "n", "licence"
    )
    # In descending order, a permit's null count sorts it after same-day failures. The licence is not a sort key,
    # so Spark can prune the column for callers that do not use it.
    window_spec = (
        f"PARTITION BY {', '.join(partition_columns)} ORDER BY day DESC, n DESC"
    )
    since_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    timeline = permits.unionByName(detections, allowMissingColumns=True).selectExpr(
        "*",
        f"coalesce(sum(n) {full_window}, 0) - coalesce(sum(n) {since_window}, 0) AS failures_before",
        f"coalesce(sum(n) {since_window}, 0) AS failures_since",
        f"lead(detected) IGNORE NULLS OVER ({window_spec}) AS last_before",
        f"min(detected) {since_window} AS first_since",
    )
    # Use a separate projection so that the struct is built after the sort and does not widen the sorted rows.
    first_licence_expr = f"(min(if(licence IS NULL, NULL, struct(day, licence))) {since_window}).licence AS first_licence"
    return (
        timeline.selectExpr("*", first_licence_expr)
        .where("n IS NULL")
        .drop("detected", "n", "licence")
    )


def build_company_scorecard(
    segments: DataFrame, failures: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Summarize each company's network size, exposed length and failed wells, matched by normalised name."""
    failures = stage(failures.select("company_key", *SITE_COLUMNS))
    exposure = with_exposure(
        segments, failures, ["company_key", "segment_length_km"], radius_km
    )
    segments_and_failures = exposure.selectExpr(
        "company_key", "segment_length_km AS km", "exposed"
    ).unionByName(
        failures.selectExpr("company_key", "true AS is_well"), allowMissingColumns=True
    )
    return summarize(
        segments_and_failures.where("company_key IS NOT NULL"),
        ["company_key"],
        "count(exposed) AS segments",
        "CAST(coalesce(sum(km), 0) AS decimal(19,2)) AS total_km",
        "count_if(exposed) AS exposed_segments",
        "CAST(coalesce(sum(km) FILTER (WHERE exposed), 0) AS decimal(19,2)) AS exposed_km",
        "count(is_well) AS failed_wells",
    ).selectExpr(
        "*",
        "CASE WHEN total_km > 0 THEN 100 * failed_wells / double(total_km) END AS failures_per_100km",
    )


def estimate_wells_near_company(
    segments: DataFrame, failures: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Estimate the number of distinct nearby failed wells per company and pipe material, with subtotals.

    Each site's wells are aggregated into a HyperLogLog sketch. Sketches merge without double counting, so
    each aggregation level is rolled up from the one below it.
    """
    group_columns = ["company_key", "material"]
    company_sites = aggregate_by_site(
        segments.where("company_key IS NOT NULL"),
        "count(*) AS segments",
        keys=group_columns,
    )
    well_sketches = aggregate_by_site(
        failures, "count(*) AS n", f"{distinct_sketch('licence_number')} AS wells"
    )
    company_sites, well_sketches = stage_all(company_sites, well_sketches)
    per_site = summarize(
        join_sites_within_radius(
            aggregate_by_site(company_sites), well_sketches, radius_km
        ),
        SITE_COLUMNS,
        "sum(n) AS n",
        "hll_union_agg(wells) AS wells",
    )
    per_group = summarize(
        join_spread(company_sites, per_site, SITE_COLUMNS),
        group_columns,
        "sum(segments * n) AS pairs",
        "hll_union_agg(wells) AS wells",
    )
    return per_group.cube(*group_columns).agg(
        expr("sum(pairs) AS pairs"),
        expr("hll_sketch_estimate(hll_union_agg(wells)) AS wells_estimate"),
    )


def build_company_sites(segments: DataFrame) -> DataFrame:
    """Stage segment counts per company and site, partitioned by region, as the static side of the alert join."""
    company_sites = explode_regions(
        aggregate_by_site(segments, "count(*) AS segments", keys=["company_name"])
    )
    return stage(company_sites.hint("rebalance", "region"), partition_by="region")


def build_proximity_alerts(
    reports: DataFrame, company_sites: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Build one alert per failure report and company with pipe in range, using the output of ``build_company_sites``.

    Only the partitions for the reports' regions are read. The collected region list is bounded by the number of
    regions worldwide.
    """
    reports = stage(_select_located(reports, "load_seq", "licence_number"))
    regions = explode_regions(reports, radius_km).select("region").distinct().collect()
    company_sites = company_sites.where(
        f"region IN ({sql_literal_list(region for (region,) in regions)})"
        if regions
        else "false"
    )
    nearby_companies = summarize(
        join_sites_within_radius(
            company_sites,
            aggregate_by_site(reports),
            radius_km,
            most_targets=reports.count(),
            may_crowd=True,
        ),
        ["near_lat AS lat", "near_lon AS lon", "company_name"],
        "sum(segments) AS segments",
        "min(distance_km) AS nearest_km",
    )
    return join_spread(
        reports, nearby_companies, SITE_COLUMNS, rows_per_task=20_000
    ).drop(*SITE_COLUMNS)
