"""Spatial analysis of failures: grid hotspots, spatial statistics, kernel density and DBSCAN clustering."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipewell.functions.geo import grid_index
from pipewell.functions.sql import literal, sql_literal_list
from pipewell.operators.aggregates import constant_rows, summarize, with_totals
from pipewell.operators.components import connected_components
from pipewell.operators.joins import join_spread
from pipewell.operators.proximity import (
    SITE_COLUMNS,
    explode_nearby_grid_nodes,
    aggregate_by_site,
    join_sites_within_radius,
)
from pipewell.sources.scratch import stage

CELL_COLUMNS = ("cell_row", "cell_col")
CELL_DEG = 0.5


def grid_cell_exprs(cell_deg: float = CELL_DEG) -> list[str]:
    """Return SQL expressions for a site's ``cell_row`` and ``cell_col``."""
    return [
        f"{grid_index(axis, cell_deg)} AS {name}"
        for axis, name in zip(SITE_COLUMNS, CELL_COLUMNS)
    ]


def _compute_site_totals(segments: DataFrame, failures: DataFrame) -> DataFrame:
    segment_rows = segments.selectExpr(
        *SITE_COLUMNS, "0 AS failure", "segment_length_km AS km"
    )
    segments_and_failures = segment_rows.unionByName(
        failures.selectExpr(*SITE_COLUMNS, "1 AS failure"), allowMissingColumns=True
    )
    return aggregate_by_site(
        segments_and_failures,
        "sum(failure) AS failures",
        "sum(1 - failure) AS segments",
        "sum(km) AS km",
    )


def stage_site_totals(segments: DataFrame, failures: DataFrame) -> DataFrame:
    """Stage the total ``failures``, ``segments`` and ``km`` of pipe per site for reuse across analyses."""
    return stage(_compute_site_totals(segments, failures))


def compute_failure_hotspots(
    segments: DataFrame,
    failures: DataFrame,
    cell_deg: float = CELL_DEG,
    site_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute failure counts, segment counts and failures per 100 km of pipe for each non-empty grid cell.

    Pass the output of ``stage_site_totals`` as ``site_totals`` to avoid recomputing it.
    """
    return summarize(
        (
            _compute_site_totals(segments, failures)
            if site_totals is None
            else site_totals
        ),
        grid_cell_exprs(cell_deg),
        "sum(failures) AS failures",
        "sum(segments) AS segments",
        "CAST(coalesce(sum(km), 0) AS decimal(19,2)) AS total_km",
    ).selectExpr(
        "*",
        "CASE WHEN total_km > 0 THEN 100 * failures / double(total_km) END AS failures_per_100km",
    )


def _with_neighbourhood_totals(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the count and total failures of the input cells in each cell's 3 x 3 neighbourhood.

    Each cell is exploded to the nine positions of its neighbourhood, which needs one shuffle and no join.
    """
    exploded_cells = cells.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS north", "explode(array(-1, 0, 1)) AS east"
    )
    return summarize(
        exploded_cells,
        [*keys, "cell_row + north AS cell_row", "cell_col + east AS cell_col"],
        "max(if(north = 0 AND east = 0, failures, NULL)) AS failures",
        "int(count(*)) AS block_cells",
        "sum(failures) AS block_failures",
    ).where("failures IS NOT NULL")


def compute_hotspot_significance(
    hotspots: DataFrame, critical_z: float = 1.96
) -> DataFrame:
    """Compute each cell's Getis-Ord Gi* z-score, which compares its neighbourhood's failures to the expected count."""
    neighbourhoods = _with_neighbourhood_totals(hotspots)
    std_error_expr = "deviation * sqrt(block_cells * (n - block_cells) / (n - 1))"
    z_score_expr = f"CASE WHEN varies AND block_cells < n THEN (block_failures - mean * block_cells) / ({std_error_expr}) END"
    global_aggs = (
        "count(*) AS n",
        "avg(failures) AS mean",
        "stddev_pop(failures) AS deviation",
        "min(failures) < max(failures) AS varies",
    )
    return (
        with_totals(neighbourhoods, *global_aggs)
        .selectExpr(*neighbourhoods.columns, f"{z_score_expr} AS z_score")
        .selectExpr("*", f"coalesce(z_score > {literal(critical_z)}, false) AS is_hot")
    )


def compute_spatial_autocorrelation(
    segments: DataFrame,
    failures: DataFrame,
    cells_per_degree: Sequence[int] = (1, 2, 4, 8),
) -> DataFrame:
    """Compute Moran's I of the failure counts at several grid resolutions. Positive values indicate clustering."""
    resolution_column = "cells_per_degree"
    sites = _compute_site_totals(segments, failures).selectExpr(
        "*",
        f"explode(array({sql_literal_list(cells_per_degree)})) AS {resolution_column}",
    )
    cell_exprs = (
        f"int(floor(CAST({axis} AS decimal(12,9)) * {resolution_column})) AS {name}"
        for axis, name in zip(SITE_COLUMNS, CELL_COLUMNS)
    )
    cells = stage(
        _with_neighbourhood_totals(
            summarize(
                sites, [resolution_column, *cell_exprs], "sum(failures) AS failures"
            ),
            [resolution_column],
        )
    )
    mean_centred = cells.join(
        summarize(cells, [resolution_column], "avg(failures) AS mean"),
        resolution_column,
    ).selectExpr(
        resolution_column,
        "block_cells - 1 AS neighbours",
        "failures - mean AS z",
        "block_failures - failures - (block_cells - 1) * mean AS neighbour_z",
    )
    all_resolutions = constant_rows(
        segments.sparkSession,
        ({resolution_column: resolution} for resolution in cells_per_degree),
    )
    return summarize(
        mean_centred.unionByName(all_resolutions, allowMissingColumns=True),
        [resolution_column],
        "count(z) AS cells",
        "coalesce(sum(neighbours), 0) AS neighbour_pairs",
        "try_divide(count(z) * sum(z * neighbour_z), sum(neighbours) * sum(z * z)) AS morans_i",
    )


def estimate_failure_density(
    failures: DataFrame, bandwidth_km: float = 10.0, nodes_per_degree: int = 20
) -> DataFrame:
    """Estimate failures per square kilometre at each grid node near a failure, using a quartic kernel."""
    nodes = explode_nearby_grid_nodes(
        aggregate_by_site(failures, "count(*) AS n"), bandwidth_km, nodes_per_degree
    )
    kernel_expr = f"pow(1 - pow(distance_km / {literal(bandwidth_km)}, 2), 2)"
    return summarize(
        nodes,
        ["node_row", "node_col"],
        "sum(n) AS failures",
        f"{literal(3 / (math.pi * bandwidth_km**2))} * sum(n * {kernel_expr}) AS density",
    )


def count_yearly_cell_failures(
    failures: DataFrame, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Return the count ``n`` of located failures per cell and detection ``year``, with the overall ``latest_year``."""
    counts = summarize(
        failures.where("located"),
        [*grid_cell_exprs(cell_deg), "year(detection_date) AS year"],
        "count(*) AS n",
    )
    return with_totals(counts, "max(year) AS latest_year")


def find_emerging_hotspots(
    failures: DataFrame, span_years: int = 5, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Compare each cell's share of failures in the latest ``span_years`` with its share in the preceding period.

    Using shares controls for uniform increases, such as those caused by better reporting.
    """
    yearly_counts = count_yearly_cell_failures(failures, cell_deg).selectExpr(
        "*", f"(latest_year - year) div {span_years} AS span"
    )
    cells = summarize(
        yearly_counts,
        CELL_COLUMNS,
        "sum(if(span = 0, n, 0)) AS recent_failures",
        "sum(if(span = 1, n, 0)) AS earlier_failures",
        "max(span) = 0 AS is_new",
    ).where("recent_failures + earlier_failures > 0")
    return with_totals(
        cells,
        "sum(recent_failures) AS all_recent",
        "sum(earlier_failures) AS all_earlier",
    ).selectExpr(
        *CELL_COLUMNS,
        "recent_failures",
        "earlier_failures",
        "try_divide(recent_failures, all_recent) AS recent_share",
        "try_divide(earlier_failures, all_earlier) AS earlier_share",
        "try_divide(recent_share, earlier_share) AS share_ratio",
        "is_new",
    )


def cluster_failures(
    failures: DataFrame, radius_km: float = 3.0, min_neighbours: int = 5
) -> DataFrame:
    """Cluster the located failures with DBSCAN. Each cluster's id is the lowest licence among its core points.

    Failures at the same site always get the same assignment, so the graph has one node per site, identified by
    the site's lowest licence.
    """
    failures = stage(failures.where("located").select("licence_number", *SITE_COLUMNS))
    sites = stage(
        aggregate_by_site(failures, "min(licence_number) AS node", "count(*) AS n")
    )
    site_pairs = join_sites_within_radius(
        sites.drop("n"), sites.drop("node"), radius_km
    )
    neighbour_counts = stage(
        summarize(site_pairs, [*SITE_COLUMNS, "node"], "sum(n) AS neighbours")
    )
    is_core = f"neighbours >= {min_neighbours}"
    core_sites = neighbour_counts.where(is_core).selectExpr(
        *SITE_COLUMNS, "node AS core"
    )
    node_core_pairs = stage(
        join_sites_within_radius(neighbour_counts, core_sites, radius_km).select(
            "node", "neighbours", "core"
        )
    )

    edges = node_core_pairs.where(f"{is_core} AND node <= core").selectExpr(
        "node AS source", "core AS target"
    )
    clusters = connected_components(edges).toDF("core", "cluster_id")
    memberships = summarize(
        node_core_pairs.join(clusters, "core"),
        ["node"],
        "min(cluster_id) AS cluster_id",
    )
    return join_spread(
        failures, neighbour_counts.join(memberships, "node", "left"), SITE_COLUMNS
    ).selectExpr(
        "licence_number",
        "neighbours",
        f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS point_kind",
        "cluster_id",
    )
