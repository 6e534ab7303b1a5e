"""Graph analysis of the segment registry, with facilities as nodes and segments as edges.

Using facilities as nodes, rather than pairing adjacent segments, means a hub with n segments produces only n edges.
"""

from pyspark.sql import DataFrame

from pipewell.functions.geo import is_valid_coordinate
from pipewell.operators.aggregates import summarize
from pipewell.operators.components import connected_components
from pipewell.operators.joins import join_spread
from pipewell.operators.proximity import SITE_COLUMNS
from pipewell.operators.reachability import compute_shortest_hops
from pipewell.sources.scratch import stage

ENDPOINT_COLUMNS = ("segment_from_facility", "segment_to_facility")
_EDGE_EXPRS = (
    "nullif(segment_from_facility, '') AS source",
    "nullif(segment_to_facility, '') AS target",
)
_HAS_BOTH_ENDPOINTS = "source IS NOT NULL AND target IS NOT NULL"


def summarize_segment_networks(exposure: DataFrame) -> DataFrame:
    """Return the size, length and exposure of each connected network, identified by its minimum facility ID."""
    edges = stage(
        exposure.selectExpr(*_EDGE_EXPRS, "exposed", "segment_length_km").where(
            _HAS_BOTH_ENDPOINTS
        )
    )
    outgoing_totals = summarize(
        edges,
        ["source AS node"],
        "count(*) AS n",
        "count_if(exposed) AS hits",
        "sum(segment_length_km) AS km",
    )
    return summarize(
        connected_components(edges).join(outgoing_totals, "node", "left"),
        ["component AS network_id"],
        "count(*) AS facilities",
        "sum(n) AS segments",
        "sum(hits) AS exposed_segments",
        "CAST(coalesce(sum(km), 0) AS decimal(19,2)) AS total_km",
    )


def find_downstream_segments(exposure: DataFrame) -> DataFrame:
    """Return exposed segments and those downstream of them, with the minimum ``hops`` from an exposed segment."""
    edges = stage(exposure.selectExpr("segment_id", *_EDGE_EXPRS, "exposed"))
    exposed = edges.where("exposed")
    unexposed = edges.where("NOT exposed AND source IS NOT NULL")
    # Each exposed segment's target is already a start node, so the search only needs to traverse unexposed segments.
    start_nodes = exposed.where("target IS NOT NULL").selectExpr("target AS node")
    facility_hops = compute_shortest_hops(
        unexposed.where(_HAS_BOTH_ENDPOINTS), start_nodes
    ).toDF("source", "hops")
    downstream = join_spread(unexposed, facility_hops, ["source"]).selectExpr(
        "segment_id", "int(hops + 1) AS hops"
    )
    return exposed.selectExpr("segment_id", "0 AS hops").unionByName(downstream)


def propose_locations(segments: DataFrame, max_spread_deg: float = 0.2) -> DataFrame:
    """Impute coordinates for segments with no valid location or the placeholder (0, 0), and report the ``method``.

    'swapped' exchanges latitude and longitude when only the reversed order is valid. Otherwise, 'neighbours'
    averages the coordinates of the located segments at both endpoints, excluding any endpoint whose segments
    span more than ``max_spread_deg``, such as a regional hub. The method is 'none' if the two endpoints differ
    by more than that threshold or neither provides a location.
    """
    segments = stage(
        segments.selectExpr(
            "segment_id",
            f"array_distinct(array({', '.join(ENDPOINT_COLUMNS)})) AS ends",
            "approx_lat_degrees AS lat",
            "approx_lon_degrees AS lon",
            "located AND (approx_lat_degrees <> 0 OR approx_lon_degrees <> 0) AS is_placed",
        )
    )
    within_max_spread = (
        f"greatest(max(lat) - min(lat), max(lon) - min(lon)) <= {max_spread_deg}"
    )
    centroid_exprs = [
        f"CASE WHEN {within_max_spread} THEN CAST(avg({axis}) AS decimal(9,2)) END AS {axis}"
        for axis in SITE_COLUMNS
    ]
    located_endpoints = (
        segments.where("is_placed")
        .selectExpr(*SITE_COLUMNS, "explode(ends) AS facility")
        .where("facility <> ''")
    )
    facility_centroids = summarize(located_endpoints, ["facility"], *centroid_exprs)

    is_swapped = f"abs(lat) > 90 AND {is_valid_coordinate('lon', 'lat')}"
    unlocated = segments.where("NOT is_placed")
    swapped = unlocated.where(is_swapped).selectExpr(
        "segment_id", "lon", "lat", "'swapped' AS method"
    )
    unlocated_endpoints = unlocated.where(f"NOT ({is_swapped})").selectExpr(
        "segment_id", "explode(ends) AS facility"
    )
    inferred = summarize(
        join_spread(unlocated_endpoints, facility_centroids, ["facility"], "left"),
        ["segment_id"],
        *centroid_exprs,
    )
    proposals = inferred.selectExpr(
        "*", "if(lat IS NULL, 'none', 'neighbours') AS method"
    ).union(swapped)
    return proposals.toDF("segment_id", "proposed_lat", "proposed_lon", "method")
