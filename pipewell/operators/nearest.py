"""Exact k-nearest-neighbour search at any distance, without a cross join.

A small-radius join resolves the origins that have enough targets nearby. For the rest, widening the
radius would eventually match every target. They instead search a hierarchical grid of cubes from coarse
to fine, pruning at each level the cubes that cannot contain a nearest neighbour.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from pipewell.functions.geo import EARTH_RADIUS_KM, great_circle_km, squared_length
from pipewell.functions.sql import literal
from pipewell.operators.aggregates import summarize
from pipewell.operators.proximity import (
    CUBE_COLUMNS,
    NEAR_SITE_COLUMNS,
    NEAR_VECTOR_COLUMNS,
    SITE_COLUMNS,
    VECTOR_COLUMNS,
    as_target_sites,
    cube_index_exprs,
    join_sites_within_radius,
    with_unit_vector,
)
from pipewell.sources.scratch import stage, stage_all

# Cube side lengths on the unit sphere, from its eight octants down to about 3 km. Powers of two nest exactly.
_CUBE_SIZES = (2.0, 2.0**-2, 2.0**-5, 2.0**-8, 2.0**-11)
_CHILD_CUBE_COLUMNS = ("_child_i", "_child_j", "_child_k")
_PAIR_COLUMNS = (*SITE_COLUMNS, *NEAR_SITE_COLUMNS, "distance_km")


def find_nearest_sites(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    tolerance_km: float = 0.0,
    initial_radius_km: float = 3.0,
) -> DataFrame:
    """For each origin site, return the target sites that contain its ``k`` nearest target rows.

    The ``weight`` column of ``targets`` is the row count at each site. Sites that tie with the k-th row, or
    lie at most ``tolerance_km`` further, are included so the caller can apply its own tie-breaking.
    """
    origins, targets = stage_all(
        origins.select(*SITE_COLUMNS), targets.select(*SITE_COLUMNS, "weight")
    )
    margin_km = tolerance_km + 1e-9
    nearby = _with_search_radius(
        join_sites_within_radius(origins, targets, initial_radius_km),
        "distance_km",
        k,
        margin_km,
    )
    resolved = stage(
        nearby.where(
            f"_reach <= {literal(initial_radius_km)} AND distance_km <= _reach"
        ).select(*_PAIR_COLUMNS)
    )
    unresolved = origins.join(resolved, list(SITE_COLUMNS), "left_anti")
    return resolved.unionByName(
        _search_grid_levels(unresolved, as_target_sites(targets), k, margin_km)
    )


def _with_search_radius(
    candidates: DataFrame, distance_col: str, k: int, margin: float
) -> DataFrame:
    """Add ``_reach``, the radius guaranteed to contain ``k`` rows for each origin, or infinity if it has too few."""
    per_origin = f"PARTITION BY {', '.join(SITE_COLUMNS)}"
    cumulative_weight = f"sum(weight) OVER ({per_origin} ORDER BY {distance_col} ROWS UNBOUNDED PRECEDING)"
    radius = (
        f"min(if(_found >= {k}, {distance_col}, double('inf'))) OVER ({per_origin})"
    )
    return candidates.selectExpr("*", f"{cumulative_weight} AS _found").selectExpr(
        "*", f"{radius} + {literal(margin)} AS _reach"
    )


def _search_grid_levels(
    origins: DataFrame, targets: DataFrame, k: int, margin_km: float
) -> DataFrame:
    min_dist_sq = squared_length(
        [
            f"greatest(low{axis} - {axis}, {axis} - high{axis}, 0D)"
            for axis in VECTOR_COLUMNS
        ]
    )
    max_dist_sq = squared_length(
        [
            f"greatest({axis} - low{axis}, high{axis} - {axis})"
            for axis in VECTOR_COLUMNS
        ]
    )
    candidates = with_unit_vector(origins).selectExpr(
        "*", *(f"explode(array(-1L, 0L)) AS {name}" for name in CUBE_COLUMNS)
    )
    for size, child_size in pairwise(_CUBE_SIZES):
        bounding_boxes = summarize(
            targets,
            cube_index_exprs(NEAR_VECTOR_COLUMNS, size)
            + cube_index_exprs(NEAR_VECTOR_COLUMNS, child_size, _CHILD_CUBE_COLUMNS),
            "sum(weight) AS weight",
            *(
                f"min({col}) AS low{axis}"
                for col, axis in zip(NEAR_VECTOR_COLUMNS, VECTOR_COLUMNS)
            ),
            *(
                f"max({col}) AS high{axis}"
                for col, axis in zip(NEAR_VECTOR_COLUMNS, VECTOR_COLUMNS)
            ),
        )
        with_bounds = candidates.join(bounding_boxes, list(CUBE_COLUMNS)).selectExpr(
            *SITE_COLUMNS,
            *VECTOR_COLUMNS,
            *_CHILD_CUBE_COLUMNS,
            "weight",
            f"sqrt({min_dist_sq}) AS at_least",
            f"sqrt({max_dist_sq}) AS at_most",
        )
        candidates = (
            _with_search_radius(with_bounds, "at_most", k, margin_km / EARTH_RADIUS_KM)
            .where("at_least <= _reach")
            .selectExpr(
                *SITE_COLUMNS,
                *VECTOR_COLUMNS,
                *(
                    f"{child} AS {name}"
                    for child, name in zip(_CHILD_CUBE_COLUMNS, CUBE_COLUMNS)
                ),
            )
        )
    leaves = targets.selectExpr(
        "*", *cube_index_exprs(NEAR_VECTOR_COLUMNS, _CUBE_SIZES[-1])
    )
    pairs = candidates.join(leaves, list(CUBE_COLUMNS)).selectExpr(
        *SITE_COLUMNS,
        *NEAR_SITE_COLUMNS,
        "weight",
        f"{great_circle_km(VECTOR_COLUMNS, NEAR_VECTOR_COLUMNS)} AS distance_km",
    )
    return (
        _with_search_radius(pairs, "distance_km", k, margin_km)
        .where("distance_km <= _reach")
        .select(*_PAIR_COLUMNS)
    )
