"""Exact distance joins implemented as equi-joins.

A site is a distinct ``lat``, ``lon`` pair. Callers first aggregate their rows by site, so any number of rows at
one location costs one comparison, and with rounded coordinates an area holds a bounded number of sites.
The space around the unit sphere is bucketed into cubes, and only sites in adjacent cubes are compared. When the rows
per cube are unbounded, because coordinates are unrounded or a site has a row per day, skewed cubes use a tiled join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pipewell.functions.geo import (
    EARTH_RADIUS_KM,
    km_to_chord_length,
    great_circle_km,
    squared_chord,
    unit_vector,
)
from pipewell.functions.sql import literal
from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_tiled
from pipewell.session import get_shuffle_partitions
from pipewell.sources.scratch import stage

SITE_COLUMNS = ("lat", "lon")
NEAR_SITE_COLUMNS = ("near_lat", "near_lon")
VECTOR_COLUMNS = ("_x", "_y", "_z")
NEAR_VECTOR_COLUMNS = ("_near_x", "_near_y", "_near_z")
CUBE_COLUMNS = ("_i", "_j", "_k")

_MAX_BROADCAST_TARGETS = 50_000
# About 400 km, which divides the globe into roughly 5,000 regions.
_REGION_SIZE = 1 / 16
# A target is compared with the origins in a square four radii wide, and matches those within one radius.
_MATCH_SELECTIVITY = math.pi / 16
# Budget of input rows plus matched pairs for a task that retains the pairs of its cubes.
_LOAD_PER_TASK = 200_000


def aggregate_by_site(
    df: DataFrame, *aggregates: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per site and optional ``keys``, dropping rows with null coordinates."""
    located = df.where("lat IS NOT NULL AND lon IS NOT NULL")
    if not aggregates:
        return located.select(*SITE_COLUMNS, *keys).distinct()
    return summarize(located, [*SITE_COLUMNS, *keys], *aggregates)


def with_unit_vector(
    sites: DataFrame,
    coord_exprs: Sequence[str] = SITE_COLUMNS,
    output_columns: Sequence[str] = VECTOR_COLUMNS,
) -> DataFrame:
    """Add each site's unit vector."""
    return sites.selectExpr(
        "*",
        *(
            f"{component} AS {name}"
            for component, name in zip(unit_vector(*coord_exprs), output_columns)
        ),
    )


def as_target_sites(sites: DataFrame) -> DataFrame:
    """Rename the site columns for the target side of a join and add their unit vectors."""
    return with_unit_vector(
        sites.withColumnsRenamed(dict(zip(SITE_COLUMNS, NEAR_SITE_COLUMNS))),
        NEAR_SITE_COLUMNS,
        NEAR_VECTOR_COLUMNS,
    )


def cube_index_exprs(
    vector: Sequence[str], side: float, output_columns: Sequence[str] = CUBE_COLUMNS
) -> list[str]:
    """Return SQL expressions for the three indexes of the cube containing a vector."""
    return [
        f"floor({component} / {literal(side)}) AS {name}"
        for component, name in zip(vector, output_columns)
    ]


def _cubes_in_range_exprs(
    vector: Sequence[str], chord_radius: float, side: float
) -> list[str]:
    return [
        f"""explode(sequence(
            floor(({component} - {literal(chord_radius)}) / {literal(side)}),
            floor(({component} + {literal(chord_radius)}) / {literal(side)}))) AS {name}"""
        for component, name in zip(vector, CUBE_COLUMNS)
    ]


def explode_regions(sites: DataFrame, radius_km: float = 0.0) -> DataFrame:
    """Explode each site into one row per ``region`` within the radius, for use as a storage partition key."""
    cube_exprs = _cubes_in_range_exprs(
        unit_vector(*SITE_COLUMNS),
        km_to_chord_length(radius_km) * (1 + 1e-9),
        _REGION_SIZE,
    )
    return sites.selectExpr("*", *cube_exprs).selectExpr(
        *sites.columns, "int((_i * 128 + _j) * 128 + _k) AS region"
    )


def _reach(radius_km: float) -> float:
    if radius_km <= 0:
        raise ValueError("radius_km must be above 0")
    return km_to_chord_length(radius_km) * (1 + 1e-9)


def with_cube(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add the cube indexes that ``join_sites_within_radius`` uses as each origin's join key."""
    return sites.selectExpr(
        "*", *cube_index_exprs(unit_vector(*SITE_COLUMNS), 2 * _reach(radius_km))
    )


def _replicate_targets_to_cubes(targets: DataFrame, chord_radius: float) -> DataFrame:
    return as_target_sites(targets).selectExpr(
        "*", *_cubes_in_range_exprs(NEAR_VECTOR_COLUMNS, chord_radius, 2 * chord_radius)
    )


def estimate_cube_skew(
    origins: DataFrame, targets: DataFrame, radius_km: float
) -> tuple[DataFrame, int]:
    """Return the skewed cubes (too many rows and pairs for one task) and the task count needed for the rest.

    Each origin represents ``weight`` rows.
    """
    replicated_targets = _replicate_targets_to_cubes(
        targets, _reach(radius_km)
    ).selectExpr(*CUBE_COLUMNS, "true AS is_target")
    combined = (
        with_cube(origins, radius_km)
        .select(*CUBE_COLUMNS, "weight")
        .unionByName(replicated_targets, allowMissingColumns=True)
    )
    load_expr = f"sum(coalesce(weight, 1)) + {literal(_MATCH_SELECTIVITY)} * count(weight) * count(is_target)"
    cube_loads = stage(
        summarize(
            combined,
            CUBE_COLUMNS,
            f"{load_expr} AS load",
            f"{load_expr} > {_LOAD_PER_TASK} AS is_crowded",
        )
    )
    has_skew, unskewed_load = cube_loads.selectExpr(
        "bool_or(is_crowded)", "sum(load) FILTER (WHERE NOT is_crowded)"
    ).first()
    skewed_cubes = cube_loads.where("is_crowded").select(*CUBE_COLUMNS)
    tasks = max(
        get_shuffle_partitions(origins.sparkSession),
        math.ceil((unskewed_load or 0) / _LOAD_PER_TASK),
    )
    # limit(0) lets Spark optimize away joins against a relation it knows is empty.
    return stage(skewed_cubes) if has_skew else skewed_cubes.limit(0), tasks


def join_sites_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    most_targets: int | None = None,
    may_crowd: bool = False,
    in_cubes: Callable[[DataFrame], DataFrame] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per pair of origin and target sites at most ``radius_km`` apart.

    The result has the columns of both sides, the target's coordinates as ``near_lat`` and ``near_lon``, and
    ``distance_km``. Each target is replicated to up to eight cubes, so pass the smaller side as ``targets``.
    ``most_targets`` is an upper bound on their count; if small enough, they are broadcast to avoid shuffling origins.
    Set ``may_crowd`` to handle skew unless both sides are just distinct, rounded sites; both are then read twice.

    ``in_cubes`` filters rows by cube. Only those cubes are then searched, and the result keeps the cube columns.
    Unless the join is broadcast or tiled, it uses ``tasks`` partitions, defaulting to the shuffle partition count.
    """
    chord_radius = _reach(radius_km)
    left = with_unit_vector(origins).selectExpr(
        "*", *cube_index_exprs(VECTOR_COLUMNS, 2 * chord_radius)
    )
    right = _replicate_targets_to_cubes(targets, chord_radius)
    if in_cubes:
        left, right = in_cubes(left), in_cubes(right)
    if most_targets is not None and most_targets <= _MAX_BROADCAST_TARGETS:
        pairs = left.join(broadcast(right), list(CUBE_COLUMNS))
    elif may_crowd:
        pairs = join_tiled(left, right, CUBE_COLUMNS)
    else:
        # Pairwise comparisons dominate the cost, so fix the partition count instead of sizing it by input bytes.
        tasks = tasks or get_shuffle_partitions(origins.sparkSession)
        # Vectors are larger than coordinates and compress poorly, so recompute them after the shuffle.
        left = with_unit_vector(
            left.drop(*VECTOR_COLUMNS).repartition(tasks, *CUBE_COLUMNS)
        )
        right = with_unit_vector(
            right.drop(*NEAR_VECTOR_COLUMNS).repartition(tasks, *CUBE_COLUMNS),
            NEAR_SITE_COLUMNS,
            NEAR_VECTOR_COLUMNS,
        )
        pairs = left.join(right.hint("merge"), list(CUBE_COLUMNS))
    temp_columns = (
        VECTOR_COLUMNS + NEAR_VECTOR_COLUMNS + (() if in_cubes else CUBE_COLUMNS)
    )
    return (
        pairs.where(
            f"{squared_chord(VECTOR_COLUMNS, NEAR_VECTOR_COLUMNS)} <= {literal(chord_radius**2)}"
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(temp_columns)})",
            f"{great_circle_km(VECTOR_COLUMNS, NEAR_VECTOR_COLUMNS)} AS distance_km",
        )
        .where(f"distance_km <= {literal(radius_km)}")
    )


def explode_nearby_grid_nodes(
    sites: DataFrame, radius_km: float, nodes_per_degree: int
) -> DataFrame:
    """Explode each site into one row per global grid node less than ``radius_km`` away.

    Nodes are generated from each site's bounding box, so the full grid is never materialized. This
    multiplies the row count, so the sites are repartitioned across all tasks first.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    half_height = literal(math.degrees(angular_radius))
    half_width = f"""if(abs(lat) + {half_height} >= 90, 180,
        degrees(asin({literal(math.sin(angular_radius))} / cos(radians(lat)))))"""
    pole_row = 90 * nodes_per_degree
    num_grid_columns = 360 * nodes_per_degree
    node_vector = unit_vector(
        f"node_row / {nodes_per_degree}", f"node_col / {nodes_per_degree}"
    )
    passthrough_columns = [*sites.columns, *VECTOR_COLUMNS]
    return (
        with_unit_vector(sites)
        .repartition(get_shuffle_partitions(sites.sparkSession), *VECTOR_COLUMNS)
        .selectExpr(
            "*",
            f"int(floor((lon - {half_width}) * {nodes_per_degree})) AS _west",
            f"int(ceil((lon + {half_width}) * {nodes_per_degree})) AS _east",
            f"""explode(sequence(
                greatest(int(floor((lat - {half_height}) * {nodes_per_degree})), -{pole_row}),
                least(int(ceil((lat + {half_height}) * {nodes_per_degree})), {pole_row}))) AS node_row""",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_west, least(_east, _west + {num_grid_columns - 1}))) AS _column",
        )
        .selectExpr(
            *passthrough_columns,
            "node_row",
            f"pmod(_column + {num_grid_columns // 2}, {num_grid_columns}) - {num_grid_columns // 2} AS node_col",
        )
        .selectExpr(
            *sites.columns,
            "node_row",
            "node_col",
            f"{great_circle_km(VECTOR_COLUMNS, node_vector)} AS distance_km",
        )
        .where(f"distance_km < {literal(radius_km)}")
    )
