"""Weighted k-means on the sphere that always converges to ``k`` non-empty zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, desc

from pipewell.functions.geo import squared_chord
from pipewell.functions.sql import literal, sql_literal_list
from pipewell.operators.aggregates import summarize
from pipewell.operators.proximity import SITE_COLUMNS, VECTOR_COLUMNS, with_unit_vector
from pipewell.sources.scratch import stage

Point = tuple[float, float, float]

# Normalise longitude at the poles and the antimeridian so that each point has a single representation.
_CANONICAL_COORD_EXPRS = (
    "lat",
    "CASE WHEN abs(lat) = 90 THEN 0 WHEN lon = -180 THEN 180 ELSE lon END",
)


def cluster_into_zones(
    sites: DataFrame, k: int, tolerance: float = 0.005, seed: int = 1
) -> DataFrame:
    """Assign each site, weighted by ``weight``, a 1-based ``zone_id`` and the coordinates of its zone's centroid.

    Produces ``k`` zones, or one per distinct point if there are fewer. Reassigning every site to its nearest
    centroid would reduce the sum of squared distances by at most the fraction ``tolerance``.
    """
    points = stage(with_unit_vector(sites, _CANONICAL_COORD_EXPRS))
    distinct_sample = points.select(*VECTOR_COLUMNS).distinct().take(k + 1)
    if len(distinct_sample) > k:
        centroids, means = _refine_centroids(
            points, _initial_centres(points, k, seed), k, tolerance
        )
    else:
        centroids = means = sorted(map(tuple, distinct_sample)) or [(1.0, 0.0, 0.0)]
    x, y, z = (f"array({sql_literal_list(axis)})[zone]" for axis in zip(*means))
    return _assign_nearest_centroid(points, centroids).selectExpr(
        *SITE_COLUMNS,
        "zone + 1 AS zone_id",
        f"degrees(atan2({z}, hypot({x}, {y}))) AS centre_lat",
        f"degrees(atan2({y}, {x})) AS centre_lon",
    )


def _initial_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    if k == 1:
        return [(1.0, 0.0, 0.0)]
    features = points.select(
        array_to_vector(array(*VECTOR_COLUMNS)).alias("features"), "weight"
    )
    model = KMeans(k=k, weightCol="weight", maxIter=12, tol=1e-6, seed=seed).fit(
        features
    )
    return [tuple(map(float, centroid)) for centroid in model.clusterCenters()]


def _assign_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    squared_distances = ", ".join(
        squared_chord(VECTOR_COLUMNS, [literal(component) for component in centroid])
        for centroid in centroids
    )
    return points.selectExpr("*", f"array({squared_distances}) AS gaps").selectExpr(
        "* EXCEPT (gaps)",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps))) - 1 AS zone",
    )


def _compute_zone_stats(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Collect each non-empty zone's total weight, weighted mean and cost relative to the given centroid."""
    mean_exprs = ", ".join(
        f"sum(weight * {axis}) / sum(weight)" for axis in VECTOR_COLUMNS
    )
    zone_stats = summarize(
        _assign_nearest_centroid(points, centroids),
        ["zone"],
        "sum(weight) AS weight",
        f"array({mean_exprs}) AS mean",
        "sum(weight * gap) AS cost",
    )
    return sorted(zone_stats.collect())


def _refine_centroids(
    points: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm until ``k`` non-empty zones converge; MLlib may stop early or leave a zone empty.

    Returns the centroids used to assign the zones, and the zones' means.
    """
    zone_stats = _compute_zone_stats(points, centroids)
    while True:
        means = [tuple(zone.mean) for zone in zone_stats]
        if len(zone_stats) < k:
            farthest_points = (
                _assign_nearest_centroid(points, means)
                .orderBy(desc("gap"))
                .select(*VECTOR_COLUMNS)
            )
            centroids = means + [
                tuple(point) for point in farthest_points.take(k - len(zone_stats))
            ]
            zone_stats = _compute_zone_stats(points, centroids)
            continue
        cost = sum(
            zone.cost
            - zone.weight * sum((a - b) ** 2 for a, b in zip(zone.mean, centroid))
            for zone, centroid in zip(zone_stats, centroids)
        )
        zone_stats = _compute_zone_stats(points, means)
        if cost - sum(zone.cost for zone in zone_stats) <= tolerance * cost:
            return centroids, means
        centroids = means
