"""Tests comparing the distance operators with brute-force results across the globe."""

import math
import random

import numpy as np
import pytest

from pipewell.functions.geo import EARTH_RADIUS_KM
from pipewell.operators import zones
from pipewell.operators.nearest import find_nearest_sites
from pipewell.operators.proximity import join_sites_within_radius
from tests.comparing import assert_same_rows
from tests.rows import create_df

PAIR_COLUMNS = ("lat", "lon", "near_lat", "near_lon", "distance_km")


def haversine_km(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def generate_random_sites(
    seed: int, sites_per_region: int, num_global_sites: int
) -> list[tuple[float, float]]:
    """Generate sites in an oil field, near the North Pole, across the antimeridian and scattered worldwide."""
    rng = random.Random(seed)
    sites = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(num_global_sites)
    ] + [(0.0, 0.0), (90.0, 0.0)]
    for _ in range(sites_per_region):
        sites.append((rng.gauss(54.5, 0.1), rng.gauss(-115.5, 0.1)))
        sites.append((rng.uniform(89.9, 90), rng.uniform(-180, 180)))
        sites.append((rng.gauss(10, 0.03), rng.gauss(0, 0.03) % 360 - 180))
    return sorted({(round(lat, 2), round(lon, 2)) for lat, lon in sites})


@pytest.mark.parametrize("radius_km", [0.5, 5, 3000, 30_000])
def test_radius_join_matches_brute_force(spark, radius_km):
    origins = generate_random_sites(1, 40, 20)
    targets = generate_random_sites(2, 30, 20)
    result_df = join_sites_within_radius(
        *(
            create_df(spark, "lat double, lon double", sites)
            for sites in (origins, targets)
        ),
        radius_km,
    )
    expected = [
        (*a, *b, km)
        for a in origins
        for b in targets
        if (km := haversine_km(a, b)) <= radius_km
    ]
    assert_same_rows(result_df.select(*PAIR_COLUMNS).collect(), expected)


@pytest.mark.parametrize(
    "targets",
    [generate_random_sites(4, 60, 0), [(-40.0, 100.0)]],
    ids=["many", "fewer_than_k"],
)
def test_finds_nearest_sites_at_any_distance(spark, targets):
    origins = generate_random_sites(3, 15, 60)
    weights = {site: 1 + index % 2 for index, site in enumerate(targets)}
    result_df = find_nearest_sites(
        create_df(spark, "lat double, lon double", origins),
        create_df(
            spark,
            "lat double, lon double, weight bigint",
            [(*site, weight) for site, weight in weights.items()],
        ),
        k=3,
        tolerance_km=0.001,
    )
    expected = []
    for origin in origins:
        row_distances = sorted(
            haversine_km(origin, site)
            for site, weight in weights.items()
            for _ in range(weight)
        )
        cutoff_km = row_distances[:3][-1] + 0.001
        expected += [
            (*origin, *site, km)
            for site in targets
            if (km := haversine_km(origin, site)) <= cutoff_km
        ]
    assert_same_rows(result_df.select(*PAIR_COLUMNS).collect(), expected)


def assert_zones_converged(rows: list[tuple], k: int) -> None:
    """Assert that (lat, lon, weight, zone, centre_lat, centre_lon) rows form k non-empty, converged zones."""
    lat, lon, weight, zone, centre_lat, centre_lon = np.array(rows, dtype=float).T
    assert set(zone) == set(range(1, k + 1))

    def to_unit_vectors(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    points = to_unit_vectors(lat, lon)
    labels = zone.astype(int) - 1
    centroids = np.array(
        [
            np.average(points[labels == index], 0, weight[labels == index])
            for index in range(k)
        ]
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1)[:, None]
    assert np.allclose(
        to_unit_vectors(centre_lat, centre_lon), unit_centroids[labels], atol=1e-9
    )
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (
        weight @ squared_distances.min(axis=1)
        >= 0.99 * (weight @ squared_distances[np.arange(len(labels)), labels]) - 1e-20
    )


def run_compact_zones(spark, sites: list, k: int) -> list[tuple]:
    weights = {site: 1 + index % 7 for index, site in enumerate(sites)}
    df = create_df(
        spark,
        "lat double, lon double, weight bigint",
        [(*site, weight) for site, weight in weights.items()],
    )
    return [
        (lat, lon, weights[lat, lon], *zone_fields)
        for lat, lon, *zone_fields in zones.cluster_into_zones(df, k).collect()
    ]


@pytest.mark.parametrize("count", [3, 21, 150])
def test_zones_are_non_empty_and_converged(spark, count):
    assert_zones_converged(
        run_compact_zones(spark, generate_random_sites(5, 80, 5)[:count], 20),
        min(count, 20),
    )


def test_zones_converge_from_identical_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(zones, "_initial_centres", lambda *_: [(1.0, 0.0, 0.0)] * 4)
    assert_zones_converged(
        run_compact_zones(spark, generate_random_sites(6, 20, 0), 4), 4
    )
