"""Tests comparing statistics with values computed by hand or with NumPy, so expected results cannot share a SQL bug."""

import math
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from pipewell import schemas
from pipewell.plans.strict import SEGMENTS
from pipewell.queries import cleaning, maps, quality, risk
from tests.comparing import assert_same_rows
from tests.rows import make_segment, collect_sorted, make_well, write_parquet
from tests.test_spatial import haversine_km

DISTANT_LOCATION = {"approx_lat": "10"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on segments and wells, each specified as overrides of a valid row."""

    def run_query(query, segments=(), wells=()):
        segment_rows = (
            make_segment(n, f"s{n}") | overrides for n, overrides in enumerate(segments)
        )
        well_rows = (
            make_well(n, f"w{n:02}") | overrides for n, overrides in enumerate(wells)
        )
        write_parquet(
            tmp_path / "segments_raw.parquet", schemas.SEGMENTS_RAW_SCHEMA, segment_rows
        )
        write_parquet(
            tmp_path / "well_failures_raw.parquet", schemas.WELLS_RAW_SCHEMA, well_rows
        )
        return query(spark, str(tmp_path))

    return run_query


def make_row_at(lat: float, lon: float, **overrides) -> dict:
    return {"approx_lat": str(lat), "approx_lon": str(lon)} | overrides


def make_adjacent_cell_failures(*failure_counts: int) -> list[dict]:
    return [
        make_row_at(0.1, 0.1 + cell_col / 2)
        for cell_col, count in enumerate(failure_counts)
        for _ in range(count)
    ]


def test_hotspot_z_scores(run):
    # The mean is 3 and the standard deviation is 2. A sum over k cells has standard deviation 2 * sqrt(k * (6 - k) / 5).
    result_df = run(
        maps.hotspot_significance, wells=make_adjacent_cell_failures(5, 5, 5, 1, 1, 1)
    ).select("cell_col", "z_score", "is_hot")
    sqrt_5 = math.sqrt(5)
    z_scores = [
        math.sqrt(2.5),
        sqrt_5,
        sqrt_5 / 3,
        -sqrt_5 / 3,
        -sqrt_5,
        -math.sqrt(2.5),
    ]
    assert_same_rows(
        result_df.collect(),
        [(cell_col, z, cell_col == 1) for cell_col, z in enumerate(z_scores)],
    )


def test_morans_i(run):
    # With half-degree cells, the deviations from the mean are -1.5, -0.5, 0.5 and 1.5, so I = 4 / 6 * 2.5 / 5.
    result_df = run(
        maps.spatial_autocorrelation, wells=make_adjacent_cell_failures(1, 2, 3, 4)
    )
    assert_same_rows(
        result_df.collect(),
        [(1, 2, 2, -1.0), (2, 4, 6, 1 / 3), (4, 4, 0, None), (8, 4, 0, None)],
    )


def test_density_surface_sums_quartic_kernels(run):
    sites = [(0.01, 0.02), (0.01, 0.02), (0.06, -0.03)]
    expected = []
    for grid_row, grid_col in product(range(-5, 6), repeat=2):
        nearby_distances = [
            km
            for site in sites
            if (km := haversine_km(site, (grid_row / 20, grid_col / 20))) < 10
        ]
        if nearby_distances:
            expected.append(
                (
                    grid_row,
                    grid_col,
                    len(nearby_distances),
                    sum(
                        0.03 / math.pi * (1 - km**2 / 100) ** 2
                        for km in nearby_distances
                    ),
                )
            )
    assert_same_rows(
        run(
            maps.failure_density_surface, wells=[make_row_at(*site) for site in sites]
        ).collect(),
        expected,
    )


def test_border_point_does_not_merge_clusters(run):
    # At the equator, 0.02 degrees is 2.2 km, so only adjacent sites are within the clustering radius.
    longitudes = [0, 0, 0, 0.02, 0.04, 0.06, 0.08, 0.08, 0.08, 0.5]
    result_df = run(
        maps.failure_clusters, wells=[make_row_at(0, lon) for lon in longitudes]
    ).orderBy("licence_number")
    west_cluster = [(4, "border", "w03")] * 3 + [(5, "core", "w03")]
    east_cluster = [(5, "core", "w05")] + [(4, "border", "w05")] * 3
    assert [row[1:] for row in result_df.collect()] == [
        *west_cluster,
        (3, "border", "w03"),
        *east_cluster,
        (1, "noise", None),
    ]


def make_contingency_rows(environment: str, *counts: int) -> list[dict]:
    cell_overrides = [
        {},
        DISTANT_LOCATION,
        {"pipe_material": "Composite"},
        {"pipe_material": "Composite"} | DISTANT_LOCATION,
    ]
    return [
        overrides | {"operating_environment": environment}
        for overrides, count in zip(cell_overrides, counts)
        for _ in range(count)
    ]


def test_stratified_and_pooled_odds_ratios(run):
    result_df = run(
        risk.steel_odds_by_environment,
        make_contingency_rows("Sour", 4, 2, 1, 3)
        + make_contingency_rows("Dry", 1, 1, 3, 0),
        [{}],
    )
    ci_factor = math.exp(1.96 * math.sqrt(25 / 12))
    pooled_odds_ratio = (12 / 10) / (2 / 10 + 3 / 5)
    expected = [
        ("sour", 4, 2, 1, 3, 6.0, 6 / ci_factor, 6 * ci_factor),
        ("dry", 1, 1, 3, 0, None, None, None),
    ]
    assert_same_rows(
        result_df.collect(), [(*row, pooled_odds_ratio) for row in expected]
    )


def test_chi_square_and_cramers_v(run):
    # Chi-square is n * (ad - bc)^2 divided by the product of the marginal totals: 10 * 100 / 600.
    result_df = run(
        risk.factor_association, make_contingency_rows("Sour", 4, 2, 1, 3), [{}]
    )
    constant_factor_rows = [
        (factor, 10, 1, None, None)
        for factor in ("environment", "substance", "status", "permit_decade")
    ]
    assert_same_rows(
        result_df.collect(),
        [("material", 10, 2, 5 / 3, math.sqrt(1 / 6)), *constant_factor_rows],
    )


def test_correlations_match_numpy(run):
    measure_columns = list(SEGMENTS.number_types)[:6]
    measures_pdf = pd.DataFrame(
        np.random.default_rng(4).integers(0, 6, (25, 6)) ** 2, columns=measure_columns
    )
    rows = [
        row | (DISTANT_LOCATION if n % 3 else {})
        for n, row in enumerate(measures_pdf.astype(str).to_dict("records"))
    ]
    measures_pdf = (
        measures_pdf.rename(columns=SEGMENTS.renamed)
        .assign(nearby_failures=np.arange(25) % 3 == 0)
        .astype(float)
    )
    expected = [
        (
            a,
            b,
            25,
            *(
                float(np.corrcoef(pdf[a], pdf[b])[0, 1])
                for pdf in (measures_pdf, measures_pdf.rank())
            ),
        )
        for a, b in combinations(sorted(measures_pdf), 2)
    ]
    assert_same_rows(run(risk.measure_correlations, rows, [{}]).collect(), expected)


def test_survival_accounts_for_right_censored_segments(run):
    def make_permit_override(year: int) -> dict:
        return {"permit_approval_date": f"7/1/{year}"}

    segments = [
        make_permit_override(2013),
        make_permit_override(2012) | DISTANT_LOCATION,
        make_permit_override(2010),
        make_permit_override(2010) | DISTANT_LOCATION,
        make_permit_override(2005) | DISTANT_LOCATION,
    ]
    result_df = run(
        risk.time_to_nearby_failure,
        [*segments, make_permit_override(2020)],
        [{"detection_date": "5-Jan-15"}],
    )
    expected = [
        (1, 5, 1, 0, 4 / 5),
        (2, 4, 0, 1, 4 / 5),
        (4, 3, 1, 1, 8 / 15),
        (9, 1, 0, 1, 8 / 15),
    ]
    assert_same_rows(result_df.drop("material").collect(), expected)


def test_survival_keeps_null_id_and_material_and_deduplicates_ids(run):
    null_key_segment = {
        schemas.SEGMENT_KEY: None,
        "pipe_material": None,
        "permit_approval_date": "1/5/2015",
    }
    segments = [
        null_key_segment,
        null_key_segment,
        null_key_segment | DISTANT_LOCATION | {schemas.SEGMENT_KEY: "far"},
    ]
    result_df = run(
        risk.time_to_nearby_failure, segments, [{"detection_date": "5-Jan-15"}]
    )
    assert_same_rows(result_df.drop("material").collect(), [(0, 2, 1, 1, 0.5)])
    assert not run(risk.time_to_nearby_failure, segments).collect()


def test_name_clustering_links_long_names_transitively_and_flags_short_names(run):
    names = (
        ["Northstar"] * 3
        + ["Northstor", "Nordhstor", "Nordhstorr"]
        + ["Apex"] * 2
        + ["Apx", "Unrelated Oil"]
    )
    result_df = run(
        quality.company_name_groups, [{"company_name": name} for name in names]
    )
    linked_name_rows = [
        (name, "northstar", 1, 6, False)
        for name in ("northstor", "nordhstor", "nordhstorr")
    ]
    short_name_rows = [("apex", "apex", 2, 2, True), ("apx", "apex", 1, 1, True)]
    assert_same_rows(
        result_df.collect(),
        [("northstar", "northstar", 3, 6, False), *linked_name_rows, *short_name_rows],
    )


def test_repairs_locations_from_swapped_coordinates_or_tightly_clustered_neighbours(
    run,
):
    def make_connected_segment(lat, lon, from_facility: str, to_facility: str) -> dict:
        return make_row_at(
            lat,
            lon,
            segment_from_facility=from_facility,
            segment_to_facility=to_facility,
        )

    located_segments = [
        make_connected_segment(50, -110, "a", "hub"),
        make_connected_segment(50.1, -110.1, "b", ""),
        make_connected_segment(58, -118, "", "hub"),
    ]
    result_df = run(
        quality.segment_location_repairs,
        [
            make_connected_segment(0, 0, "a", "b"),
            make_connected_segment(0, 0, "hub", ""),
            make_row_at(-115, 54),
            *located_segments,
        ],
    )
    assert collect_sorted(result_df, *result_df.columns) == [
        ("s0", Decimal("50.05"), Decimal("-110.05"), "neighbours"),
        ("s1", None, None, "none"),
        ("s2", 54, -115, "swapped"),
    ]


def test_case_insensitive_keys_ignore_only_case_and_accents(run):
    keys = [
        "\xe91",
        "E1",
        "e\u03011",
        "\xe91",
        "e1 ",
        "01",
        "1",
        None,
        None,
        "",
        "b1",
        "B1",
    ]
    segments = [
        {schemas.SEGMENT_KEY: key} | ({"licence_number": ""} if key == "b1" else {})
        for key in keys
    ]
    actual = collect_sorted(
        run(cleaning.caseless_rebuild_run, segments),
        "row_id",
        "key_value",
        "raw_rows",
        "spellings",
    )
    distinct_key_rows = [
        (5, "e1 ", 1, 1),
        (6, "01", 1, 1),
        (7, "1", 1, 1),
        (8, None, 2, 1),
        (10, "", 1, 1),
    ]
    assert actual == [(1, "\xe91", 4, 3), *distinct_key_rows]


def test_backtest_ranks_using_only_failures_before_cutoff(run):
    wells = [
        make_row_at(n, n, detection_date=detection_date)
        for n, detection_date in {1: "31-Dec-15", 2: "1-Jan-16", 9: "1-Jan-20"}.items()
    ]
    result_df = run(
        risk.inspection_backtest,
        [
            make_row_at(3, 3, pipe_material="Composite"),
            make_row_at(2, 2),
            make_row_at(1, 1),
        ],
        wells,
    )
    priority_rows = [
        ("priority", 1, 1, 0, 0.0, 0.0),
        ("priority", 4, 1, 1, 1.0, 3.0),
        ("priority", 7, 1, 0, 1.0, 0.0),
    ]
    proximity_rows = [
        ("proximity", 1, 1, 0, 0.0, 0.0),
        ("proximity", 4, 1, 0, 0.0, 0.0),
        ("proximity", 7, 1, 1, 1.0, 3.0),
    ]
    assert_same_rows(result_df.collect(), priority_rows + proximity_rows)
