"""Compare the projected nearest-neighbour search with brute-force inner products."""

import math

import numpy as np
import pytest

from pipewell.llm.neighbours import (
    Frontier,
    KdTree,
    ProjectedSearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def test_chi_square_quantiles_match_published_tables():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.95, 16), (0.99, 7), (0.5, 2)]
    ]
    assert actual == pytest.approx([3.841, 26.296, 18.475, 1.386], abs=1e-3)


def test_frontier_returns_each_point_once_as_radius_grows():
    points = np.random.default_rng(0).standard_normal((3_000, 4)).astype(np.float32)
    frontier = Frontier(KdTree(points), points[0])
    sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    for lower, upper in zip([-1, 0.5, 2], [0.5, 2, 500]):
        assert sorted(frontier.advance(upper)) == list(
            np.flatnonzero((sq_distances > lower) & (sq_distances <= upper))
        )


@pytest.mark.parametrize("norm_spread", [0.0, 0.5])
def test_recall_is_at_least_90_percent_with_exact_scores(spark, norm_spread):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3_000, 48)) * rng.lognormal(0, norm_spread, (3_000, 1))
    ).astype(np.float32)
    corpus_df = table(spark, enumerate(vectors.tolist()))
    config = ProjectedSearchConfig(shard_rows=1_600, block_queries=70)
    actual = find_nearest_neighbours(
        corpus_df.where("vec_id % 20 = 0"), corpus_df, 20, config
    ).collect()
    inner_products = vectors[::20].astype(float) @ vectors.astype(float).T
    inner_products[np.arange(150), np.arange(0, 3_000, 20)] = -np.inf
    exact_top_k = np.argsort(-inner_products, axis=1)[:, :20]
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in range(0, 3_000, 20) for rank in range(1, 21)
    ]
    assert all(
        math.isclose(
            row.score, inner_products[row.query_id // 20, row.vec_id], rel_tol=1e-12
        )
        for row in actual
    )
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id // 20] for row in actual])
        >= 0.9
    )


def test_ties_are_broken_by_smaller_id(spark):
    vector = np.random.default_rng(2).standard_normal(33).tolist()
    corpus_df = table(spark, [(vec_id, vector) for vec_id in range(700)])
    neighbours_df = find_nearest_neighbours(
        corpus_df.where("vec_id = 2"),
        corpus_df,
        4,
        ProjectedSearchConfig(shard_rows=300),
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 5.0]), (1, [-2.0, 5.0]), (2, [3.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    corpus_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    assert sorted(find_nearest_neighbours(corpus_df, corpus_df).collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, -1.0),
        (1, 2, 0, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -1.0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(table(spark, [(1, [1.0])]), table(spark, [])).collect()
        == []
    )
