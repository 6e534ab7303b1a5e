"""Approximate maximum inner product search (MIPS) using a kd-tree over low-dimensional random projections.

See Sun et al., "SRS" (VLDB 2014). An extra coordinate maps all vectors onto a sphere, where maximizing the inner
product is equivalent to minimizing the distance. Gaussian projections are 2-stable: a squared distance projected to
m dimensions is the true squared distance times a chi-square variable with m degrees of freedom. The search scores
candidates within an expanding projected radius, and stops once any vector closer than the current k-th best would
have been found with the configured confidence.

Each task indexes one corpus shard and searches it for one block of queries. The corpus is hash-partitioned by id, so
duplicate vectors do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pipewell.operators.aggregates import summarize
from pipewell.session import get_shuffle_partitions

_LEAF_SIZE = 128
_RADIUS_GROWTH = 1.6
# Added to squared distances, so that rounding errors cannot exclude a vector tied with the k-th best.
_ROUNDING_TOLERANCE = 1e-5
_IS_VALID_VECTOR = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0) AND vec_id IS NOT NULL"


@dataclass(frozen=True)
class ProjectedSearchConfig:
    """Parameters for the random projection search.

    ``confidence`` is the minimum probability of finding a true neighbour. ``shard_rows`` and ``block_queries`` bound
    the memory used per task.
    """

    projections: int = 16
    confidence: float = 0.97
    shard_rows: int = 16_384
    block_queries: int = 4_096
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    config: ProjectedSearchConfig = ProjectedSearchConfig(),
) -> DataFrame:
    """Return the top ``k`` neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact inner product).

    Both inputs require ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller id.
    Rows are ignored if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the vector that sorts
    first. The result is empty if either input is empty.
    """
    corpus, queries = (_get_valid_vectors(df) for df in (corpus, queries))
    num_shards = max(1, math.ceil(corpus.count() / config.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / config.block_queries))

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        partition_expr = f"pmod(hash(vec_id), {num_partitions})"
        replica_expr = f"explode(sequence(0, {num_replicas - 1}))"
        return df.selectExpr(
            "*",
            "size(vector) AS dimensions",
            f"{partition_expr} AS {partition_col}",
            f"{replica_expr} AS {replica_col}",
        )

    corpus_tiles = assign_tiles(
        corpus, "shard", num_shards, "block", num_blocks
    ).selectExpr("*", "false AS is_query")
    tiles = corpus_tiles.unionByName(
        assign_tiles(queries, "block", num_blocks, "shard", num_shards).selectExpr(
            "*", "true AS is_query"
        )
    )
    # An explicit partition count stops Spark from coalescing tiles, which are small but expensive to process.
    candidates = (
        tiles.repartition(get_shuffle_partitions(corpus.sparkSession), "shard", "block")
        .groupBy("shard", "block", "dimensions")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, config),
            "query_id long, vec_id long, score double",
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).where(_IS_VALID_VECTOR)
    return summarize(valid_vectors, ["vec_id"], "min(vector) AS vector")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the highest-variance dimension and stores a bounding box per leaf."""

    def __init__(self, points: np.ndarray):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= _LEAF_SIZE:
                leaves.append(rows)
            else:
                values, middle = points[rows], len(rows) // 2
                stack += np.split(
                    rows[
                        np.argpartition(values[:, values.var(axis=0).argmax()], middle)
                    ],
                    [middle],
                )
        self.rows = np.array(
            [np.pad(rows, (0, _LEAF_SIZE - len(rows)), "edge") for rows in leaves]
        )
        self.points = points[self.rows]
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)
        is_padding = (
            np.arange(_LEAF_SIZE) >= np.array([len(rows) for rows in leaves])[:, None]
        )
        self.norms = np.where(
            is_padding, np.float32(np.inf), (self.points**2).sum(axis=2)
        )


class Frontier:
    """An incremental radius search around a point that scans a leaf only once the radius reaches its bounding box."""

    def __init__(self, tree: KdTree, point: np.ndarray):
        self._tree, self._point = tree, point
        lower_bounds = ((np.clip(point, tree.low, tree.high) - point) ** 2).sum(axis=1)
        self._leaves = np.argsort(lower_bounds)
        self._bounds = lower_bounds[self._leaves]
        self._opened = 0
        self._reached = -np.inf
        self._distances = np.empty(tree.rows.shape, np.float32)
        self._open(1)

    def first_radius(self, num_points: int) -> float:
        """Return a squared radius covering ``num_points`` points of the nearest leaf, or all if it has fewer."""
        distances = np.sort(self._distances[0])
        return max(
            float(distances[np.isfinite(distances)][:num_points][-1]),
            _ROUNDING_TOLERANCE,
        )

    def advance(self, radius: float) -> np.ndarray:
        """Return the row indices within the given squared radius, excluding those returned by earlier calls."""
        self._open(
            int(
                np.searchsorted(
                    self._bounds, radius + _ROUNDING_TOLERANCE, side="right"
                )
            )
        )
        distances = self._distances[: self._opened].ravel()
        new_indices = np.flatnonzero(
            (distances > self._reached) & (distances <= radius)
        )
        self._reached = radius
        return self._tree.rows[
            self._leaves[new_indices // _LEAF_SIZE], new_indices % _LEAF_SIZE
        ]

    def _open(self, num_leaves: int) -> None:
        if num_leaves > self._opened:
            leaves = self._leaves[self._opened : num_leaves]
            point = self._point
            dot_products = self._tree.points[leaves] @ point
            self._distances[self._opened : num_leaves] = (
                self._tree.norms[leaves] - 2 * dot_products + point @ point
            )
            self._opened = num_leaves


def _search_tile(tile: pa.Table, k: int, config: ProjectedSearchConfig) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = (
        tile["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    results = [(ids[:0], ids[:0], np.empty(0))]
    if is_query.any() and not is_query.all():
        shard = _Shard(ids[~is_query], vectors[~is_query], config)
        results += [
            shard.best(query_id, query, k)
            for query_id, query in zip(ids[is_query], vectors[is_query])
        ]
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class _Shard:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: ProjectedSearchConfig
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._projection = np.random.default_rng(config.seed).standard_normal(
            (unit_vectors.shape[1], config.projections)
        )
        self._tree = KdTree((unit_vectors @ self._projection).astype(np.float32))
        self._quantile = chi_square_quantile(config.confidence, config.projections)

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        norm = math.hypot(*query)
        frontier = Frontier(
            self._tree, (query / norm @ self._projection[:-1]).astype(np.float32)
        )
        radius = frontier.first_radius(k + 1)
        num_unvisited = len(self._ids)
        ids, scores = self._ids[:0], np.empty(0)
        while num_unvisited:
            rows = frontier.advance(radius)
            num_unvisited -= len(rows)
            rows = rows[self._ids[rows] != query_id]
            # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
            scores = np.append(
                scores, np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            )
            ids = np.append(ids, self._ids[rows])
            stop_radius = math.inf
            if len(ids) >= k:
                top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                top_indices = top_indices[
                    np.lexsort((ids[top_indices], -scores[top_indices]))[:k]
                ]
                ids = ids[top_indices]
                scores = scores[top_indices]
                stop_radius = self._quantile * (
                    2 - 2 * scores[-1] / norm / self._scale + _ROUNDING_TOLERANCE
                )
            if radius >= stop_radius:
                break
            radius = min(radius * _RADIUS_GROWTH, stop_radius)
        return np.full(len(ids), query_id), ids, scores
