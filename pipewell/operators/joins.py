"""Null-safe equi-joins that use salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pipewell.functions.sql import quoted
from pipewell.operators.aggregates import summarize
from pipewell.session import get_shuffle_partitions, map_concurrently
from pipewell.sources.scratch import stage

ROWS_PER_TASK = 500_000
ROWS_PER_TILE_SIDE = 2_000

# Above this limit, skewed keys are staged in a table, which Spark broadcasts only if it is under the threshold.
_MAX_COLLECTED_KEYS = 1_000
# Approximate minimum size of a distinct row in Parquet. Tables too small to overload a task skip skew detection.
_BYTES_PER_ROW = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    may_broadcast: bool = True,
) -> DataFrame:
    """Apply ``join_null_safe`` to potentially skewed ``rows`` and a lookup table with few rows per key.

    Skewed keys are salted, and only their lookup rows are replicated. ``rows`` is read twice, first to
    count its keys, so it should be a stored or staged table. Its rows should be distinct because the
    salt is a hash of the row: a random salt could change when a task is retried.

    Disable ``may_broadcast`` if either side contains arrays. Spark estimates an array's size as one element,
    so it could mistake a large table for a small one.
    """
    parts = (
        None
        if may_broadcast and will_be_broadcast(lookup)
        else _parts_per_key(rows, keys, rows_per_task)
    )
    salt_cols = []
    if parts is not None:
        salt_cols = ["_salt"]
        rows, lookup = _salt(rows, lookup, keys, parts, *salt_cols)
    return join_null_safe(
        rows,
        lookup if may_broadcast else lookup.hint("merge"),
        [*keys, *salt_cols],
        how,
    ).drop(*salt_cols)


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, producing far more output rows than input rows.

    Such keys are salted on both sides, splitting their matches into evenly sized tiles. Both inputs
    are read twice, like ``rows`` in ``join_spread``.
    """
    parts = map_concurrently(
        left.sparkSession,
        lambda rows: _parts_per_key(rows, keys, rows_per_side),
        (left, right),
    )
    left_parts, right_parts = parts
    if left_parts is None and right_parts is None:
        return join_null_safe(left, right, keys)
    left, right = _salt(left, right, keys, left_parts, "_left_salt")
    right, left = _salt(right, left, keys, right_parts, "_right_salt")
    tile_hash = f"xxhash64({_key_hash(left, keys)}, _left_salt, _right_salt) AS _tile"
    salted_key = f"struct({', '.join(map(quoted, keys))}, _left_salt, _right_salt)"
    # A fixed partition count stops Spark from coalescing tiles, which have small inputs but large outputs.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def partition_by_tile(rows: DataFrame, name: str) -> DataFrame:
        with_tile = rows.selectExpr(
            "* EXCEPT (_left_salt, _right_salt)", tile_hash, f"{salted_key} AS {name}"
        )
        return with_tile.repartition(num_partitions, "_tile")

    # Filter out hash collisions. The check avoids '=', which would become a join key and add another shuffle.
    joined = (
        partition_by_tile(left, "_left")
        .hint("merge")
        .join(partition_by_tile(right, "_right").drop(*keys), "_tile")
    )
    return joined.where("_left <= _right AND _left >= _right").drop(
        "_tile", "_left", "_right"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold, so a join needs no shuffle."""
    return (
        _estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _parts_per_key(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame | None:
    """Return the ``_key_hash`` and salt bucket count (``_parts``) of each skewed key, or None if there is no skew."""
    if _estimate_size_bytes(rows) <= rows_per_part * _BYTES_PER_ROW:
        return None
    parts_expr = f"int(ceil(count(*) / {rows_per_part})) AS _parts"
    parts = summarize(
        rows, [f"{_key_hash(rows, keys)} AS _key_hash"], parts_expr
    ).where("_parts > 1")
    collected = parts.limit(_MAX_COLLECTED_KEYS + 1).toArrow()
    if not len(collected):
        return None
    if len(collected) <= _MAX_COLLECTED_KEYS:
        return broadcast(rows.sparkSession.createDataFrame(collected))
    return stage(parts)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash expression for the join keys, cast to their types in ``rows`` so both sides hash identically."""
    types = dict(rows.dtypes)
    return (
        "xxhash64("
        + ", ".join(f"try_cast({quoted(key)} AS {types[key]})" for key in keys)
        + ")"
    )


def _salt(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    parts: DataFrame | None,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``rows``, and replicate each row of ``other`` for every salt of its key."""
    if parts is None:
        return rows.selectExpr("*", f"0 AS {name}"), other.selectExpr(
            "*", f"0 AS {name}"
        )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_parts = df.join(
            parts, expr(f"{_key_hash(rows, keys)} = _key_hash"), "left"
        )
        return with_parts.selectExpr(
            "* EXCEPT (_key_hash, _parts)", f"{salt_expr} AS {name}"
        )

    count = "coalesce(_parts, 1)"
    return add_salt(rows, f"int(pmod(xxhash64(*), {count}))"), add_salt(
        other, f"explode(sequence(0, {count} - 1))"
    )
