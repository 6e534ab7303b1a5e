"""Single-pass approximate aggregates whose memory use is independent of table and group size.

Sketches are merged in two stages. Otherwise a single task would have to merge a sketch from every
other task, which adds up to hundreds of gigabytes for a very large table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from pipewell.functions.sql import explode_rows, literal, sql_literal_list, quoted
from pipewell.operators.aggregates import constant_rows, summarize

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_BITS = 14
# At this size a quantile's rank has a standard error of about 0.03 percentage points.
_KLL_K = 4_000
# With this many counters, the error in a frequent value's count is under 0.1% of the row count.
_MAX_ITEMS_TRACKED = 3_000
_MERGE_GROUPS = 1_024


def _build_partial_sketches(
    df: DataFrame, keys: Sequence[str], aggregate_rows: Iterable[dict[str, str]]
) -> DataFrame:
    """Evaluate the given rows of aggregate expressions for each key and each group of input partitions."""
    with_merge_group = df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_GROUPS} AS _merge_group"
    )
    return summarize(
        with_merge_group, [*keys, "_merge_group"], explode_rows(aggregate_rows)
    )


def distinct_sketch(value_expr: str) -> str:
    """Return an HLL aggregate of distinct non-null values. Values are hashed first because the sketch skips ''."""
    return f"hll_sketch_agg(CASE WHEN {value_expr} IS NOT NULL THEN xxhash64({value_expr}) END, {_HLL_BITS})"


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each string column."""
    column_aggregates = (
        {
            "column_name": literal(name),
            "n": f"count({quoted(name)})",
            "sketch": distinct_sketch(quoted(name)),
        }
        for name in columns
    )
    zero_counts = constant_rows(
        df.sparkSession, ({"column_name": name, "n": 0} for name in columns)
    )
    return summarize(
        _build_partial_sketches(df, [], column_aggregates).unionByName(
            zero_counts, allowMissingColumns=True
        ),
        ["column_name"],
        "sum(n) AS non_null_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of each measure per group with non-null values, cast to the measures' common type."""
    common_type = df.selectExpr(f"coalesce({', '.join(measures)})").dtypes[0][1]
    measure_aggregates = (
        {
            "measure_name": literal(name),
            "n": f"count({name})",
            "sketch": f"kll_sketch_agg_double(double({name}), {_KLL_K})",
        }
        for name in measures
    )
    merged = summarize(
        _build_partial_sketches(df, keys, measure_aggregates).where("n > 0"),
        [*keys, "measure_name"],
        "sum(n) AS value_count",
        f"kll_merge_agg_double(sketch, {_KLL_K}) AS sketch",
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, array({sql_literal_list(percentile / 100 for percentile in percentiles)}))"
    return merged.selectExpr(
        "*", f"posexplode({quantiles_expr}) AS (position, estimate)"
    ).selectExpr(
        *keys,
        "measure_name",
        f"array({sql_literal_list(percentiles)})[position] AS pct",
        "value_count",
        f"CAST(estimate AS {common_type}) AS quantile_estimate",
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Estimate counts for the values, including null, that make up at least ``min_share`` of a string column.

    There are no false negatives, and no value below half of ``min_share`` is returned.
    """
    if not 0.004 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.004 and 1")
    threshold = 0.75 * min_share
    column_aggregates = (
        {
            "column_name": literal(name),
            "n": "count(*)",
            "sketch": f"approx_top_k_accumulate({quoted(name)}, {_MAX_ITEMS_TRACKED})",
        }
        for name in columns
    )
    merged = summarize(
        _build_partial_sketches(df, [], column_aggregates),
        ["column_name"],
        "sum(n) AS row_count",
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {int(2 / threshold)}) AS top",
    )
    candidates = merged.selectExpr(
        "column_name", "inline(top) AS (frequent_value, count_estimate)", "row_count"
    )
    return candidates.where(f"count_estimate >= {literal(threshold)} * row_count")
