"""Exact ranks and quantiles, computed from value counts instead of individual rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_spread
from pipewell.operators.ordering import with_preceding_aggregates
from pipewell.sources.scratch import stage


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's distinct non-null values with counts of equal (``copies``) and lower (``below``) rows."""
    value_counts = summarize(
        df.where(f"{value_column} IS NOT NULL"),
        [*keys, value_column],
        "count(*) AS copies",
    )
    return stage(
        with_preceding_aggregates(
            value_counts, keys, [value_column], below=("sum", "copies")
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **probabilities: Fraction
) -> DataFrame:
    """Return the value at 1-based rank ceil(p * n) for each group of n values and each named probability p."""
    positions = compute_value_positions(df, keys, value_column)
    with_group_size = join_spread(
        positions, summarize(positions, keys, "sum(copies) AS _size"), keys
    )
    quantile_exprs = (
        f"min({value_column}) FILTER (WHERE (below + copies) * {p.denominator} >= _size * {p.numerator}) AS {name}"
        for name, p in probabilities.items()
    )
    return summarize(with_group_size, keys, *quantile_exprs)
