"""Join-based SQL DELETE and UPDATE as DataFrame transforms. As in SQL, null join keys never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from pipewell.functions.sql import quoted
from pipewell.operators.aggregates import distinct_values
from pipewell.operators.columns import require_columns
from pipewell.operators.dedup import dedup_keep_first
from pipewell.operators.filters import drop_null
from pipewell.operators.joins import join_spread


def delete_matching(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete the rows whose join key occurs in ``other``."""
    return join_spread(df, distinct_values(drop_null(other, on), on), on, "left_anti")


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Overwrite ``columns`` with the values, including nulls, from the first source row per join key.

    Unmatched rows keep their values, and the row count never changes.
    """
    require_columns(df.columns, columns)
    deduplicated_source = dedup_keep_first(drop_null(source, on), on, order_by)
    updates = deduplicated_source.selectExpr(
        *map(quoted, on), f"struct({', '.join(map(quoted, columns))}) AS _new"
    )

    def build_update_expr(name: str) -> str:
        column = quoted(name)
        return (
            f"if(_new IS NULL, {column}, _new.{column}) AS {column}"
            if name in columns
            else column
        )

    return join_spread(df, updates, on, "left").selectExpr(
        *map(build_update_expr, df.columns)
    )
