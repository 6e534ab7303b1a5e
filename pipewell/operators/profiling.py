"""Read-only data profiling. Each profile takes a single pass, regardless of the number of columns."""

from pyspark.sql import DataFrame

from pipewell.functions.numbers import SIGNED
from pipewell.functions.sql import explode_rows, literal, quoted
from pipewell.functions.text import matches_fully
from pipewell.operators.aggregates import constant_rows, distinct_values


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def _get_schema_rows(df: DataFrame) -> list[dict]:
    return [
        {
            "column_name": field.name,
            "column_no": position,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for position, field in enumerate(df.schema, start=1)
    ]


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, data type and declared nullability."""
    return constant_rows(df.sparkSession, _get_schema_rows(df))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the ``describe_schema`` output with the total row count and each column's non-null count."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS present")
    return counts.selectExpr(
        explode_rows(
            {name: literal(value) for name, value in schema_row.items()}
            | {"row_count": "row_count", "non_null_count": f"present[{index}]"}
            for index, schema_row in enumerate(_get_schema_rows(df))
        )
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column. ``null_rank`` ranks columns by ascending null count, then by name."""
    return profile_columns(df).selectExpr(
        "column_name",
        "column_no",
        "row_count",
        "non_null_count",
        "row_count - non_null_count AS null_count",
        "row_number() OVER (ORDER BY non_null_count DESC, column_name) AS null_rank",
    )


def audit_non_numeric(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values that are not plain signed numbers after trimming. The output is untrimmed."""
    return distinct_values(
        df.where(f"NOT {matches_fully(f'trim({quoted(column)})', SIGNED)}"), [column]
    )


def audit_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows that ``drop_like`` would drop."""
    return df.where(f"{quoted(column)} LIKE {literal(pattern)}")


def audit_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the column values, including duplicates, of the rows that ``drop_not_matching`` would drop."""
    return df.where(f"NOT {matches_fully(quoted(column), pattern)}").selectExpr(
        quoted(column)
    )


def fingerprint(df: DataFrame, *columns: str) -> tuple[int, int]:
    """Return the row count and an order-independent checksum of the given columns, computed in one scan."""
    row_hash = f"CAST(xxhash64({', '.join(map(quoted, columns))}) AS decimal(38,0))"
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"coalesce(sum({row_hash}), 0)"
    ).first()
    return row_count, int(hash_sum) % 2**64
