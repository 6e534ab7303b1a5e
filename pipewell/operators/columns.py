"""Select, rename, clean and cast columns. Unlike Spark's own methods, these reject unknown column names."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pipewell.errors import SchemaError
from pipewell.functions.dates import parse_iso
from pipewell.functions.numbers import coerce_numeric, to_exact_number
from pipewell.functions.sql import literal, quoted
from pipewell.functions.text import null_unless_matches, replace_empty


def require_columns(
    available: Sequence[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing."""
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the needed columns: {', '.join(missing)}"
        )


def require_distinct(names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if there are duplicate column names."""
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"Column names collide: {', '.join(map(repr, duplicates))}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names and replace each space with '_'. Dots and brackets are preserved."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    require_distinct(names)
    return df if names == df.columns else df.toDF(*names)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Dots in names are treated literally."""
    require_columns(df.columns, columns)
    return df.selectExpr(*map(quoted, columns))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df.columns, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    require_distinct(names)
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(df.columns, columns)
    return df.drop(*columns)


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a column of nulls."""
    require_distinct([*df.columns, name])
    return df.selectExpr("*", f"CAST(NULL AS {data_type}) AS {quoted(name)}")


def map_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[str], str]
) -> DataFrame:
    """Apply a transformation from ``pipewell.functions`` to each given column, replacing its values."""
    require_columns(df.columns, columns)
    return df.withColumns({name: expr(transform(quoted(name))) for name in columns})


def update_where(df: DataFrame, column: str, value: str, condition: str) -> DataFrame:
    """Set a column to an expression where the condition is true. Rows where it is false or null are unchanged."""
    return map_columns(
        df, [column], lambda col: f"CASE WHEN {condition} THEN {value} ELSE {col} END"
    )


def fill_blank(df: DataFrame, columns: Sequence[str], value: str = "0") -> DataFrame:
    """Replace empty strings with ``value``. Nulls and whitespace-only strings are unchanged."""
    return map_columns(df, columns, lambda col: replace_empty(col, value))


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return map_columns(df, columns, lambda col: replace_empty(col, None))


def invalid_to_null(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Set values that do not fully match the pattern to null. Values are not trimmed first."""
    return map_columns(df, columns, lambda col: null_unless_matches(col, pattern))


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    on_error: Literal["raise", "null"] = "raise",
) -> DataFrame:
    """Cast string columns to decimals, integers, doubles or dates (from ISO format).

    Depending on ``on_error``, malformed or overflowing values either become null or fail the first
    action that evaluates the column.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    require_columns(df.columns, types)

    def build_cast_expr(name: str, data_type: str) -> str:
        col = quoted(name)
        parse = {"date": parse_iso, "double": coerce_numeric}.get(data_type)
        parsed = parse(col) if parse else to_exact_number(col, data_type)
        if on_error == "null":
            return parsed
        message = f"concat({literal(f'{name} cannot become {data_type}: ')}, {col})"
        return f"coalesce({parsed}, CASE WHEN {col} IS NOT NULL THEN raise_error({message}) END)"

    return df.withColumns(
        {
            name: expr(build_cast_expr(name, data_type))
            for name, data_type in types.items()
        }
    )
