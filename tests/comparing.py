"""Compare a query's result with a SQL statement's."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pipewell.queries.statements import load_statement

TABLES = (
    "segments_raw",
    "well_failures_raw",
    "segment_csv",
    "well_csv",
    "segment_amendments",
    "depth_corrections",
)


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """The result of a named statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_statement(name)))


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Equal as multisets, with doubles equal to nine digits."""

    def order(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [value for value in row if isinstance(value, float)]

    def same(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    found = sorted(map(tuple, found), key=order)
    expected = sorted(map(tuple, expected), key=order)
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(same, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(expected)


def assert_matches_statement(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    """The same columns, types and rows as the named statement gives."""
    found = result.toArrow()
    expected = run_statement(name, data_dir)
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (found, expected)
        )
    )
