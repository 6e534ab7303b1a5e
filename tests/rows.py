"""Build raw rows for tests. All values, including the overrides in individual tests, are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pipewell import schemas

LOADED_AT = datetime(2025, 6, 1, 12)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_VALID_SEGMENT = dict.fromkeys(schemas.SEGMENT_COLUMNS, "") | {
    "licence_number": "L1",
    "company_name": "Acme",
    "segment_status": "Operating",
    "substance_1": "Sour Gas",
    "operating_environment": "Sour",
    "pipe_material": "Steel",
    "segment_length": "1.5",
    "h2s_content": "0.2",
    "pipe_outside_diameter": "114.3",
    "pipe_wall_thickness": "4.8",
    "pipe_max_operating_pressure": "4960",
    "pipe_stress_level": "20",
    "permit_approval_date": "3/7/2015",
    "last_occurrence_year": "2019",
    "shape_length": "1500.5",
    "approx_lat": "54.5",
    "approx_lon": "-115.5",
}
_VALID_WELL = dict.fromkeys(schemas.WELL_COLUMNS, "") | {
    "licensee_name": "Acme",
    "detection_date": "5-Jan-15",
    "report_date": "9-Jan-15",
    "final_drill_date": "1-Mar-85",
    "failure_type": "Leak",
    "failure_top_depth_mkb": "100",
    "failure_bottom_depth_mkb": "110",
    "approx_lat": "54.5",
    "approx_lon": "-115.5",
}


def make_segment(load_seq: int, key: str | None, **values) -> dict:
    """Build a raw segment registry row from valid defaults, overridden by `values`."""
    return (
        {"load_seq": load_seq, "loaded_at": LOADED_AT}
        | _VALID_SEGMENT
        | {schemas.SEGMENT_KEY: key}
        | values
    )


def make_well(load_seq: int, licence: str | None, **values) -> dict:
    """Build a raw well failure report from valid defaults, overridden by `values`."""
    return (
        {"load_seq": load_seq, "loaded_at": LOADED_AT}
        | _VALID_WELL
        | {schemas.WELL_KEY: licence}
        | values
    )


def make_amendment(
    amendment_id: int,
    key: str | None,
    issued_at: datetime,
    change_type: str | None = "upsert",
    **values
):
    """Build an amendment row from valid defaults, overridden by `values`."""
    metadata = {
        "amendment_id": amendment_id,
        "issued_at": issued_at,
        "received_at": issued_at,
    }
    return make_segment(0, key, **values) | metadata | {"change_type": change_type}


def make_correction(
    correction_id: int,
    licence: str | None,
    issued_at: datetime,
    top="200",
    bottom="210",
) -> dict:
    """Build a depth correction row."""
    metadata = {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "received_at": issued_at,
    }
    return metadata | dict(
        zip((schemas.WELL_KEY, *schemas.DEPTH_COLUMNS), (licence, top, bottom))
    )


def write_parquet(path: Path, schema: str, rows: Iterable[dict]) -> None:
    """Write the rows to a single Parquet file, keeping only the columns in the schema."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame with three partitions. Dict keys that are not in the schema are ignored."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = [
        [row[name] for name in column_names] if isinstance(row, dict) else row
        for row in rows
    ]
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).repartition(3)


def create_raw_segments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw segment registry rows."""
    return create_df(spark, schemas.SEGMENTS_RAW_SCHEMA, rows)


def create_raw_wells_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw well failure reports."""
    return create_df(spark, schemas.WELLS_RAW_SCHEMA, rows)


def csv_record(values: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format the values as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(
    path: Path,
    header: Sequence[str],
    records: Iterable[str],
    line_terminator: str = "\n",
) -> None:
    """Write a CSV file from a header and preformatted records."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            record + line_terminator for record in [csv_record(header), *records]
        ).encode()
    )


def segment_record(key: str, **values) -> str:
    """Build a segment registry row as a CSV record."""
    row = make_segment(0, key, **values)
    return csv_record(row[name] for name in schemas.SEGMENT_COLUMNS)


def make_well_csv_record(licence: str, **values) -> str:
    """Build a well failure report as a CSV record."""
    row = make_well(0, licence, **values)
    return csv_record(row[name] for name in schemas.WELL_COLUMNS)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
