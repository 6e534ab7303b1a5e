"""Tests for CSV ingestion and the guarantees of stored tables and scratch storage."""

import gzip
import random
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from pipewell.errors import SchemaError
from pipewell.sources import batch_table
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.csv_dataset import read_csv
from pipewell.sources.csv_records import read_records
from pipewell.sources.filesystem import OwnFolder
from pipewell.sources.keyed_table import KeyedTable
from pipewell.sources.scratch import new_scratch_folder, scratch_scope, stage
from pipewell.sources.tables import CsvExport, StoredTable, open_table, read_table
from tests.rows import csv_record, create_df, collect_sorted, write_csv


@pytest.mark.parametrize(
    ("multiline", "line_end"),
    [(False, "\n"), (False, "\r\n"), (True, "\n"), (True, "\r\n")],
)
def test_preserves_record_order_across_file_splits(
    spark, tmp_path, configure, multiline, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    rng = random.Random(2)
    tokens = ["a", ",", '"', "é", " "] + (["\n", "\r\n"] if multiline else [])
    expected = []
    for file_name in ("a 1+%41.csv", "b.csv"):
        records = [
            csv_record([n, "".join(rng.choices(tokens, k=2000 if n == 30 else n % 9))])
            for n in range(150)
        ]
        records.insert(70, "")
        write_csv(tmp_path / file_name, ["n", "text"], records, line_end)
        expected += [
            (file_name, record_seq, text)
            for record_seq, text in enumerate(["n,text", *records], start=1)
        ]
    result_df = read_records(spark, str(tmp_path), multiline)
    assert collect_sorted(result_df, "file_name", "record_seq", "csv_text") == expected


def test_all_short_values_round_trip_through_csv(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a ,"\\#\n\r', repeat=length)
    ]
    write_csv(
        tmp_path / "a.csv",
        ["first", "last"],
        [csv_record([value, value]) for value in values],
    )
    actual = collect_sorted(
        read_csv(spark, str(tmp_path), multiline=True).rows(),
        "record_seq",
        "first",
        "last",
    )
    assert actual == [
        (record_seq, value or None, value or None)
        for record_seq, value in enumerate(values, start=2)
    ]


def test_reads_files_with_bom_or_gzip_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿Id,Name\n1,x".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b' ID ,name\n2,"NA"\n3\n4,y,extra\n')
    )
    dataset = read_csv(spark, str(tmp_path))
    assert collect_sorted(dataset.rows(), "id", "name") == [
        ("1", "x"),
        ("2", None),
        ("3", None),
    ]
    assert collect_sorted(dataset.long_records(), "csv_text") == ["4,y,extra"]


def test_distinguishes_same_file_name_in_different_subdirectories(spark, tmp_path):
    for month in ("january", "february"):
        write_csv(tmp_path / month / "export.csv", ["id"], [month])
    actual = collect_sorted(read_csv(spark, str(tmp_path)).rows(), "file_name", "id")
    assert actual == [
        ("february/export.csv", "february"),
        ("january/export.csv", "january"),
    ]


def test_part_files_are_read_in_numeric_order_and_records_can_span_parts(
    spark, tmp_path
):
    parts_dir = tmp_path / "file_name=a.csv"
    parts_dir.mkdir()
    (parts_dir / "part-9").write_text('id,text\n1,"up\n')
    (parts_dir / "part-10").write_text('down"\n2,x\n')
    actual = collect_sorted(
        read_csv(spark, str(tmp_path), multiline=True).rows(), "file_name", "id", "text"
    )
    assert actual == [("a.csv", "1", "up\ndown"), ("a.csv", "2", "x")]


@pytest.mark.parametrize("split_bytes", ["900", "1m"])
def test_inch_marks_in_unquoted_fields_are_parsed_as_literals(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    remarks = {40: '5" casing', 500: 'up\n"5"" down', 930: '7" liner', 990: 'a 4"'}
    records = [
        csv_record([n, remarks[n]]) if n == 500 else f"{n},{remarks.get(n, 'ok')}"
        for n in range(1000)
    ]
    write_csv(tmp_path / "a.csv", ["id", "remarks"], records)
    result_df = read_csv(spark, str(tmp_path), multiline=True).rows()
    assert collect_sorted(result_df, "record_seq", "remarks") == [
        (n + 2, remarks.get(n, "ok")) for n in range(1000)
    ]


def test_unclosed_quote_raises_error(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["id", "text"], ['1,"never closed', "2,b"])
    with pytest.raises(SparkRuntimeException, match="never closed in a.csv"):
        read_csv(spark, str(tmp_path), multiline=True)


def test_colliding_or_mismatched_headers_raise_schema_error(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["Well Name", "well_name"], [])
    with pytest.raises(SchemaError, match="collide: 'well_name'"):
        read_csv(spark, str(tmp_path))
    write_csv(tmp_path / "b.csv", ["id"], [])
    with pytest.raises(SchemaError, match="a.csv and b.csv differ"):
        read_csv(spark, str(tmp_path))


def test_csv_export_round_trips_exactly(spark, tmp_path):
    texts = [
        None,
        " ",
        " padded ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#x",
        "é𝒜",
    ]
    rows = [
        (text, 1e-7 * 10.0**n / 3, date(1 + 700 * n, 1, 1), text)
        for n, text in enumerate(texts)
    ] + [(None,) * 4]
    df = create_df(spark, "first string, number double, day date, last string", rows)
    assert collect_sorted(
        CsvExport(spark, str(tmp_path)).replace(df), *df.columns
    ) == collect_sorted(df, *df.columns)


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted(read_table(spark, str(tmp_path)), "id") == [0, 1]

    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted(read_table(spark, str(tmp_path)), "id") == [10, 11]
    assert collect_sorted(spark.read.parquet(table.superseded()[-1]), "id") == [0, 1]


def test_spark_csv_reader_sees_only_latest_export_even_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    export = CsvExport(spark, f"{tmp_path}/export")
    export.replace(spark.range(5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnFolder, "move_to", Mock(side_effect=InterruptedError))
        export.replace(spark.range(3))
    assert not (tmp_path / "export").exists() and collect_sorted(
        export.read(), "id"
    ) == [0, 1, 2]
    for _ in range(2):
        export.replace(spark.range(2))
        csv_df = spark.read.csv(
            f"{tmp_path}/export", header=True, recursiveFileLookup=True
        )
        assert collect_sorted(csv_df, "id") == ["0", "1"]


def test_supports_catalog_table_as_write_target(spark):
    table = open_table(spark, "table:published")
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS twice"))
    table.append(spark.range(1))
    for df in (spark.table("published"), spark.read.parquet(table.path)):
        assert collect_sorted(df, "twice") == [0, 0, 2, 4]
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(FileExistsError):
        open_table(spark, "table:managed").replace(spark.range(2))


def test_append_resolves_columns_by_position_and_is_idempotent_per_label(
    spark, tmp_path
):
    BatchTable(spark, str(tmp_path)).replace(spark.range(0))
    for label in ("monday", "monday", "tuesday"):
        BatchTable(spark, str(tmp_path)).append(
            spark.range(1).toDF("other_name"), label
        )
    table = BatchTable(spark, str(tmp_path))
    assert collect_sorted(table.read(), "id") == [0, 0]
    assert table.labels() == ["monday", "tuesday"]
    with pytest.raises(SchemaError):
        table.append(spark.range(1).selectExpr("'text'"))
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_compaction_preserves_keyed_table_contents(spark, tmp_path):
    batches = [
        [("a", 5), (None, 6), ("b", 7)],
        [("a", 9), (None, 2)],
        [("b", 1), ("c", 8), ("b", 3)],
        [("a", 4)],
    ]
    expected = {}
    for batch in batches:
        table = KeyedTable(spark, str(tmp_path), ["key"], ["position"], merge_after=2)
        table.merge(create_df(spark, "key string, position int", batch))
        for key, position in batch:
            expected[key] = min(position, expected.get(key, position))
        assert collect_sorted(table.read(), "position", "key") == sorted(
            (p, key) for key, p in expected.items()
        )
        assert len(table.folders()) <= 2


def test_small_batches_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["batch"], highest=True)
    table.merge(spark.range(100_000).selectExpr("id", "0 AS batch"))
    (base_dir,) = table.folders()
    for batch_id in range(1, 41):
        table.merge(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            f"batch-{batch_id}",
        )
        assert (
            table.folders()[0] == base_dir
            and len(list(Path(table.path).iterdir())) <= 16
        )
    assert table.labels() == [f"batch-{batch_id}" for batch_id in range(1, 41)]
    assert table.read().selectExpr("count(*)", "sum(batch)").first() == (
        100_000,
        sum(range(41)) + 40,
    )


def test_directories_from_previous_run_are_archived_not_deleted(
    spark, tmp_path, monkeypatch
):
    BatchTable(spark, str(tmp_path)).append(spark.range(2))
    monkeypatch.setattr(batch_table, "_made_here", {})
    for _ in range(3):
        BatchTable(spark, str(tmp_path)).replace(spark.range(1))
    (archived_dir,) = (tmp_path / "_superseded").iterdir()
    assert collect_sorted(spark.read.parquet(str(archived_dir)), "id") == [0, 1]


def test_scratch_scope_deletes_only_data_staged_within_it(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope():
        scoped_file = stage(spark.range(3)).inputFiles()[0]
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_scratch_directory_is_under_checkpoint_directory(spark):
    path = new_scratch_folder(spark, "test").path
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_checkpoint_directory_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
