"""Tests for streaming jobs with late-arriving rows, redeliveries, restarts and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pipewell import schemas
from pipewell.jobs.table_updates import IncrementalCleanTable
from pipewell.plans import lenient, strict
from pipewell.plans.facts import segment_facts
from pipewell.sources.tables import read_table
from pipewell.streaming import clean_tables, monitors
from pipewell.streaming.correction_match import match_corrections
from pipewell.streaming.feeds import read_parquet_stream
from tests import rows
from tests.rows import (
    LOADED_AT,
    make_amendment,
    make_correction,
    create_raw_segments_df,
    make_segment,
    collect_sorted,
    make_well,
)


class StreamSourceDirectory:
    """A streaming source directory that tests write input files to."""

    def __init__(self, spark, directory: Path, schema: str):
        directory.mkdir()
        self.folder, self.schema = directory, schema
        self.stream = read_parquet_stream(spark, str(directory), schema)

    def deliver(self, *records: dict) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        rows.write_parquet(self.folder / f".{file_name}", self.schema, records)
        (self.folder / f".{file_name}").rename(self.folder / file_name)


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch wrote its tables but before it committed to the checkpoint."""
    last_commit = max(
        Path(output_dir, "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def reports(spark, tmp_path) -> StreamSourceDirectory:
    return StreamSourceDirectory(spark, tmp_path / "reports", schemas.WELLS_RAW_SCHEMA)


def test_late_file_that_sorts_earlier_replaces_existing_rows(spark, tmp_path, output):
    def ingest_csv(file_name: str, header, *records: str):
        rows.write_csv(tmp_path / "in" / file_name, header, records)
        return clean_tables.clean_arriving_files(
            spark, f"{tmp_path}/in", lenient.SEGMENTS, output
        ).read()

    extra_field_record = rows.segment_record("3") + ",x"
    ingest_csv(
        "b.csv",
        schemas.SEGMENT_COLUMNS,
        *map(rows.segment_record, ["1", "2", "NA"]),
        extra_field_record,
    )
    remove_last_checkpoint_commit(output)
    clean_df = ingest_csv(
        "a.csv", schemas.SEGMENT_COLUMNS, *map(rows.segment_record, ["1", ""])
    )
    assert collect_sorted(clean_df, "pipeline_id", "file_name") == [
        ("1", "a.csv"),
        ("2", "b.csv"),
        (None, "a.csv"),
    ]
    assert read_table(spark, f"{output}/clean_quarantine").count() == 1
    with pytest.raises(
        StreamingQueryException, match="lacks the needed columns: approx_lon"
    ):
        ingest_csv("c.csv", schemas.SEGMENT_COLUMNS[:-1])


def test_invalid_first_report_excludes_well_across_restarts(reports, output):
    reports.deliver(
        make_well(5, "stays out", report_date=""),
        make_well(6, "removed"),
        make_well(7, "replaced"),
    )
    clean_tables.clean_arriving_rows(reports.stream, strict.WELLS, output)
    remove_last_checkpoint_commit(output)
    reports.deliver(
        make_well(8, "stays out"),
        make_well(1, "removed", approx_lat="x"),
        make_well(2, "replaced"),
    )
    clean_df = clean_tables.clean_arriving_rows(reports.stream, strict.WELLS, output)
    assert collect_sorted(clean_df, "licence_number", "load_seq") == [("replaced", 2)]


def test_job_with_trigger_interval_runs_until_stopped(spark, reports, output):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            clean_tables.clean_arriving_rows,
            reports.stream,
            strict.WELLS,
            output,
            "100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for report in (
                make_well(1, "a"),
                make_well(2, "b", approx_lat="north"),
                make_well(3, "c"),
            ):
                reports.deliver(report)
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(future.result(), "licence_number") == ["a", "c"]
    quarantine_df = IncrementalCleanTable(
        spark, f"{output}/clean", strict.WELLS
    ).quarantined()
    assert collect_sorted(quarantine_df, "licence_number", "approx_lat") == [
        ("b", "north")
    ]


def test_only_newer_upsert_restores_withdrawn_segment(spark, tmp_path, output):
    source = StreamSourceDirectory(spark, tmp_path / "feed", schemas.AMENDMENTS_SCHEMA)
    clean_df = strict.clean(
        create_raw_segments_df(spark, make_segment(1, "a"), make_segment(2, "b")),
        strict.SEGMENTS,
    )
    source.deliver(
        *(
            make_amendment(n, key, datetime(2026, 3, 2), "withdraw")
            for n, key in enumerate("ab")
        )
    )
    assert (
        clean_tables.apply_arriving_amendments(clean_df, source.stream, output).count()
        == 0
    )
    source.deliver(
        make_amendment(8, "a", datetime(2026, 3, 1)),
        make_amendment(9, "b", datetime(2026, 3, 3)),
    )
    assert collect_sorted(
        clean_tables.apply_arriving_amendments(clean_df, source.stream, output),
        "amendment_id",
    ) == [9]


def test_late_report_reassigns_well_to_another_company(reports, output):
    depth_outlier = make_well(
        5, "w", licensee_name="Old", failure_top_depth_mkb="1e300"
    )
    reports.deliver(depth_outlier, make_well(6, "N/A", licensee_name="New"))
    monitors.summarize_companies(reports.stream, output)
    remove_last_checkpoint_commit(output)
    reports.deliver(
        make_well(1, "w", licensee_name="New", failure_top_depth_mkb="300"),
        make_well(7, None, licensee_name="Old"),
    )
    assert list(
        map(tuple, monitors.summarize_companies(reports.stream, output).collect())
    ) == [("New", 2, 200.0)]


def test_batch_writes_only_affected_companies(spark, reports, output):
    reports.deliver(
        make_well(1, "a", licensee_name="Idle"),
        make_well(2, "b"),
        make_well(3, "c", licensee_name="Repeats"),
    )
    monitors.summarize_companies(reports.stream, output)
    reports.deliver(
        make_well(4, "d", failure_top_depth_mkb="200"),
        make_well(5, "c", licensee_name="Repeats"),
    )
    summary_df = monitors.summarize_companies(reports.stream, output)
    assert collect_sorted(summary_df, *summary_df.columns) == [
        ("Acme", 2, 150.0),
        ("Idle", 1, 100.0),
        ("Repeats", 1, 100.0),
    ]
    last_batch_dir = max(Path(output, "summary/merged_batches").iterdir())
    assert collect_sorted(spark.read.parquet(str(last_batch_dir)), "company_name") == [
        "Acme"
    ]


def test_alerts_are_written_exactly_once(spark, reports, output):
    raw_segments_df = create_raw_segments_df(
        spark,
        make_segment(1, "a"),
        make_segment(2, "b"),
        make_segment(3, "c", company_name=None),
    )
    segments_df = segment_facts(strict.clean(raw_segments_df, strict.SEGMENTS))
    reports.deliver(make_well(1, "w"), make_well(2, "far", approx_lat="10"))
    monitors.alert_nearby_companies(segments_df, reports.stream, output)
    remove_last_checkpoint_commit(output)
    reports.deliver(make_well(3, "w"))
    alerts_df = monitors.alert_nearby_companies(segments_df, reports.stream, output)
    actual = collect_sorted(alerts_df, "load_seq", "company_name", "segments")
    assert actual == [(1, "Acme", 2), (1, None, 1), (3, "Acme", 2), (3, None, 1)]


def test_daily_counts_recover_from_crash_and_include_very_late_rows(
    spark, tmp_path, output
):
    source = StreamSourceDirectory(
        spark, tmp_path / "feed", schemas.SEGMENTS_RAW_SCHEMA
    )
    source.deliver(
        make_segment(1, ""),
        make_segment(2, "a", loaded_at=LOADED_AT + timedelta(days=900)),
    )
    monitors.monitor_load_quality(source.stream, output)
    remove_last_checkpoint_commit(output)
    source.deliver(make_segment(3, " "))
    assert collect_sorted(
        monitors.monitor_load_quality(source.stream, output), "rows_loaded", "no_id"
    ) == [(1, 0), (2, 1)]


def test_corrections_match_reports_regardless_of_arrival_order(
    spark, tmp_path, reports, output
):
    corrections = StreamSourceDirectory(
        spark, tmp_path / "corrections", schemas.CORRECTIONS_SCHEMA
    )
    early_correction = make_correction(1, "b", LOADED_AT + timedelta(seconds=1.9))
    reports.deliver(make_well(1, "a"), make_well(2, "never"))
    corrections.deliver(early_correction)
    assert collect_sorted(
        match_corrections(reports.stream, corrections.stream, output), "correction_id"
    ) == [None, None]
    remove_last_checkpoint_commit(output)

    window_end = LOADED_AT + timedelta(days=30)
    reports.deliver(make_well(3, "b"))
    corrections.deliver(
        early_correction,
        make_correction(2, "a", window_end),
        make_correction(3, "a", window_end + timedelta(microseconds=1)),
    )
    matches_df = match_corrections(reports.stream, corrections.stream, output)
    actual = collect_sorted(matches_df, "load_seq", "correction_id", "wait_seconds")
    assert actual == [(1, 2, 30 * 86_400), (2, None, None), (3, 1, 1)]
    assert collect_sorted(
        read_table(spark, f"{output}/corrections"), "correction_id"
    ) == [1, 2, 3]
