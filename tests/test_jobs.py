"""Test batch job guarantees: validation, quarantine, atomic publishing and restartability."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from pipewell import cli, schemas
from pipewell.errors import SchemaError, UnconvertibleValueError
from pipewell.jobs import (
    csv_export,
    raw_tables,
    reporting_catalog,
    risk_report,
    strict_tables,
    table_updates,
)
from pipewell.plans import amendments, exposure, strict, trends
from pipewell.queries import cleaning, updates
from pipewell.schemas import SEGMENT_KEY
from pipewell.sources.tables import read_table
from tests import rows
from tests.rows import (
    make_amendment,
    create_df,
    create_raw_segments_df,
    create_raw_wells_df,
    make_segment,
    collect_sorted,
    make_well,
)

WELL_HEADER = list(schemas.WELL_CSV_HEADERS.values())


def day(day_of_month: int) -> datetime:
    return datetime(2026, 3, day_of_month)


def test_rebuild_quarantines_raw_values_and_preserves_extra_columns(spark, tmp_path):
    raw = create_raw_segments_df(
        spark,
        make_segment(5, "a"),
        make_segment(6, "a"),
        make_segment(7, "b", segment_length="12f"),
        make_segment(9, "c"),
    )
    raw = raw.selectExpr("*", "'kept' AS `Coating Ver. 2`").withColumnRenamed(
        "approx_lat", "Approx_Lat"
    )
    typed = strict_tables.rebuild_table(raw, strict.SEGMENTS, f"{tmp_path}/segments")
    assert collect_sorted(typed, "row_id", "`coating_ver._2`") == [
        (1, "kept"),
        (4, "kept"),
    ]
    quarantine = read_table(spark, f"{tmp_path}/segments_quarantine")
    assert collect_sorted(
        quarantine, "load_seq", "licence_number", "segment_length"
    ) == [(7, "L1", "12f")]


def test_nothing_is_published_if_either_input_is_invalid(spark, tmp_path):
    segments = create_raw_segments_df(spark, make_segment(1, "a"))
    wells = create_raw_wells_df(spark, make_well(4, "w", report_date="31-Feb-10"))
    output_paths = [f"{tmp_path}/{name}" for name in ("segments", "wells", "reports")]
    with pytest.raises(
        SchemaError, match="wells table lacks the needed columns: report_date"
    ):
        strict_tables.run_strict_rebuild(
            segments, wells.drop("report_date"), *output_paths
        )
    with pytest.raises(
        UnconvertibleValueError, match="report_date = '31-Feb-10' at load_seq 4"
    ):
        strict_tables.run_strict_rebuild(
            segments, wells, *output_paths, on_unconvertible="stop"
        )
    assert not list(tmp_path.iterdir())


def test_csv_export_validates_both_headers_before_writing(spark, tmp_path):
    rows.write_csv(
        tmp_path / "segments/a.csv", schemas.SEGMENT_COLUMNS, [rows.segment_record("1")]
    )
    rows.write_csv(tmp_path / "wells/a.csv", WELL_HEADER[:-1], [])
    with pytest.raises(SchemaError, match="approx_lon"):
        csv_export.run_csv_export(
            spark, f"{tmp_path}/segments", f"{tmp_path}/wells", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_csv_export_is_idempotent(spark, tmp_path):
    records = [rows.segment_record(key) + ",x" for key in ("1", "1", "NA")] + [
        rows.segment_record("2") + ",x,y"
    ]
    rows.write_csv(
        tmp_path / "segments/a.csv", [*schemas.SEGMENT_COLUMNS, "File Name"], records
    )
    reports = [
        rows.make_well_csv_record("007"),
        rows.make_well_csv_record("7", remarks="a\nb"),
    ]
    rows.write_csv(tmp_path / "wells/a.csv", WELL_HEADER, reports)
    for _ in range(2):
        summary = csv_export.run_csv_export(
            spark, f"{tmp_path}/segments", f"{tmp_path}/wells", f"{tmp_path}/out"
        )
        assert collect_sorted(summary, *summary.columns) == [
            ("failures_by_company", 2, 0, 1, 3, 0),
            ("segments_clean", 3, 1, 2, 10, 1),
            ("wells_clean", 2, 0, 2, 9, 0),
        ]
    assert (
        collect_sorted(
            read_table(spark, f"{tmp_path}/out/segments_clean_quarantine"), "csv_text"
        )
        == records[-1:]
    )


def test_file_ingestion_is_idempotent(spark, tmp_path):
    rows.write_csv(
        tmp_path / "in/a.csv",
        WELL_HEADER,
        [
            rows.make_well_csv_record("1"),
            "",
            "too,short",
            rows.make_well_csv_record("NA"),
        ],
    )
    raw_tables.load_well_files(spark, f"{tmp_path}/in", f"{tmp_path}/raw")
    rows.write_csv(tmp_path / "in/b.csv", WELL_HEADER, [rows.make_well_csv_record("1")])
    table = raw_tables.load_well_files(spark, f"{tmp_path}/in", f"{tmp_path}/raw")
    loaded = collect_sorted(table, "file_name", "record_no", "licence_number")
    assert loaded == [("a.csv", 1, "1"), ("a.csv", 3, "NA"), ("b.csv", 1, "1")]
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/raw_quarantine"), "record_no", "csv_text"
    ) == [(2, "too,short")]

    typed = strict_tables.rebuild_table(table, strict.WELLS, f"{tmp_path}/typed")
    assert collect_sorted(typed, "row_id", "licence_number") == [(1, "1"), (2, "NA")]


def test_replace_overwrites_cloned_table(spark, tmp_path):
    raw = create_raw_wells_df(spark, make_well(1, None), make_well(2, ""))
    raw_tables.clone_table(raw, str(tmp_path)).append(raw)
    assert collect_sorted(
        raw_tables.clone_table(raw, str(tmp_path)).replace(raw), "licence_number"
    ) == ["", None]


def test_incremental_batches_keep_lowest_load_seq_per_key(spark, tmp_path):
    batches = {
        "first": [
            make_segment(10, "replaced"),
            make_segment(11, "removed"),
            make_segment(12, "absent", licence_number=""),
            make_segment(13, None),
        ],
        "late": [
            make_segment(1, "replaced"),
            make_segment(2, "removed", segment_length="x"),
            make_segment(20, "absent"),
            make_segment(21, None),
        ],
    }
    for batch_id in ("first", "late", "late"):
        table = table_updates.IncrementalCleanTable(
            spark, str(tmp_path), strict.SEGMENTS
        )
        table.apply(create_raw_segments_df(spark, *batches[batch_id]), batch_id)
    assert collect_sorted(table.rows(), "load_seq", SEGMENT_KEY) == [
        (1, "replaced"),
        (13, None),
    ]
    assert collect_sorted(table.quarantined(), "load_seq", "segment_length") == [
        (2, "x")
    ]
    assert table.applied_batches() == ["first", "late"]
    assert collect_sorted(
        table_updates.read_segments(spark, str(tmp_path)), "load_seq"
    ) == [1, 13]
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path))


def test_incremental_load_rerun_ingests_late_arriving_rows(spark, tmp_path):
    initial_rows = [make_segment(n, str(n), loaded_at=day(n)) for n in (1, 5, 9)]
    for registry in (
        initial_rows,
        [*initial_rows, make_segment(20, "late", loaded_at=day(5))],
    ):
        rows.write_parquet(
            tmp_path / "segments_raw.parquet", schemas.SEGMENTS_RAW_SCHEMA, registry
        )
        loaded = updates.segments_incremental_load(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert collect_sorted(loaded, "load_seq") == [
            row["load_seq"] for row in registry
        ]


def test_corrections_persist_across_incremental_batches(spark, tmp_path):
    table = table_updates.IncrementalCleanTable(spark, str(tmp_path), strict.WELLS)
    table.apply(
        create_raw_wells_df(spark, make_well(1, "a"), make_well(2, "b")), "first"
    )
    feed = create_df(
        spark,
        schemas.CORRECTIONS_SCHEMA,
        [rows.make_correction(8, "a", day(1)), rows.make_correction(9, "c", day(1))],
    )
    assert collect_sorted(
        table_updates.backfill_depths(str(tmp_path), feed), "failure_top_depth_mkb"
    ) == [100, 200]
    table.apply(create_raw_wells_df(spark, make_well(3, "c")), "second")
    assert collect_sorted(
        table_updates.read_wells(spark, str(tmp_path)), "correction_id"
    ) == [8, 9, None]


def test_amendment_merge_is_idempotent_and_quarantines_invalid_rows(spark, tmp_path):
    raw = create_raw_segments_df(
        spark, make_segment(1, "kept"), make_segment(2, "gone")
    )
    clean = strict.clean(raw.selectExpr("*", "'x' AS extra"), strict.SEGMENTS)
    changes = [
        make_amendment(1, "gone", day(1), "withdraw"),
        make_amendment(2, "new", day(1)),
        make_amendment(3, "", day(1)),
    ]
    changes += [
        make_amendment(4, "kept", day(1), "delete"),
        make_amendment(5, "kept", day(1), approx_lat="north"),
    ]
    for _ in range(2):
        table = table_updates.AmendedSegments(spark, f"{tmp_path}/segments")
        table.start_from(clean)
        table.apply(create_df(spark, schemas.AMENDMENTS_SCHEMA, changes))
    assert collect_sorted(table.rows(), SEGMENT_KEY, "amendment_id", "extra") == [
        ("kept", None, "x"),
        ("new", 2, None),
    ]
    assert collect_sorted(table.quarantine.read(), "problem") == [
        "no_id",
        "unconvertible",
        "unknown_change_type",
    ]
    assert collect_sorted(
        table_updates.read_segments(spark, f"{tmp_path}/segments"), SEGMENT_KEY
    ) == ["kept", "new"]


def test_read_segments_accepts_catalog_table_name(spark):
    spark.range(2).createOrReplaceTempView("typed")
    assert collect_sorted(table_updates.read_segments(spark, "table:typed"), "id") == [
        0,
        1,
    ]


def test_history_supports_point_in_time_queries(spark, tmp_path):
    changes = [
        make_amendment(1, "s", day(1)),
        make_amendment(2, "s", day(2), company_name="Loser"),
        make_amendment(3, "s", day(2), company_name="B"),
        make_amendment(4, "s", day(4), "withdraw"),
        make_amendment(5, "s", day(5), "withdraw"),
        make_amendment(6, "s", day(6), company_name="B"),
    ]
    history = table_updates.store_segment_history(
        strict.clean(
            create_raw_segments_df(spark, make_segment(1, "s")), strict.SEGMENTS
        ),
        create_df(spark, schemas.AMENDMENTS_SCHEMA, changes),
        str(tmp_path),
    )
    assert collect_sorted(
        history, "version_no", "company_name", "valid_from", "valid_to"
    ) == [
        (1, "Acme", None, day(2)),
        (2, "B", day(2), day(4)),
        (3, "B", day(6), None),
    ]
    active_versions = [
        collect_sorted(amendments.history_as_of(history, str(day(n))), "version_no")
        for n in (1, 2, 4, 9)
    ]
    assert active_versions == [[1], [2], [], [3]]


def test_corrections_are_idempotent(spark, tmp_path):
    typed = strict_tables.rebuild_table(
        create_raw_wells_df(spark, make_well(1, "a"), make_well(2, "b")),
        strict.WELLS,
        f"{tmp_path}/wells",
    )
    corrections = [
        rows.make_correction(9, "a", day(1)),
        rows.make_correction(1, "a", day(2), "7.005", ""),
    ]
    feed = create_df(spark, schemas.CORRECTIONS_SCHEMA, corrections)
    for _ in range(2):
        updated = table_updates.backfill_depths(f"{tmp_path}/wells", feed)
        assert updated.columns == [*typed.columns, "correction_id"]
        depths = collect_sorted(updated, "correction_id", *schemas.DEPTH_COLUMNS)
        assert depths == [(1, Decimal("7.01"), None), (None, 100, 110)]


def test_risk_report_resumes_and_recomputes_on_config_change(
    spark, tmp_path, monkeypatch
):
    raw_dfs = create_raw_segments_df(
        spark, make_segment(1, "near"), make_segment(2, "far", approx_lat="54.6")
    ), create_raw_wells_df(spark, make_well(1, "w"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trends, "failure_trend", raise_interrupted)
        risk_report.run_risk_report(*raw_dfs, str(tmp_path), "june")
    completed_files = set(tmp_path.rglob("part-*"))
    resumed_report = risk_report.run_risk_report(*raw_dfs, str(tmp_path), "june")
    assert collect_sorted(
        resumed_report, "priority_rank", "segment_id", "nearby_failures"
    ) == [(1, "near", 1), (2, "far", 0)]
    assert completed_files and completed_files < set(tmp_path.rglob("part-*"))

    wide_radius_report = risk_report.run_risk_report(
        *raw_dfs, str(tmp_path), "june", radius_km=20
    )
    assert collect_sorted(wide_radius_report, "nearby_failures") == [1, 1]


def test_risk_report_fails_if_exposure_join_drops_a_segment(
    spark, tmp_path, monkeypatch
):
    original_with_exposure = exposure.with_exposure
    monkeypatch.setattr(
        exposure,
        "with_exposure",
        lambda *args: original_with_exposure(*args).where("segment_id <> 'b'"),
    )
    raw_dfs = create_raw_segments_df(
        spark, make_segment(1, "a"), make_segment(2, "b")
    ), create_raw_wells_df(spark, make_well(1, "w"))
    with pytest.raises(RuntimeError, match="not the 2 clean segments"):
        risk_report.run_risk_report(*raw_dfs, str(tmp_path), "june")
    assert (
        not (tmp_path / "linked_segments").exists()
        and not (tmp_path / "segment_exposure").exists()
    )


def test_report_query_rewrites_output_only_when_input_changes(spark, tmp_path):
    def run_report(latitude: str) -> tuple[list, set]:
        registry = [make_segment(1, "a", approx_lat=latitude)]
        rows.write_parquet(
            tmp_path / "segments_raw.parquet", schemas.SEGMENTS_RAW_SCHEMA, registry
        )
        report = cleaning.risk_report_run(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted(report, "nearby_failures"), set(
            (tmp_path / "out").rglob("*")
        )

    rows.write_parquet(
        tmp_path / "well_failures_raw.parquet",
        schemas.WELLS_RAW_SCHEMA,
        [make_well(1, "w")],
    )
    assert run_report("54.5") == run_report("54.5")
    assert run_report("10.5")[0] == [0]


def test_missing_analysis_column_fails_jobs_before_writing(spark, tmp_path):
    raw_dfs = create_raw_segments_df(spark, make_segment(1, "a")).drop(
        "pipe_material"
    ), create_raw_wells_df(spark, make_well(1, "w"))
    with pytest.raises(SchemaError, match="pipe_material"):
        risk_report.run_risk_report(*raw_dfs, str(tmp_path))
    with pytest.raises(SchemaError, match="pipe_material"):
        reporting_catalog.publish_catalog(*raw_dfs, "unmade", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_catalog_lookup_tables_are_readable_by_name_and_path(spark, tmp_path):
    permit = {"permit_approval_date": "1/7/2015"}
    registry = create_raw_segments_df(
        spark,
        make_segment(1, "a", company_name="ACME.", **permit),
        make_segment(2, "b", **permit),
    )
    for _ in range(2):
        reporting_catalog.publish_catalog(
            registry,
            create_raw_wells_df(spark, make_well(1, "w")),
            "dashboards",
            str(tmp_path),
        )
    assert spark.table("dashboards.companies").collect() == [("acme", "Acme")]
    assert spark.read.parquet(f"{tmp_path}/cells").collect() == [
        (109, -231, 54.75, -115.25)
    ]
    assert (
        collect_sorted(spark.table("dashboards.calendar"), "year", "month", "decade")
        == [(2015, 1, 2010)] * 3
    )


def test_cli_exit_codes_and_output(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    segments_path = tmp_path / "segments_raw.parquet"
    wells_path = tmp_path / "well_failures_raw.parquet"
    rows.write_parquet(
        segments_path,
        schemas.SEGMENTS_RAW_SCHEMA,
        [make_segment(1, "a", segment_length="long")],
    )
    rows.write_parquet(wells_path, schemas.WELLS_RAW_SCHEMA, [make_well(1, "w")])

    assert cli.main(["list"]) == 0
    assert "failure_trend" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "failure_trend", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/out/results/failure_trend"), "period_start"
    ) == [2010]
    assert (
        cli.main(
            [
                "rebuild",
                str(segments_path),
                str(wells_path),
                f"{tmp_path}/out",
                "--stop-at-bad-value",
            ]
        )
        == 1
    )
    assert "segment_length = 'long'" in capsys.readouterr().err
    assert (
        cli.main(["rebuild", f"{tmp_path}/nowhere", str(wells_path), f"{tmp_path}/out"])
        == 1
    )
    assert "nowhere" in capsys.readouterr().err


def test_cli_inspects_arbitrary_csv_file(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    records = [
        "1,5-Jan-85,",
        "2.5,2015-03-07,NA",
        "3,3/7/2015,",
        "x,12,",
        "x,,",
        "1,2,3,4",
    ]
    rows.write_csv(tmp_path / "any.csv", ["Size", "When", "Nothing"], records)
    assert cli.main(["inspect-files", f"{tmp_path}/any.csv", f"{tmp_path}/out"]) == 0
    assert "too many fields: 1" in capsys.readouterr().out
    types = collect_sorted(
        read_table(spark, f"{tmp_path}/out/column_types"),
        "column_name",
        "suggested_type",
    )
    assert types == [("nothing", "text"), ("size", "number"), ("when", "date")]
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/out/misfits"), "value", "records"
    ) == [("12", 1), ("x", 2)]
