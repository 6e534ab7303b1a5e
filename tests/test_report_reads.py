"""Tests that the risk report reuses its stored results and that its tables match the standalone queries."""

import pytest

from pipewell import schemas
from pipewell.jobs.risk_report import run_risk_report
from pipewell.operators.ordering import add_row_id
from pipewell.sources import scratch
from pipewell.sources.tables import ValidatedTable, StoredTable
from tests.rows import (
    create_raw_segments_df,
    create_raw_wells_df,
    make_segment,
    collect_sorted,
    make_well,
)
from tests.test_plans import get_query_plan


def test_report_stages_segments_only_for_ranking(spark, tmp_path):
    raw_segments_df = create_raw_segments_df(
        spark,
        make_segment(1, "a"),
        make_segment(2, "a"),
        make_segment(3, None),
        make_segment(4, "b", approx_lat=None),
    )
    with scratch.scratch_scope():
        dashboard_df = run_risk_report(
            raw_segments_df,
            create_raw_wells_df(spark, make_well(1, "w")),
            str(tmp_path),
        )
        staged_columns = [
            spark.read.parquet(directory.path).columns
            for directory in scratch._staged_in_scope.get()
        ]
    assert sum("segment_id" in columns for columns in staged_columns) == 1
    ranks = collect_sorted(dashboard_df, "priority_rank", "segment_id", "cell_failures")
    assert ranks == [(1, "a", 1), (2, None, 1), (3, "b", None)]


def test_report_is_empty_for_empty_inputs(spark, tmp_path):
    empty_dfs = (
        spark.createDataFrame([], schema)
        for schema in (schemas.SEGMENTS_RAW_SCHEMA, schemas.WELLS_RAW_SCHEMA)
    )
    assert not run_risk_report(*empty_dfs, str(tmp_path)).collect()
    assert not spark.read.parquet(f"{tmp_path}/inspection_priority").collect()


def test_add_row_id_scans_once_to_count_and_once_to_assign_ids(spark):
    positions_df = scratch.stage(
        spark.range(4).selectExpr("nullif(shiftleft(id, 41), 0) AS position")
    )
    numbered_df = add_row_id(positions_df, "position")
    assert sorted(numbered_df.collect()) == [
        (row_id << 41, row_id) for row_id in (1, 2, 3)
    ]
    assert (
        get_query_plan(numbered_df, "simple").split("Initial Plan")[0].count("FileScan")
        == 2
    )


def test_failed_validation_preserves_existing_rows_and_label(spark, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    StoredTable(spark, f"{tmp_path}/table").replace(spark.range(1), "old")
    table = ValidatedTable(spark, f"{tmp_path}/table", fail_validation)
    with pytest.raises(ValueError, match="3 rows"):
        table.replace(spark.range(3), "new")
    assert collect_sorted(table.read(), "id") == [0] and table.current_label() == "old"
