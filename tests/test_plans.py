"""Tests for the physical plan properties required to run at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from pipewell.plans import strict
from pipewell.queries import failures, inputs, links, quality, risk


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(inputs.clean_segments(spark, sample_dir), "simple")
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Final", post_shuffle) and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    assert "remarks" not in get_query_plan(failures.failure_trend(spark, sample_dir))
    assert re.findall(
        "ReadSchema: (.*)", get_query_plan(quality.duplicate_keys(spark, sample_dir))
    ) == [
        "struct<pipeline_licence_segment_id:string>",
        "struct<licence_number:string>",
    ]


def test_filtering_on_validation_result_does_not_reevaluate_rules(spark, sample_dir):
    raw_df = inputs.raw_wells(spark, sample_dir)
    rlike_counts = [
        get_query_plan(transform(raw_df, strict.WELLS)).count("RLIKE")
        for transform in (strict.assess, strict.valid_rows)
    ]
    assert rlike_counts[0] == rlike_counts[1]


def test_row_validation_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    generated_code = get_query_plan(
        strict.assess(inputs.raw_segments(spark, sample_dir), strict.SEGMENTS),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize(
    "query", [inputs.exposure, links.exposure_since_permit, links.nearest_segments]
)
def test_distance_joins_use_equi_joins_without_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        get_query_plan(query(spark, sample_dir)),
    )


def test_survival_curves_do_not_shuffle_pairs_vectors_or_licences(spark, sample_dir):
    plan = get_query_plan(risk.time_to_nearby_failure(spark, sample_dir))
    shuffled_columns = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )
    assert {"lat", "near_lat", "material"} <= shuffled_columns
    assert not shuffled_columns & {"detected", "_x", "_near_x", "licence", "segment_id"}
