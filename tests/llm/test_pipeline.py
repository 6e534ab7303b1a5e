"""Each pipeline stage removes exactly the test rows that target it. The insults are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pipewell.llm.token_files import read_tokens
from pipewell.sources.scratch import stage
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)

BENCHMARK_ITEM = make_random_text(50, 25)
ROWS = [
    (1, f"{make_random_text(1, 200)}. You stupid moron!"),
    (2, make_random_text(1, 200)),
    (3, replace_random_words(make_random_text(1, 200), 3, 2)),
    (4, f"{make_random_text(4, 100)} {BENCHMARK_ITEM}"),
    *make_edge_case_rows(),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_ITEM, None]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1, 4, 900, None], "toxic": [1, 0, None, 1]}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df, id_counts = make_documents_df(spark, ROWS), {}
    docs_df.write.parquet(f"{folder}/documents.parquet")
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == make_documents_df(spark, []).dtypes
        docs_df = stage(transform(spark, docs_df, folder))
        id_counts[stage_name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert id_counts["toxicity"] == Counter(row[0] for row in ROWS[1:])
    assert id_counts["near_duplicates"] == Counter(
        [2, 4, 900, 902, 903, 904, 905, None, -1]
    )
    assert id_counts["decontamination"] == id_counts["near_duplicates"] - Counter([4])
    assert (
        id_counts["mixing"][904] == 3
        and id_counts["token_output"] == id_counts["mixing"]
    )


@pytest.mark.parametrize(
    "rows, survivors", [(ROWS[:4], [2]), ([], [])], ids=["planted", "empty"]
)
def test_run_writes_token_files_for_retained_documents(spark, folder, rows, survivors):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, f"{folder}/tokens").collect()
    ] == survivors
    assert [
        row.doc_id for row in read_tokens(spark, f"{folder}/tokens").collect()
    ] == survivors
