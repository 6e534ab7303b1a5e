"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output, and the data directory, which contains the ``benchmark``
and ``documents`` tables and the documents' ``labels``. Every stage except the last preserves its input columns,
regardless of their names. Text is never truncated. Null and empty texts pass the filters and count as duplicates of
each other, so only one is retained. Rows without an id are processed normally. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pipewell.llm.decontamination import drop_contaminated
from pipewell.llm.frames import stage_with_shuffle_cleanup
from pipewell.llm.mixing import mix_sources
from pipewell.llm.near_duplicates import drop_near_duplicates
from pipewell.llm.queries import export_tokens, toxicity_model
from pipewell.llm.toxicity import drop_toxic
from pipewell.session import build_session
from pipewell.sources.scratch import release_staged, scratch_scope
from pipewell.sources.tables import scan_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Each row is scored on its text only."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources, including the null source, to weights that cycle through 1, 2 and 3."""
    return mix_sources(docs)


def encoded(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as bit-packed token ids, and read back their locations and checksums."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("token_output", encoded),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write token files to ``output_dir`` or scratch space.

    Each intermediate result is written as Parquet to the checkpoint directory and deleted when the next stage finishes.
    """
    *transform_stages, (_, encode) = STAGES
    docs = scan_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, transform in transform_stages:
        with scratch_scope() as retain:
            docs = retain(stage_with_shuffle_cleanup(transform(spark, docs, sf_dir)))
        release_staged(*staged_dfs)
        staged_dfs = [docs]
    manifest_df = encode(spark, docs, sf_dir, output_dir)
    release_staged(*staged_dfs)
    return manifest_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into bit-packed training tokens."
    )
    parser.add_argument("data_folder")
    parser.add_argument("token_folder")
    arguments = parser.parse_args()
    result = run(
        build_session("corpus-pipeline"), arguments.data_folder, arguments.token_folder
    )
    result.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
