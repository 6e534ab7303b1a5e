"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. Most queries
reduce an operator's output to counts and digests, which are cheap to store and to compare between runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from pipewell.functions.sql import sql_literal_list
from pipewell.llm.credentials import KINDS, SHAPE_KINDS, find_secrets
from pipewell.llm.decontamination import find_benchmark_overlap
from pipewell.llm.encoding import Encoder
from pipewell.llm.licenses import find_licenses
from pipewell.llm.line_templates import drop_template_lines
from pipewell.llm.mixing import build_mixing_plan
from pipewell.llm.near_duplicates import cluster_near_duplicates
from pipewell.llm.neighbours import find_nearest_neighbours
from pipewell.llm.repeats import remove_repeats
from pipewell.llm.token_files import read_tokens, write_tokens
from pipewell.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pipewell.sources.scratch import new_scratch_folder
from pipewell.sources.tables import scan_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# DuckDB SQL equivalent of ``benchmark_leaks``.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::TEXT AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM runs own JOIN runs item USING (run) WHERE item.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(scan_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar on the labelled documents, excluding the holdout set."""
    training_labels = scan_table(spark, data_dir, "labels").where(f"NOT {_IS_HELD_OUT}")
    return fit_toxicity(scan_table(spark, data_dir, "documents"), training_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the ids are held out from training for evaluation."""
    return score_toxicity(
        scan_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(clauses) AS n_clauses",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = scan_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where("vec_id % 20 = 0"), embeddings, k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated passages of at least 200 bytes."""
    return remove_repeats(scan_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    return build_mixing_plan(scan_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and the benchmark items matched."""
    overlap = find_benchmark_overlap(
        scan_table(spark, data_dir, "documents"),
        scan_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in three or more documents."""
    return drop_template_lines(scan_table(spark, data_dir, "documents")).drop("dropped")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-based findings.

    A pattern-based finding (see ``SHAPE_KINDS``) spans its full match, so an assignment's span starts at the name.
    """

    def serialize_findings(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    is_pattern_match = f"f.kind IN ({sql_literal_list(SHAPE_KINDS)})"
    pattern_findings_expr = f"filter(findings, f -> {is_pattern_match})"
    start_expr = f"if({is_pattern_match}, f.match_start, f.start)"
    rank_expr = f"array_position(array({sql_literal_list(KINDS)}), f.kind)"
    spans_expr = f"sort_array(transform(findings, f -> struct({start_expr} AS start, {rank_expr} AS rank, f.end, f.kind)))"
    findings = find_secrets(scan_table(spark, data_dir, "documents"))
    return findings.selectExpr("doc_id", f"{spans_expr} AS findings").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in SHAPE_KINDS
        ),
        f"sha2({serialize_findings(pattern_findings_expr)}, 256) AS base_sha256",
        f"{serialize_findings('findings')} AS spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with positions for the three phrases that are always reported."""
    detections = find_licenses(scan_table(spark, data_dir, "documents"))
    return detections.selectExpr(
        "*", "filter(detections, d -> d.evidence = 'phrase') AS phrases"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(detections.label)), ',') AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back to return each one's offset and checksum."""
    return export_tokens(scan_table(spark, data_dir, "documents"), output_dir)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the ``packed_tokens`` export on any documents DataFrame.

    ``output_dir`` defaults to a scratch directory and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_path = output_dir or new_scratch_folder(spark, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_path, Encoder(tokenizer_path, END_ID, by_word=True))
    return read_tokens(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
