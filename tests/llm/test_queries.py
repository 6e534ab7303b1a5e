"""Compare the corpus queries with SQL or plain Python reference implementations on sample documents."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pipewell.llm import queries
from tests.llm.test_decontamination import words
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_repeats import brute_force_removal

# The keys are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    f"😀 APIKEY': 'AKIA{'7' * 40}' token=short=secret=abcdefgh",
    "CC-BY; General\nPublic_License",
]
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
LICENSE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}


@pytest.fixture(scope="module")
def texts(data_root):
    return [
        *pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def folder(data_root, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(data_root / "sf0.001/benchmark.parquet"),
        path / "benchmark.parquet",
    )
    return str(path)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_near_duplicate_clusters(spark, folder, texts):
    actual = sorted(queries.near_duplicate_clusters(spark, folder).collect())
    assert [row.cluster_id for row in actual] == brute_force_duplicate_groups(texts)


def test_repeated_passages(spark, folder, texts):
    assert sorted(queries.repeated_passages(spark, folder).collect()) == [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_removal(
            enumerate(texts), 200
        )
    ]


def test_benchmark_leaks(spark, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = sorted(connection.execute(queries.BENCHMARK_LEAKS_SQL).fetchall())
    assert (
        any(row[-1] for row in expected)
        and sorted(queries.benchmark_leaks(spark, folder).collect()) == expected
    )


def test_secret_spans(spark, folder, texts):
    for row, text in zip(
        sorted(queries.secret_spans(spark, folder).collect()), texts, strict=True
    ):
        matches_by_pattern = [
            [
                (m.start(), f"{kind}:{m.start()}:{m.end()}")
                for m in re.finditer(pattern, text or "")
                if len(m[1]) >= min_length
            ]
            for kind, pattern, min_length in SECRET_PATTERNS
        ]
        spans = [
            span
            for _, span in sorted(sum(matches_by_pattern, []), key=lambda pair: pair[0])
        ]
        assert row[1:5] == (
            *map(len, matches_by_pattern),
            sha256(",".join(spans).encode()),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # The secrets are synthetic test data.
    cases = {
        f'😀 Token = "{"0f" * 16}"': ("assign:2:43,hex:11:43", ""),
        "secret=k8Tq2mZp$4wX": ("assign:0:15", ",credential:7:19"),
        "passwd=short my_api_key: AKIAMADEUP0TEST0KEY": (
            "assign:16:44,access:25:44",
            "",
        ),
    }
    pq.write_table(
        pa.table({"doc_id": range(len(cases)), "text": list(cases)}),
        tmp_path / "documents.parquet",
    )
    actual = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    expected = [
        (sha256(base_spans.encode()), base_spans + extra_spans)
        for base_spans, extra_spans in cases.values()
    ]
    assert [(row.base_sha256, row.spans) for row in actual] == expected


def test_license_labels(spark, folder, texts):
    for row, doc_words in zip(
        sorted(queries.license_labels(spark, folder).collect()),
        map(words, texts),
        strict=True,
    ):
        phrases = zip(LICENSE_PHRASES, map(words, LICENSE_PHRASES.values()))
        matches = {
            pos: label
            for label, phrase in phrases
            for pos in range(len(doc_words))
            if doc_words[pos : pos + len(phrase)] == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (
            len(doc_words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def test_packed_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    start = 0
    for row, text in zip(
        sorted(queries.packed_tokens(spark, folder).collect()), texts, strict=True
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row[1:] == (
            start,
            len(ids),
            zlib.crc32(b"".join(value.to_bytes(4, "little") for value in ids)),
        )
        start += len(ids)
