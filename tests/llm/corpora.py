"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "node",
    "size",
    "copies",
    "spans",
    "score",
    "start",
    "lines",
    "overlap",
    "shard",
    "version",
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgkqvwxzäé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    rows = [(*row, "web")[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], column_types[name])
        for index, name in enumerate(column_types)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\n", "web"),
        (903, make_random_text(903, 40_000), "books"),
        (904, make_random_text(904, 60), None),
        (904, make_random_text(904, 60), None),
        (905, make_random_text(905, 60), "books"),
        (905, make_random_text(906, 60), "books"),
        (None, make_random_text(907, 60), "web"),
        (None, None, None),
        (-1, "Ünḯcode 😀 \x00 İ ſ K", "😀"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
