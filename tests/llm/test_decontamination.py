"""Test the prefix-filtered join against a brute-force sliding-window comparison."""

import math
import random
import re

import pytest

from pipewell.llm.decontamination import (
    ContainmentRule,
    find_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_decontaminate(rows, items, threshold):
    for doc_id, text, *_ in rows:
        doc_tokens, matched_positions, matched_ids = words(text), set(), set()
        for item_id, item_tokens in (
            (item_id, words(item_text))
            for item_id, item_text in items
            if set(words(item_text)) & set(doc_tokens)
        ):
            window_size = min(len(item_tokens), 10)
            ngram_size = min(window_size, 3)
            offsets = range(window_size - ngram_size + 1)
            for item_start in range(len(item_tokens) - window_size + 1):
                for doc_start in range(len(doc_tokens) - window_size + 1):
                    match_count = sum(
                        doc_tokens[doc_start + i : doc_start + i + ngram_size]
                        == item_tokens[item_start + i : item_start + i + ngram_size]
                        for i in offsets
                    )
                    if match_count >= math.ceil(threshold * len(offsets)):
                        matched_positions.update(
                            range(doc_start, doc_start + window_size)
                        )
                        matched_ids.add(item_id)
        yield doc_id, len(doc_tokens), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, before string"
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentRule(),
        ContainmentRule(threshold=0.6),
        ContainmentRule(block_bytes=170),
    ],
)
def test_overlap_matches_brute_force(spark, rule):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "ñ1"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_text(num_words))
        for item_id, num_words in [(2, 14), (10, 10), (9, 7), (None, 12), (9, 20)]
    ]
    items += [
        (11, items[0][1]),
        (12, "Solo"),
        (13, "É duo"),
        (14, "..."),
        (15, None),
        (16, "cut in two"),
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(50)] + [
        "a SOLO!",
        "solos",
        "é duo",
        "É-DUO",
        "cut in",
        "two",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, items[0][1]),
        (70, "solo"),
        (70, "solo"),
    ]
    actual = find_benchmark_overlap(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
    ).collect()
    expanded_rows = (
        (
            *row[:2],
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in actual
    )
    assert sort_rows(expanded_rows) == sort_rows(
        brute_force_decontaminate(rows, items, rule.threshold)
    )


def test_drops_only_documents_matching_a_full_window(spark):
    item_tokens = make_random_text(1, 30).split()
    rows = [
        (1, f"{make_random_text(2, 50_000)} {' '.join(item_tokens[7:17])}"),
        (2, " ".join(item_tokens[7:16])),
        *make_edge_case_rows(),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(item_tokens))]),
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        make_documents_df(spark, rows[1:]).collect()
    )


def test_empty_tables_have_no_overlap(spark):
    assert find_benchmark_overlap(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, [], [])]
    assert (
        find_benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
