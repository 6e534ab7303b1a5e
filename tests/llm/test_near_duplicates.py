"""MinHash signatures estimate weighted Jaccard similarity, and clusters match a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pipewell.llm import near_duplicates
from pipewell.llm.arrays import SpanHasher, mix64
from pipewell.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from pipewell.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def bag(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()) or [
        text or ""
    ]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_duplicate_groups(texts):
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 9 * (bags[a] & bags[b]).total() >= 4 * (
            bags[a].total() + bags[b].total()
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [2]),
        ([3], [4]),
        ([5], [7]),
        ([700_001], [1_000_000]),
        ([1, 6, 13, 2], [3, 6, 9, 1]),
        ([1] * 50, [1] * 40),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    shingles = mix64(
        np.array([*range(len(first)), *range(len(second))], np.uint64) + np.uint64(1)
    )
    bags = ShingleBags(
        2,
        np.repeat([0, 1], [len(first), len(second)]),
        shingles,
        np.array(first + second),
    )
    signature_a, signature_b = compute_signatures(bags, 8_192)
    intersection = sum(map(min, first, second))
    assert (signature_a == signature_b).mean() == pytest.approx(
        intersection / (sum(first + second) - intersection), abs=0.02
    )


def test_signature_is_independent_of_batch():
    texts = [
        make_random_text(1, 3),
        "a b c d e " * 11,
        *(make_random_text(seed, 900) for seed in range(2, 60)),
    ]
    batch_signatures = compute_signatures(
        build_shingle_bags(pa.array(texts), 5, SpanHasher()), 160
    )
    for i in range(3):
        assert (
            compute_signatures(
                build_shingle_bags(pa.array([texts[i]]), 5, SpanHasher()), 160
            )
            == batch_signatures[i]
        ).all()


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    base = make_random_text(1, 120)
    passage = make_random_text(2, 90)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [
        f"{passage} {make_random_text(100 + seed, 6 + seed % 25)}" for seed in range(60)
    ]
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 500 + seed, 2))
    texts += [base.upper(), "a b c d e " * 10, "a b c d e " * 12, "a b c d e " * 40]
    texts += ["one two", "One, two!", "?", "!", "two one"]
    texts += [
        make_random_text(3, 84),
        f"{make_random_text(3, 84)} {make_random_text(4, 20)}",
        make_random_text(5, 84),
        f"{make_random_text(5, 84)} {make_random_text(6, 21)}",
    ]
    expected = brute_force_duplicate_groups(texts)
    assert expected[-4:] == [len(texts) - 4] * 2 + [len(texts) - 2, len(texts) - 1]

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=1_000),
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_many_copies_near_threshold_collapse_to_one_star_before_tiling(
    spark, monkeypatch
):
    original_tile_links = near_duplicates._tile_links
    star_counts = []

    def spy_tile_links(members_df, *args):
        star_counts.append(members_df.select("star").distinct().count())
        return original_tile_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    texts = [
        *(
            replace_random_words(make_random_text(1, 200), seed, 4 + seed % 2)
            for seed in range(300)
        ),
        make_random_text(1, 200),
    ]
    actual = sorted(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.cluster_id for row in actual] == brute_force_duplicate_groups(texts)
    assert star_counts == [1]


def test_clusters_edge_case_rows(spark):
    actual = cluster_near_duplicates(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    empty_text_rows = [(doc_id, 900, 3) for doc_id in (900, 901, None)]
    other_rows = [
        (902, 902, 1),
        (903, 903, 1),
        *[(904, 904, 2), (905, 905, 2)] * 2,
        (None, None, 1),
        (-1, -1, 1),
    ]
    assert sort_rows(actual) == sort_rows(empty_text_rows + other_rows)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (7, replace_random_words(make_random_text(903, 40_000), 1, 50)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-1, 7, 900, 902, 904, 905, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
