"""Compare suffix arrays, maximal repeats and removed spans with brute-force results."""

from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipewell.llm import repeats as repeats_module
from pipewell.llm.repeats import remove_repeats, find_repeat_groups
from pipewell.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_repeats(strings, min_length):
    occurrences = defaultdict(set)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                occurrences[string[start:end]].add((string_index, start))

    def has_distinct_context(locations, offset):
        return (
            len(
                {
                    (
                        strings[i][pos + offset]
                        if 0 <= pos + offset < len(strings[i])
                        else (i, pos)
                    )
                    for i, pos in locations
                }
            )
            > 1
        )

    return {
        (len(text), frozenset(locations))
        for text, locations in occurrences.items()
        if has_distinct_context(locations, -1)
        and has_distinct_context(locations, len(text))
    }


def brute_force_removal(rows, min_length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[pos : pos + min_length]
        for _, text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if window_counts[text[pos : pos + min_length]] > 1:
                repeat_mask[pos : pos + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def run_repeat_removal(spark, rows, *args):
    results = remove_repeats(make_documents_df(spark, rows), *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=9), st.integers(1, 5)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 12),
)
def test_interval_scan_finds_each_maximal_repeat_with_all_occurrences(
    parts, min_length
):
    strings = [text.encode() * repetitions for text, repetitions in parts + parts[:1]]
    index = SuffixArray(pa.array(strings))
    repeats = index.maximal_repeats(min_length)
    actual = [
        (length, frozenset(zip(*index.locate(repeats.positions[low:high]))))
        for length, low, high in zip(repeats.length, repeats.low, repeats.high)
    ]
    assert Counter(actual) == Counter(brute_force_repeats(strings, min_length))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=24), st.integers(1, 4)),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 20),
)
def test_suffix_array_is_sorted_and_reports_longest_repeats(parts, min_length):
    index = SuffixArray(
        pa.array(
            [text.encode() * repetitions for text, repetitions in parts + parts[:1]]
        )
    )
    data = index.data.tobytes()
    assert index.order.tolist() == sorted(
        range(len(data)), key=lambda pos: data[pos : data.index(0xFF, pos) + 1]
    )
    repeats = index.maximal_repeats(min_length)
    longest_by_position = {}
    for length, low, high in sorted(zip(repeats.length, repeats.low, repeats.high)):
        longest_by_position |= dict.fromkeys(repeats.positions[low:high], length)
    assert dict(zip(*index.longest_repeats(min_length))) == longest_by_position


def test_suffix_array_handles_multi_megabyte_input():
    text = ",".join(map(str, range(200_000))).encode()
    positions, lengths = SuffixArray(pa.array([text, text[1_000:]])).longest_repeats(
        200
    )
    assert sorted(zip(positions, lengths)) == [
        (1_000, len(text) - 1_000),
        (len(text) + 1, len(text) - 1_000),
    ]


def test_many_near_duplicates_produce_few_window_rows(spark, monkeypatch):
    base_words = make_random_text(1, 300).split(" ")
    original_windows = repeats_module._windows
    row_counts = []
    rows = [
        (
            n,
            " ".join(
                [*base_words[:n], make_random_text(n + 2, 1).upper(), *base_words[n:]]
            ),
        )
        for n in range(len(base_words))
    ]
    rows += [(-n, " ".join(base_words)) for n in range(1, 20)]

    def spy_windows(*args):
        row_counts.append(original_windows(*args).count())
        return original_windows(*args)

    monkeypatch.setattr(repeats_module, "_windows", spy_windows)
    assert run_repeat_removal(spark, rows, 200, 200_000) == sort_rows(
        brute_force_removal(rows, 200)
    )
    assert 0 < sum(row_counts) < 60 * len(rows)


@pytest.mark.parametrize(
    "min_length, shard_bytes", [(200, 1 << 20), (200, 700), (12, 5_000)]
)
def test_removal_matches_brute_force(spark, min_length, shard_bytes):
    passage = make_random_text(1, 50)
    base = make_random_text(2, 150)
    at_threshold = "".join(map(str, range(100, 200)))[:200]
    below_threshold = "".join(map(str, range(300, 400)))[:199]
    texts = [
        f"{make_random_text(10 + seed, seed * 3)} {passage} {make_random_text(50 + seed, 20)}"
        for seed in range(15)
    ]
    texts += [replace_random_words(base, seed, 3) for seed in range(10)]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"({below_threshold})",
        f"{{{below_threshold}}}",
        "y" * 200,
        "j" * 201,
        "ab" * 400,
    ]
    texts += [
        f"{make_random_text(3, 40)}!{make_random_text(3, 40)}",
        make_random_text(4, 40)[:120],
        make_random_text(4, 40)[120:],
        make_random_text(4, 40),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (800, make_random_text(903, 40_000)[50_000:62_000]),
    ]
    assert run_repeat_removal(spark, rows, min_length, shard_bytes) == sort_rows(
        brute_force_removal(rows, min_length)
    )


def test_removes_very_long_repeats_entirely(spark):
    rows = [(1, "a" * 300_000), *[(2, make_random_text(1, 30_000))] * 3]
    sizes = [(doc_id, len(text.encode())) for doc_id, text in rows]
    assert run_repeat_removal(spark, rows) == [
        (doc_id, size, [(0, size)], b"") for doc_id, size in sizes
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_all_occurrences_of_passage_form_one_group(spark, shard_bytes):
    passage = make_random_text(1, 60)
    texts = [
        f"{make_random_text(10 + seed, 5)}{seed}{passage}{seed}" for seed in range(6)
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_documents_df(spark, enumerate(texts)), shard_bytes=shard_bytes
    ).collect():
        groups[row.repeat_id].add(
            (row.doc_id, texts[row.doc_id].encode()[row.start : row.start + row.length])
        )
    assert list(groups.values()) == [
        {(doc_id, passage.encode()) for doc_id in range(6)}
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []
