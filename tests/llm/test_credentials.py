"""Tests for secret detection by pattern and guess cost. All passwords and keys here are fake."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipewell.llm.credentials import find_secrets
from pipewell.llm.guess_cost import GuessCostEstimator, bits_per_character
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

MODEL = GuessCostEstimator()
HEX = "9f3c07be51d24a68c0e7b1a94d5f2e83"
CASES = {
    f'😀 Token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    "AKIAMADEUP0TEST0KEY AKIASHORT": [("access", "AKIAMADEUP0TEST0KEY")],
    "password: changeme": [("assign", "changeme")],
    "pwd = 'x7#Lq!2v 9Z'": [("credential", "x7#Lq!2v 9Z")],
    "secret=k8Tq2mZp$4wX": [("assign", "k8Tq2mZp"), ("credential", "k8Tq2mZp$4wX")],
    "db://app:T4x!q9ZmW2@host/db db://app:password@host": [
        ("credential", "T4x!q9ZmW2")
    ],
    "Authorization: Bearer zQ81mXw4Lr7Tn2Kd": [("credential", "zQ81mXw4Lr7Tn2Kd")],
    "The password is g7Xq2!mZw.": [("credential", "g7Xq2!mZw")],
    "<password>v9Kq3zXm7T</password> --token r5Wq8zLm2X": [
        ("credential", "v9Kq3zXm7T"),
        ("credential", "r5Wq8zLm2X"),
    ],
    "pwd=qwerty2019 pwd=${DB_SECRET_X9} pwd=config.get(x) The password is forgotten. Bearer instruments": [],
    f"ſecret = abcdefgh {HEX[:31]}": [],
}


@pytest.mark.parametrize(
    "value, parts",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon14.07.1989", ["word", "date"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("sdfghjk", ["walk"]),
        ("lmnopq", ["sequence"]),
        ("x9Qmonkeyzxcvbn", ["random", "word", "walk"]),
        ("r8Vq2kZ", ["random"]),
    ],
)
def test_segments_values_into_expected_patterns(value, parts):
    assert MODEL.cheapest(value)[1] == parts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 12 qwe rty abab Z ! é".split()), max_size=6
    ).map("".join)
)
def test_guess_cost_is_minimum_over_all_segmentations(value):
    patterns = list(MODEL.patterns(value))

    @cache
    def get_suffix_costs(start):
        transitions = [
            (start + 1, bits_per_character(value)),
            *((p.end, p.bits) for p in patterns if p.start == start),
        ]
        return (
            {0.0}
            if start == len(value)
            else {
                round(bits + suffix_cost, 9)
                for end, bits in transitions
                for suffix_cost in get_suffix_costs(end)
            }
        )

    assert MODEL.cheapest(value)[0] == pytest.approx(min(get_suffix_costs(0)))


def test_detects_secrets_in_context_and_ignores_placeholders(spark):
    actual = (
        find_secrets(make_documents_df(spark, enumerate(CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: [(f.kind, text[f.start : f.end]) for f in row.findings]
        for text, row in zip(CASES, actual)
    } == CASES


def test_scans_edge_case_rows_without_truncation(spark):
    prefix = f"{make_random_text(1, 200_000)} token="
    secret = "Zq" * 20_000
    actual = find_secrets(
        make_documents_df(spark, [*make_edge_case_rows(), (1, prefix + secret)])
    ).collect()
    expected = [
        *((row[0], []) for row in make_edge_case_rows()),
        (1, [("assign", len(prefix), len(prefix + secret))]),
    ]
    assert sort_rows(
        (row.doc_id, [finding[:3] for finding in row.findings]) for row in actual
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
