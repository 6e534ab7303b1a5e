"""Test that license notices get their most specific labels, and that the prefilter and sweep line preserve results."""

import re

from hypothesis import given
from hypothesis import strategies as st

from pipewell.llm.licenses import (
    EVIDENCE_CONFIDENCE,
    Detection,
    find_licenses,
    standard_rules,
    suppress_contained,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa", "cc-by"],
    "See https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "# GNU Lesser General\n# Public License, version 2.1 or later": [
        "lgpl-2.1-or-later",
        "gpl",
    ],
    "GPLv3, or the Mozilla Public License v. 2.0": ["gpl-3.0", "mpl-2.0"],
    "Copyright © 2019 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés. For non-commercial use only.": [
        "reserved",
        "non-commercial",
    ],
    "Er kam mit dem Apache-Hubschrauber, acc by noon, with small rights reserved.": [],
}


def test_assigns_most_specific_license_labels(spark):
    actual = (
        find_licenses(make_documents_df(spark, enumerate(NOTICES)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                NOTICES,
                ([detection.label for detection in row.detections] for row in actual),
            )
        )
        == NOTICES
    )


def test_every_rule_match_contains_a_prefilter_keyword():
    def expand_pattern(pattern):
        """Enumerate the strings for a parsed regex, using each repetition at most once and one character per class."""
        texts = [""]
        for opcode, argument in pattern:
            suffixes = {
                "LITERAL": lambda: [chr(argument)],
                "BRANCH": lambda: [
                    text for branch in argument[1] for text in expand_pattern(branch)
                ],
                "IN": lambda: expand_pattern(argument[:1]),
                "ASSERT": lambda: expand_pattern(argument[1]),
                "MAX_REPEAT": lambda: [""] * (argument[0] == 0)
                + expand_pattern(argument[2]),
                "MIN_REPEAT": lambda: [""],
            }.get(str(opcode), lambda: ["0"])()
            texts = [text + suffix for text in texts for suffix in suffixes]
        return texts

    rules = standard_rules()
    assert len(rules) >= 300
    for rule in rules:
        for text in expand_pattern(re._parser.parse(rule.pattern)):
            assert any(f" {keyword}" in f" {text}" for keyword in rule.keywords), rule


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(EVIDENCE_CONFIDENCE)),
            st.integers(0, 6),
            st.integers(1, 4),
        )
    )
)
def test_sweep_line_matches_pairwise_comparison(detection_specs):
    detections = [
        Detection(
            str(i), evidence, EVIDENCE_CONFIDENCE[evidence], start, start + length
        )
        for i, (evidence, start, length) in enumerate(detection_specs)
    ]

    def suppresses(outer, inner):
        has_priority = (
            int(outer.label) < int(inner.label)
            if outer[2:] == inner[2:]
            else outer.confidence >= inner.confidence
        )
        return (
            has_priority
            and outer.start <= inner.start
            and inner.end <= outer.end
            and inner.evidence != "phrase"
        )

    assert set(suppress_contained(detections)) == {
        detection
        for detection in detections
        if not any(suppresses(other, detection) for other in detections)
    }


def test_scans_edge_case_rows_without_truncation(spark):
    actual = find_licenses(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (1, f"{make_random_text(1, 200_000)} cc by cc by"),
            ],
        )
    ).collect()
    expected = [
        *((row[0], []) for row in make_edge_case_rows()),
        (1, [(200_000, 200_002), (200_002, 200_004)]),
    ]
    assert sort_rows(
        (row.doc_id, [detection[3:] for detection in row.detections]) for row in actual
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []
