"""Test that recurring template lines are dropped, prose is preserved, and results match a reference parse tree."""

import math
import random
import re
from collections import defaultdict

from pipewell.llm.line_templates import drop_template_lines
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def reference_template_tree(rows):
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", token) else token
            for token in re.findall(r"\S+", line, re.ASCII)
        )

    tokenized_lines = [
        (row[:2], tokenize(line)) for row in rows for line in (row[1] or "").split("\n")
    ]
    leaves = defaultdict(set)
    docs_by_template = defaultdict(set)
    for _, tokens in tokenized_lines:
        leaves[len(tokens), tokens[:2]].add(tokens)

    def extract_template(tokens):
        supports = [
            sum(other[i] == token for other in leaves[len(tokens), tokens[:2]])
            for i, token in enumerate(tokens)
        ]
        line_support = sorted(supports)[-math.ceil(7 * len(tokens) / 10)]
        return tuple(
            token if 2 * support > line_support else "<*>"
            for token, support in zip(tokens, supports)
        )

    for doc_key, tokens in tokenized_lines:
        if tokens:
            docs_by_template[extract_template(tokens)].add(doc_key)
    for doc_id, text, *_ in rows:
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if not tokenize(line)
            or len(docs_by_template[extract_template(tokenize(line))]) < 3
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            doc_lines
        ), len(doc_lines) - len(retained_lines)


def test_drops_templates_with_variable_fields_and_preserves_prose(spark):
    bodies = [
        f"It was {make_random_text(seed, 8)}\n\n{make_random_text(50 + seed // 2, 12)}"
        for seed in range(6)
    ]
    texts = [
        f"Posted by {name} on {seed * 7} May\n{body}\n  Page {seed}/9\t\r\nAccept all cookies"
        for seed, (name, body) in enumerate(
            zip(["ann", "bob", "bob", "bob", "cy", "dee"], bodies)
        )
    ]
    actual = sorted(
        drop_template_lines(
            make_documents_df(spark, enumerate([*texts, "again\nagain\nagain"]))
        ).collect()
    )
    assert [row.text for row in actual] == [*bodies, "again\nagain\nagain"]
    assert [line_index for line_index, _ in actual[0].dropped] == [0, 4, 5] and actual[
        0
    ].dropped == actual[5].dropped


def test_random_and_edge_case_rows_match_reference_tree(spark):
    rng = random.Random(1)

    def make_line():
        tokens = rng.choices(
            ["a", "b", "c", "dé", "x1"], [9, 3, 2, 1, 1], k=rng.randint(0, 9)
        )
        return rng.choice([" ", "  ", "\t"]).join(tokens)

    rows = [(doc_id, "\n".join(make_line() for _ in range(6))) for doc_id in range(80)]
    rows += [*make_edge_case_rows(), *rows[:20], (904, make_random_text(904, 60))]
    assert sort_rows(
        drop_template_lines(make_documents_df(spark, rows)).drop("dropped").collect()
    ) == sort_rows(reference_template_tree(rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []
