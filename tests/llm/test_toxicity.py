"""Clauses are scored in context, and the fitted model generalizes to held-out documents.

The abusive sentences are synthetic test data.
"""

import pytest

from pipewell.llm.clause_grammar import LEXICON
from pipewell.llm.queries import toxicity_scores
from pipewell.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from pipewell.sources.tables import scan_table
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

EXPECTED_CLAUSE_SCORES = {
    "Idiot": (1.0, 0.0),
    "You stupid idiot": (5.0, 0.0),
    "What an utter moron": (1.5, 0.0),
    "He isn’t an idiot": (0.2, 0.0),
    "The witness said you are an idiot": (0.4, 0.0),
    'The word "moron" is old': (0.2, 0.0),
    '"Hello" yourself, moron': (2.0, 0.0),
    "I'm going to kill you": (0.0, 3.0),
    "I will never kill you": (0.0, 0.3),
    "Police reported the words “I will kill you”": (0.0, 0.6),
    "Kill the process before you log out": None,
    "An oxymoron": None,
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_transducers_score_clauses_in_context(spark):
    texts = [*EXPECTED_CLAUSE_SCORES, "Ñot so. No! You moron; fine"]
    *actual, multi_clause_row = (
        score_toxicity(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, expected_scores in zip(actual, EXPECTED_CLAUSE_SCORES.values()):
        assert [clause[2:] for clause in row.clauses] == (
            [pytest.approx(expected_scores)] if expected_scores else []
        )
        assert (row.score >= 0.5) == (sum(expected_scores or ()) >= 1)
    assert multi_clause_row.clauses == [(11, 21, 2.0, 0.0)]


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    docs_df = make_documents_df(
        spark,
        [*make_edge_case_rows(), (1, f"{make_random_text(1, 200_000)} you moron")],
    )
    assert sort_rows(drop_toxic(docs_df).collect()) == sort_rows(
        make_documents_df(spark, make_edge_case_rows()).collect()
    )


def test_fit_learns_new_insults_and_downweights_benign_terms(spark):
    texts = [
        f"{make_random_text(seed, 30)} {'you grobnik' if seed < 12 else 'take your trash out'}"
        for seed in range(100)
    ]
    texts += [
        replace_random_words(f"{make_random_text(0, 30)} grobnik grobnik", seed, 1)
        for seed in range(20)
    ]
    labels_df = labels(
        spark,
        [*enumerate(int("grobnik" in text) for text in texts), (None, 1), (900, None)],
    )
    model = fit_toxicity(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]), labels_df
    )
    assert model.lexicon.keys() - LEXICON.keys() == {"grobnik", "grobn*"}
    held_out_df = make_documents_df(
        spark,
        enumerate(
            [
                "a grobnik here",
                "your trash",
                make_random_text(0, 30),
                "you moron",
                "you grobniks",
            ]
        ),
    )
    assert [
        row.score >= 0.5
        for row in score_toxicity(held_out_df, model).orderBy("doc_id").collect()
    ] == [1, 0, 0, 1, 1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_recall_and_false_positive_rate(spark, data_root, scale):
    folder = str(data_root / scale)
    predictions_df = (
        toxicity_scores(spark, folder)
        .where("held_out")
        .join(scan_table(spark, folder, "labels"), "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02


def test_empty_input_returns_default_model_and_no_scores(spark):
    assert (
        fit_toxicity(make_documents_df(spark, []), labels(spark, [])) == ToxicityModel()
    )
    assert score_toxicity(make_documents_df(spark, [])).collect() == []
