"""Score document toxicity from the clauses matched by ``clause_grammar``.

The grammar works without training. Fitting on labelled documents tunes it to a corpus: it reweights known insults,
adds missing words and stems, and calibrates the mapping from a document's summed clause weights to a probability.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    exp,
    explode,
    expr,
    lit,
    log1p,
    xxhash64,
)

from pipewell.functions.sql import literal, sql_literal_list
from pipewell.llm.arrays import SpanHasher
from pipewell.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from pipewell.llm.clause_grammar import (
    INSULT,
    LEXICON,
    TRANSDUCERS,
    VIOLENCE,
    WORD,
    CompiledTransducer,
    compose,
)
from pipewell.llm.frames import DOC_ID, TEXT, map_texts, stage_with_shuffle_cleanup
from pipewell.operators.aggregates import summarize
from pipewell.sources.scratch import scratch_scope

MAX_EXAMPLES = 10_000

_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(r'[^\W_]+|["“”„«»]')
_WORDS_TYPE = pa.list_(pa.string())
_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "abuse": pa.float64(),
            "threat": pa.float64(),
        }
    )
)

# A stem entry such as "idiot*" matches any word with that prefix that has no exact entry.
_STEM_LETTERS = 5
# Prior probability that an unlisted word or stem is an insult, and the toxicity odds ratio of an insult.
_UNLISTED_PRIOR, _INSULT_ODDS = 2e-4, 100
_MIN_WEIGHT, _MAX_NEW_WORDS = 0.25, 2_000
_PRIOR_PRECISION = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping words to (symbol, weight), with log-odds ``intercept + slope * log(1 + evidence)``."""

    lexicon: Mapping[str, tuple[int, float]] = field(
        default_factory=lambda: dict(LEXICON)
    )
    intercept: float = -4.0
    slope: float = 6.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and matched ``clauses`` with spans in code points.

    The score depends only on the text, which is never truncated. Null or empty text has no clauses and scores the
    same as clean text. Duplicate rows and rows with a null id are also scored. Empty input produces empty output.
    """
    matched = docs.select(expr(DOC_ID), _match_clauses(model.lexicon).alias("clauses"))
    return matched.select(
        "doc_id", _compute_score(col("clauses"), model).alias("score"), "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return docs.where(_compute_score(_match_clauses(model.lexicon), model) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Tune the grammar on at most ``max_examples`` labelled ids, sampled by id hash.

    ``labels`` must have ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, and near-duplicate texts
    count once. An id or text with conflicting labels is treated as toxic. With no examples, returns the default model.
    """
    valid_labels = labels.selectExpr(DOC_ID, "int(toxic) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = (
        summarize(valid_labels, ["doc_id"], "max(toxic) AS toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope():
        labelled = docs.selectExpr(DOC_ID, TEXT).join(broadcast(sample), "doc_id")
        examples = _deduplicate_examples(
            stage_with_shuffle_cleanup(
                summarize(labelled, ["text"], "max(toxic) AS toxic")
            )
        )
        counts = _InsultCounts(examples)
        # Use leave-one-out evidence so that the calibration generalizes to unseen documents.
        evidence_dfs = [
            examples.where(f"toxic = {label}").select(
                _sum_evidence(_match_clauses(counts.lexicon(without=label))), "toxic"
            )
            for label in (0, 1)
        ]
        evidence, toxic = (
            np.array(sorted(DataFrame.union(*evidence_dfs).collect()), np.float64)
            .reshape(-1, 2)
            .T
        )
    return _calibrate(ToxicityModel(counts.lexicon()), evidence, toxic)


def _stem(word: str) -> str:
    return f"{word[:_STEM_LETTERS]}*" if len(word) >= _STEM_LETTERS else word


def _match_clauses(lexicon: Mapping[str, tuple[int, float]]) -> Column:
    transducer = CompiledTransducer(reduce(compose, TRANSDUCERS))
    triggers = sorted(
        entry for entry, (symbol, _) in lexicon.items() if symbol in (INSULT, VIOLENCE)
    )
    patterns = (
        re.escape(entry.rstrip("*")) + ("" if entry.endswith("*") else "(?:[^a-z]|$)")
        for entry in triggers
    )
    # A clause has zero weight without an insult or violent verb, so only parse texts and clauses that contain one.
    prefilter = f"(?:^|[^a-z])(?:{'|'.join(patterns)})"

    def find_candidates(texts: pa.Array) -> list[int]:
        return pc.indices_nonzero(
            pc.match_substring_regex(pc.utf8_lower(texts), prefilter)
        ).to_pylist()

    def match_batch(texts: pa.Array) -> pa.Array:
        clauses = [
            (row, clause)
            for row in find_candidates(texts)
            for clause in _CLAUSE_PATTERN.finditer(texts[row].as_py())
        ]
        matches = [[] for _ in range(len(texts))]
        for idx in find_candidates(
            pa.array([clause[0] for _, clause in clauses], pa.string())
        ):
            row, clause = clauses[idx]
            tokens = _TOKEN_PATTERN.findall(clause[0].lower())
            weights = transducer.weigh(
                lexicon.get(token) or lexicon.get(_stem(token), (WORD, 1.0))
                for token in tokens
            )
            if any(weights):
                matches[row].append((*clause.span(), *weights))
        return pa.array(matches, _CLAUSES_TYPE)

    return map_texts(match_batch, _CLAUSES_TYPE)


def _sum_evidence(clauses: Column) -> Column:
    return aggregate(
        clauses,
        lit(0.0),
        lambda total, clause: total + clause["abuse"] + clause["threat"],
    )


def _compute_score(clauses: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-model.intercept - model.slope * log1p(_sum_evidence(clauses))))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates with MinHash LSH, so rare words in a repeated toxic text are not learned as insults."""

    def compute_lsh_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_band_keys(
                compute_signatures(build_shingle_bags(texts, 5, SpanHasher()), 24), 8
            ).tolist()
        )

    seen_keys, duplicates = set(), []
    for text_hash, keys in sorted(
        examples.select(
            xxhash64("text"), map_texts(compute_lsh_keys, pa.list_(pa.int64()))
        ).collect()
    ):
        if not seen_keys.isdisjoint(keys):
            duplicates.append(text_hash)
        seen_keys.update(keys)
    return (
        examples.where(f"xxhash64(text) NOT IN ({sql_literal_list(duplicates)})")
        if duplicates
        else examples
    )


class _InsultCounts:
    """Clean and toxic document frequencies for lexicon words and for the top candidates by word or stem support."""

    def __init__(self, examples: DataFrame):
        def extract_unique_words(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    list(set(_TOKEN_PATTERN.findall(text.lower())))
                    for text in texts.to_pylist()
                ],
                _WORDS_TYPE,
            )

        size_exprs = (
            f"1 + coalesce(sum(length(text)) FILTER (WHERE toxic = {label}), 0)"
            for label in (0, 1)
        )
        clean_chars, toxic_chars = summarize(examples, [], *size_exprs).first()
        # Log-likelihood ratios: what each clean or toxic example adds to the log-odds that a word is an insult.
        clean_llr = math.log(
            (clean_chars + toxic_chars) / (clean_chars + _INSULT_ODDS * toxic_chars)
        )
        self._per_example = np.array([clean_llr, clean_llr + math.log(_INSULT_ODDS)])

        words = examples.select(
            "toxic", explode(map_texts(extract_unique_words, _WORDS_TYPE)).alias("word")
        )
        counts = summarize(
            words,
            ["word"],
            "count_if(toxic = 0) AS clean",
            "count_if(toxic = 1) AS toxic",
        )
        support_expr = "clean * {} + toxic * {}".format(
            *map(literal, self._per_example)
        )
        candidates = counts.selectExpr(
            "*",
            f"word IN ({sql_literal_list(LEXICON)}) AS listed",
            f"sum({support_expr}) OVER (PARTITION BY left(word, {_STEM_LETTERS})) AS stem_support",
        )
        sort_keys = (
            desc("listed"),
            expr(f"round(greatest({support_expr}, stem_support), 6)").desc(),
            "word",
        )
        self._families = defaultdict(dict)
        self._stem_support = {}
        for row in candidates.orderBy(*sort_keys).take(len(LEXICON) + _MAX_NEW_WORDS):
            self._families[_stem(row.word)][row.word] = np.array([row.clean, row.toxic])
            self._stem_support[_stem(row.word)] = round(row.stem_support, 6)

    def lexicon(self, without: int | None = None) -> dict[str, tuple[int, float]]:
        """Build the tuned lexicon, optionally leaving one example labelled ``without`` out of each word's counts.

        A word's weight is its posterior probability of being an insult times the toxic fraction of its examples.
        Other words with the same stem can raise its prior. Stem entries apply to unseen words, so their toxic
        fraction is estimated from words seen only once.
        """
        tuned = dict(LEXICON)
        for stem, word_counts in self._families.items():
            support = self._stem_support[stem]
            singleton_counts = 1 + sum(
                (counts for counts in word_counts.values() if counts.sum() == 1),
                np.zeros(2),
            )
            weight = (
                _compute_posterior(_UNLISTED_PRIOR, support)
                * singleton_counts[1]
                / singleton_counts.sum()
            )
            if stem.endswith("*") and weight >= _MIN_WEIGHT:
                tuned[stem] = INSULT, float(weight)
            for word, counts in word_counts.items():
                stem_prior = max(
                    _compute_posterior(
                        _UNLISTED_PRIOR, support - counts @ self._per_example
                    )
                    / 2,
                    _UNLISTED_PRIOR,
                )
                symbol, prior = LEXICON.get(word, (INSULT, stem_prior))
                counts = np.maximum(counts - [without == 0, without == 1], 0)
                weight = (
                    _compute_posterior(prior, counts @ self._per_example)
                    * (counts[1] + 1)
                    / (counts.sum() + 1)
                )
                if symbol == INSULT and (
                    weight >= _MIN_WEIGHT or word in tuned or stem in tuned
                ):
                    tuned[word] = INSULT, float(weight)
        return tuned


def _compute_posterior(prior: float, log_likelihood_ratio: float) -> float:
    return prior / (prior + (1 - prior) * math.exp(min(-log_likelihood_ratio, 700)))


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression regularized towards the untuned coefficients by Newton's method with step halving."""
    features = np.column_stack([np.ones(len(labels)), np.log1p(evidence)])
    coefficients = prior = np.array([model.intercept, model.slope])

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _PRIOR_PRECISION / 2 * ((candidate - prior) ** 2).sum()

    while True:
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probs - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            return replace(
                model, intercept=float(coefficients[0]), slope=float(coefficients[1])
            )
