"""Detect licenses with ordered signature rules.

Rules are defined in ``license_rules.txt``. A single Aho-Corasick keyword pass selects the candidate rules for a text,
and only their regular expressions are evaluated. Rules overlap by design: "GNU Lesser General Public License,
version 2.1" also matches the generic LGPL and GPL rules. A match contained in another is therefore suppressed unless
it has a higher priority.
"""

import re
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pipewell.llm.arrays import SPACE, TokenizedTexts
from pipewell.llm.frames import DOC_ID, map_texts

# Confidence score per evidence type, also used as the match priority. A "phrase" is always reported, even when
# contained in another match.
EVIDENCE_CONFIDENCE = {
    "text": 0.99,
    "version": 0.95,
    "name": 0.85,
    "terms": 0.7,
    "phrase": 0.6,
    "hint": 0.3,
}

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "evidence": pa.string(),
        "confidence": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)})


class Rule(NamedTuple):
    """A regex over lowercased, single-spaced words, evaluated only if a word starts with one of its keywords."""

    label: str
    evidence: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A rule match covering the word offsets ``[start, end)``."""

    label: str
    evidence: str
    confidence: float
    start: int
    end: int


def standard_rules() -> list[Rule]:
    """Load the bundled rules in file order."""
    rules, macros = [], {}
    for line in (
        files("pipewell.llm")
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("<"):
            name, pattern = line.split(" = ")
            macros[name] = pattern
        elif line and not line.startswith("#"):
            label, evidence, keywords, pattern = (
                field.strip() for field in line.split(";")
            )
            pattern = re.sub("<[a-z_]+>", lambda match: macros[match[0]], pattern)
            rules.append(Rule(label, evidence, tuple(keywords.split(", ")), pattern))
    return rules


def find_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``detections``, with detections sorted by zero-based word offset.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so punctuation, comment
    markers and line breaks are ignored. Ties on span and priority are resolved in favor of the earlier rule.
    Null text is treated as empty, and text is never truncated. Every row is scanned, including duplicates and null
    IDs. Empty input returns no rows.
    """
    scanner = _Scanner(standard_rules() if rules is None else rules)
    return docs.select(
        expr(DOC_ID), map_texts(scanner.scan, _SCAN_TYPE).alias("scan")
    ).select("doc_id", "scan.*")


def suppress_contained(detections: Sequence[Detection]) -> list[Detection]:
    """Drop non-phrase detections contained in one of equal or higher priority. Input must be in rule order."""
    retained = []
    max_end_by_confidence = dict.fromkeys(EVIDENCE_CONFIDENCE.values(), 0)
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, -d.confidence)):
        is_contained = any(
            end >= detection.end
            for confidence, end in max_end_by_confidence.items()
            if confidence >= detection.confidence
        )
        if detection.evidence == "phrase" or not is_contained:
            retained.append(detection)
            max_end_by_confidence[detection.confidence] = max(
                max_end_by_confidence[detection.confidence], detection.end
            )
    return retained


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        if not rules:
            raise ValueError("A licence scan needs rules.")
        self._rules = rules
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._keywords.add_word(
                    f" {keyword}", (*self._keywords.get(f" {keyword}", ()), rule_id)
                )
        self._keywords.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        detections = pa.array(
            [self._detect(f" {text}") for text in words.spaced().to_pylist()],
            pa.list_(_DETECTION_TYPE),
        )
        return pa.StructArray.from_arrays([words.counts, detections], _SCAN_TYPE.names)

    def _detect(self, text: str) -> list[Detection]:
        candidate_ids = sorted(
            {
                rule_id
                for _, rule_ids in self._keywords.iter(text)
                for rule_id in rule_ids
            }
        )
        matches = [
            (rule, match.span())
            for rule in (self._rules[rule_id] for rule_id in candidate_ids)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", text)
        ]
        if not matches:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), "<u4") == SPACE
        )
        word_spans = (
            (rule, np.searchsorted(space_offsets, span).tolist())
            for rule, span in matches
        )
        return suppress_contained(
            [
                Detection(
                    rule.label, rule.evidence, EVIDENCE_CONFIDENCE[rule.evidence], *span
                )
                for rule, span in word_spans
            ]
        )
