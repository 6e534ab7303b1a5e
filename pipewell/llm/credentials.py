"""Detect secrets in documents: values in well-known formats, and hard-to-guess values in credential contexts.

The ``assign``, ``access`` and ``hex`` kinds are matched by format and always reported. The ``credential`` kind
covers less specific contexts, such as URLs, headers, flags and prose. These also contain placeholders and ordinary
words, so a value is reported only if ``guess_cost`` estimates that it is hard to guess.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pipewell.llm.frames import DOC_ID, map_texts
from pipewell.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

SHAPE_KINDS = ("assign", "access", "hex")
KINDS = (*SHAPE_KINDS, "credential")
MIN_BITS = 30.0

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
            "parts": pa.string(),
            "match_start": pa.int64(),
        }
    )
)


class _Detector(NamedTuple):
    """A rule whose last matched group captures the secret. ``gate`` is a fast prefilter with no false negatives."""

    kind: str
    gate: str
    pattern: str
    min_length: int


_ASSIGNMENT_KEY_PATTERN = r"(?i)(?:password|passwd|secret|token|api_?key)"
_KEY_NAME_PATTERN = "(?:api|access|auth|private|secret)[_-]?key"
_CREDENTIAL_NAME_PATTERN = f"(?i)(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|{_KEY_NAME_PATTERN})"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;]*[^\s"'`,;.)]))"""
_DETECTORS = [
    _Detector(
        "assign",
        _ASSIGNMENT_KEY_PATTERN,
        _ASSIGNMENT_KEY_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    _Detector("access", "AKIA", "(AKIA[A-Z0-9]+)", 16),
    _Detector("hex", "[0-9a-f]{32}", "([0-9a-f]{32,})", 32),
    _Detector(
        "credential",
        _CREDENTIAL_NAME_PATTERN,
        rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE_PATTERN}""",
        6,
    ),
    _Detector(
        "credential",
        _CREDENTIAL_NAME_PATTERN,
        rf"{_CREDENTIAL_NAME_PATTERN} (?:is|was):? (?=\S*[0-9@#$%&*+_]|[\"']){_VALUE_PATTERN}",
        6,
    ),
    _Detector(
        "credential",
        _CREDENTIAL_NAME_PATTERN,
        rf"{_CREDENTIAL_NAME_PATTERN}>([^<\s]+)</",
        6,
    ),
    _Detector(
        "credential",
        _CREDENTIAL_NAME_PATTERN,
        rf"--(?:password|secret|token|api-key) +(?!-){_VALUE_PATTERN}",
        6,
    ),
    _Detector("credential", "://[^ @]+@", r"://[^\s:/@]*:([^\s/@]+)@", 6),
    _Detector(
        "credential",
        "Bearer |: Basic ",
        r"(?:Bearer|: Basic) +(?![a-z]+\b[^-.])([A-Za-z0-9+/_.=~-]+)",
        12,
    ),
]
# Variables, template placeholders and function calls reference a secret without exposing its value.
_REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|<.*>$|[A-Za-z_.]+[(\[]|[a-z_]+(?:\.[A-Za-z_]+)+$"
)


def find_secrets(
    docs: DataFrame,
    min_bits: float = MIN_BITS,
    common_words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset and then ``KINDS`` order.

    A finding holds its ``kind``, the ``start`` and exclusive ``end`` of the value in code points, the guess cost in
    ``bits`` and the ``parts`` of the lowest-cost segmentation, such as "word+date". It never includes the value itself.
    A ``credential`` is reported only if it costs at least ``min_bits`` and no format-based finding has the same span.
    ``match_start`` is the offset of the full match, such as the name that the value is assigned to.

    Null text is treated as empty, and texts and values are never truncated. Every row is scanned, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    estimator = GuessCostEstimator(common_words)

    def scan_text(text: str, detectors: list[_Detector]) -> list[tuple]:
        findings, seen_spans = [], set()
        for kind, _, pattern, min_length in detectors:
            for match in re.finditer(pattern, text, re.ASCII):
                value = match[match.lastindex]
                span = match.span(match.lastindex)
                if (
                    len(value) < min_length
                    or kind == "credential"
                    and (span in seen_spans or _REFERENCE_PATTERN.match(value))
                ):
                    continue
                seen_spans.add(span)
                bits, parts = estimator.cheapest(value)
                if kind != "credential" or bits >= min_bits:
                    findings.append((kind, *span, bits, "+".join(parts), match.start()))
        return sorted(
            findings,
            key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2]),
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        prefilters = {detector.gate for detector in _DETECTORS}
        masks = {
            pattern: pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in prefilters
        }
        findings = [[]] * len(texts)
        for row in np.flatnonzero(np.any(list(masks.values()), axis=0)):
            findings[row] = scan_text(
                texts[row].as_py(),
                [detector for detector in _DETECTORS if masks[detector.gate][row]],
            )
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.select(
        expr(DOC_ID), map_texts(scan_batch, _FINDINGS_TYPE).alias("findings")
    )
