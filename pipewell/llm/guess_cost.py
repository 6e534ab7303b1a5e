"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into guessable patterns.

The model follows Wheeler, "zxcvbn: low-budget password strength estimation" (USENIX Security 2016). Costs are in
bits (log2 of the guess count), so they are additive across consecutive patterns. Runtime is linear in password length.
"""

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

# Common passwords, documentation placeholders and everyday words, in descending order of likelihood.
COMMON_WORDS = """
password admin secret test example changeme qwerty letmein welcome default root user guest login pass token key api
your my the here placeholder dummy sample demo fake none null true false undefined redacted hidden required optional
string value insert replace enter change me todo access private public master super temp local dev prod server
database iloveyou love monkey dragon sunshine princess football baseball soccer hockey shadow superman batman
starwars trustno1 hello world freedom whatever computer internet summer winter spring autumn flower orange banana
apple cookie coffee cheese pepper ginger purple yellow silver golden black green blue red angel baby tiger horse
eagle hunter ranger killer ninja magic money lucky happy family friend house water fire night star moon correct
battery staple michael jennifer thomas jessica daniel ashley robert charlie andrew jordan david james john mary anna
london paris berlin january february march april may june july august september october november december monday
friday sunday incorrect invalid expired missing empty wrong reset stored protected authentication credentials
""".split()

_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZl4@31!05$7", "abcdefghijkimnopqrstuvwxyziaaeiiosst"
)
# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
_KEYBOARD = [
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
]
_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (unshifted, shifted, indent) in enumerate(_KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), math.log2(guesses))
    for pattern, guesses in [
        (_YEAR, 200),
        (rf"{_DAY}([-./_]?){_MONTH}\2{_ANY_YEAR}", 365 * 200),
        (rf"{_MONTH}([-./_]?){_DAY}\2{_ANY_YEAR}", 365 * 200),
        (rf"{_ANY_YEAR}([-./_]?){_MONTH}\2{_DAY}", 365 * 200),
    ]
]
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_ALPHABET_SIZES = {
    "[0-9]": 10,
    "[a-z]": 26,
    "[A-Z]": 26,
    r"[\W_]": 33,
    r"[^\x00-\x7F]": 100,
}
# Fixed cost of guessing a pattern's start and kind.
_BITS_PER_PATTERN = 2.0


class Pattern(NamedTuple):
    """A guessable substring and its cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """An attacker model based on a word list ranked in guessing order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        ranked_words = reversed(list(enumerate(words, 1)))
        self._words = {
            word.translate(_LEET_TRANSLATION): (rank, word)
            for rank, word in ranked_words
        }
        self._prefixes = {
            word[:length] for word in self._words for length in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the cost in bits and the pattern kinds of the minimum-cost segmentation of ``value``."""
        length = len(value)
        char_bits = bits_per_character(value)
        brute_force = (
            Pattern("random", start, start + 1, char_bits) for start in range(length)
        )
        # Dynamic programming state per prefix: the minimum cost, and the start and kind of its last segment.
        min_costs = array("d", [0] + [math.inf] * length)
        starts = array("l", [0]) * (length + 1)
        last_kinds = [""] * (length + 1)
        for kind, start, end, bits in heapq.merge(
            brute_force, self.patterns(value), key=lambda pattern: pattern.start
        ):
            if min_costs[start] + bits < min_costs[end]:
                min_costs[end], starts[end], last_kinds[end] = (
                    min_costs[start] + bits,
                    start,
                    kind,
                )
        kinds, end = [], length
        while end:
            if last_kinds[end] != "random" or kinds[-1:] != ["random"]:
                kinds.append(last_kinds[end])
            end = starts[end]
        return min_costs[length], kinds[::-1]

    def patterns(self, value: str) -> Iterator[Pattern]:
        """Yield all words, dates, repeats, keyboard walks and sequences in ``value``, ordered by start position."""
        date_matchers = (
            _find_dates(value, *date_pattern) for date_pattern in _DATE_PATTERNS
        )
        matchers = (
            self._dictionary(value),
            *date_matchers,
            self._repeats(value),
            _find_keyboard_walks(value),
            _find_sequences(value),
        )
        for match in heapq.merge(*matchers, key=lambda pattern: pattern.start):
            yield match._replace(bits=match.bits + _BITS_PER_PATTERN)

    def _dictionary(self, value: str) -> Iterator[Pattern]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self._prefixes:
                if entry := self._words.get(normalized[start:end]):
                    (rank, word), token = entry, value[start:end]
                    variation_bits = (
                        1
                        if token == word.upper()
                        else sum(a != b for a, b in zip(token, word))
                    )
                    yield Pattern("word", start, end, math.log2(rank) + variation_bits)
                end += 1

    def _repeats(self, value: str) -> Iterator[Pattern]:
        for match in _REPEAT_PATTERN.finditer(value):
            if len(match[0]) > 2:
                n_repeats = len(match[0]) // len(match[1])
                yield Pattern(
                    "repeat",
                    *match.span(),
                    self.cheapest(match[1])[0] + math.log2(n_repeats),
                )


def bits_per_character(value: str) -> float:
    """Return the brute-force cost in bits per character, based on the character classes in ``value``."""
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdigit():
        return 4.0
    return math.log2(
        sum(
            size
            for char_class, size in _ALPHABET_SIZES.items()
            if re.search(char_class, value)
        )
        or 1
    )


def _find_dates(value: str, regex: re.Pattern, bits: float) -> Iterator[Pattern]:
    for match in regex.finditer(value):
        yield Pattern("date", *match.span(1), bits)


def _find_runs(steps: Iterable, key: Callable) -> Iterator[tuple[int, list]]:
    """Yield ``(start, run)`` for each run of at least two consecutive steps with the same truthy key."""
    start = 0
    for value, run in groupby(steps, key):
        run = list(run)
        if value and len(run) >= 2:
            yield start, run
        start += len(run)


def _find_keyboard_walks(value: str) -> Iterator[Pattern]:
    """Yield runs of adjacent keys. The cost covers the first key, the length and each straight segment's direction."""

    def get_direction(a: str, b: str) -> tuple[int, bool] | None:
        if (
            a in _KEY_POSITIONS
            and b in _KEY_POSITIONS
            and _KEY_POSITIONS[a] != _KEY_POSITIONS[b]
        ):
            row_delta, col_delta = (
                dst - src for src, dst in zip(_KEY_POSITIONS[a], _KEY_POSITIONS[b])
            )
            return (
                (row_delta, col_delta > 0)
                if abs(row_delta) <= 1 and abs(col_delta) <= 1
                else None
            )
        return None

    for start, run in _find_runs(map(get_direction, value, value[1:]), bool):
        n_segments = sum(1 for _ in groupby(run))
        yield Pattern(
            "walk",
            start,
            start + len(run) + 1,
            math.log2(len(_KEY_POSITIONS) * len(run)) + n_segments * math.log2(6),
        )


def _find_sequences(value: str) -> Iterator[Pattern]:
    steps = (ord(b) - ord(a) for a, b in zip(value, value[1:]))
    for start, run in _find_runs(steps, lambda step: step if abs(step) == 1 else 0):
        yield Pattern(
            "sequence", start, start + len(run) + 1, math.log2(2 * 26 * len(run))
        )
