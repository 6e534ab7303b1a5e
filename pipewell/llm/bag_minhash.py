"""Bags of word shingles and their BagMinHash signatures (Ertl, "BagMinHash", KDD 2018).

A shingle's weight is its count. Each unit of weight has its own rate-1 Poisson process, whose points are assigned
to random signature components, and each component keeps its earliest point. Two signatures therefore match in a
component with probability sum(min counts) / sum(max counts), the weighted Jaccard similarity.

The processes form a tree of weight ranges: (0, 1], (1, 2], (2, 4], (4, 8] and so on, each bisected recursively.
A range is represented by the earliest point of its units, and is pruned as soon as that point is later than every
component of the signature. The cost is therefore logarithmic in a shingle's count rather than linear.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pipewell.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    TokenizedTexts,
    flag_run_starts,
    mix64,
    counts_to_offsets,
    expand_ranges,
)

_FINGERPRINT_MASK = np.uint64(0xFFFFFFFF)
_NO_POINT = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_POINTS_PER_STEP = 1 << 15
_MAX_POINTS_PER_PROCESS = 256


class ShingleBags(NamedTuple):
    """The distinct shingles and their counts for a batch of texts, ordered by text."""

    size: int
    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray

    def digests(self, salt: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        terms = mix64(self.shingle + np.uint64(salt)) * self.count.astype(np.uint64)
        return np.add.reduceat(terms, np.flatnonzero(flag_run_starts(self.text))).view(
            np.int64
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and elements of sets with one element per occurrence, preserving bag intersection sizes."""
        occurrence = expand_ranges(np.zeros_like(self.count), self.count).view(
            np.uint64
        )
        elements = np.repeat(self.shingle, self.count) + occurrence * GOLDEN_GAMMA
        return counts_to_offsets(self.count)[
            np.searchsorted(self.text, np.arange(self.size + 1))
        ], elements.view(np.int64)


def build_shingle_bags(
    texts: pa.Array, shingle_size: int, hasher: SpanHasher
) -> ShingleBags:
    """Count shingles of ``shingle_size`` lower-cased words. Shorter texts form one shingle (raw bytes if no words)."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    num_shingles = np.maximum(words.counts - shingle_size + 1, 1)
    text_indices = np.repeat(np.arange(len(texts)), num_shingles)
    starts = expand_ranges(words.offsets[:-1], num_shingles)
    word_hashes = hasher.spans(words.data, words.starts, words.ends + 1)
    shingles = hasher.spans(
        word_hashes,
        starts,
        starts + np.minimum(words.counts, shingle_size)[text_indices],
    )
    offsets = counts_to_offsets(num_shingles).tolist()
    for text_index in np.flatnonzero(words.counts == 0):
        shingles[offsets[text_index]] = int.from_bytes(
            hashlib.md5(texts[text_index].as_buffer()).digest()[:8], "little"
        )
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(flag_run_starts(text_indices, shingles))
    return ShingleBags(
        len(texts),
        text_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


class _Processes(NamedTuple):
    """Poisson processes over ``width`` units, at their first point. The weight spans the first ``covered`` units."""

    text: np.ndarray
    time: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    covered: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


class _Signatures:
    """Signature accumulator. Entries hold a point's time in the high 32 bits, so the minimum is the earliest point."""

    def __init__(self, num_texts: int, signature_size: int):
        self._size = signature_size
        self.entries = np.full((num_texts, signature_size), _NO_POINT)

    def offer(
        self, text_indices: np.ndarray, times: np.ndarray, draws: np.ndarray
    ) -> None:
        fingerprints = draws & _FINGERPRINT_MASK
        components = (fingerprints * np.uint64(self._size) >> np.uint64(32)).view(
            np.int64
        )
        candidates = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            | fingerprints
        )
        np.minimum.at(
            self.entries.ravel(),
            (text_indices * self._size + components).ravel(),
            candidates.ravel(),
        )

    def in_time(self, text_indices: np.ndarray, times: np.ndarray) -> np.ndarray:
        max_times = (
            (self.entries.max(axis=1) >> np.uint64(32))
            .astype(np.uint32)
            .view(np.float32)
        )
        return times.astype(np.float32) <= max_times[text_indices]


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return one signature per bag, holding a 32-bit fingerprint of the earliest point in each component."""
    signatures = _Signatures(bags.size, signature_size)
    processes, unit_processes = _init_processes(bags), []
    while len(processes.text):
        unit_processes.append([field[processes.width == 1] for field in processes[:3]])
        processes = processes.where(processes.width > 1)
        fully_covered = processes.where(processes.covered >= processes.width)
        signatures.offer(
            fully_covered.text, fully_covered.time, mix64(fully_covered.seed)
        )
        processes = _split_processes(
            processes.where(signatures.in_time(processes.text, processes.time))
        )
    _simulate_unit_processes(signatures, *map(np.concatenate, zip(*unit_processes)))
    return signatures.entries & _FINGERPRINT_MASK


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band together with its band number."""
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for component in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + component)
    return keys.view(np.int64)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> np.uint64(32)).view(np.int64) + 0.5) / 2.0**32)


def _init_processes(bags: ShingleBags) -> _Processes:
    processes, lower_bound = [], 0
    text_indices, shingles, counts = bags.text, bags.shingle, bags.count
    while len(text_indices):
        width = max(lower_bound, 1)
        seeds = mix64(shingles + np.uint64(lower_bound))
        processes.append(
            _Processes(
                text_indices,
                _to_exponential(mix64(seeds)) / width,
                seeds,
                np.full(len(text_indices), width),
                counts - lower_bound,
            )
        )
        lower_bound += width
        text_indices, shingles, counts = [
            field[counts > lower_bound] for field in (text_indices, shingles, counts)
        ]
    return _Processes(*map(np.concatenate, zip(*processes)))


def _split_processes(parents: _Processes) -> _Processes:
    """Bisect each weight range and return the halves that the weight at least partly covers.

    A random bit decides which half inherits the parent's first point. The other half restarts from that time, which
    is exact because a Poisson process is memoryless.
    """
    width = parents.width // 2
    new_seeds = mix64(parents.seed ^ width.view(np.uint64))
    upper_inherits = (new_seeds & np.uint64(1)).view(np.int64)
    inherited = parents._replace(
        width=width, covered=parents.covered - width * upper_inherits
    )
    new_times = parents.time + _to_exponential(mix64(new_seeds)) / width
    restarted = _Processes(
        parents.text,
        new_times,
        new_seeds,
        width,
        parents.covered - width * (1 - upper_inherits),
    )
    children = _Processes(*map(np.concatenate, zip(inherited, restarted)))
    return children.where(children.covered > 0)


def _simulate_unit_processes(
    signatures: _Signatures,
    text_indices: np.ndarray,
    times: np.ndarray,
    seeds: np.ndarray,
) -> None:
    """Update the signatures from unit-width processes, drawing more points per process as fewer remain active."""
    while len(text_indices):
        num_points = min(
            max(_POINTS_PER_STEP // len(text_indices), 1), _MAX_POINTS_PER_PROCESS
        )
        point_seeds = (
            seeds + np.arange(num_points + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        draws = mix64(point_seeds)
        point_times = np.vstack([times, _to_exponential(draws[1:])])
        for step in range(num_points):
            point_times[step + 1] += point_times[step]
        signatures.offer(text_indices, point_times[:-1], draws[:-1])
        active = np.flatnonzero(signatures.in_time(text_indices, point_times[-1]))
        text_indices = text_indices[active]
        times = point_times[-1][active]
        seeds = point_seeds[-1][active]
