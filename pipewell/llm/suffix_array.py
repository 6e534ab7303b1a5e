"""Enhanced suffix array over one task's partition of the corpus, with longest common prefix (LCP) interval traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pipewell.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    concat_bytes,
    sliding_minimum,
)

# This byte never occurs in valid UTF-8.
_TERMINATOR = 0xFF
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << (56 - 8 * extra)) for extra in range(8)], np.uint64
)
_BYTE_STEPS = np.array([1 << (8 * byte) for byte in range(8)], np.uint64)
_COMPARE_BATCH_SIZE = 1 << 18
_HEAD_BYTES = 16


class Repeats(NamedTuple):
    """Maximal repeats. Repeat ``i`` has ``length[i]`` bytes and occurs at ``positions[low[i]:high[i]]``."""

    positions: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Generalized suffix array and LCP array over multiple byte strings."""

    def __init__(self, strings: pa.Array):
        self.data, self.offsets = concat_bytes(strings, bytes([_TERMINATOR]))
        ends = np.repeat((self.offsets[1:] - 1).astype(np.int32), np.diff(self.offsets))
        self._remaining = ends - np.arange(len(ends), dtype=np.int32)
        padded = np.append(self.data, np.zeros(7, np.uint8))
        self._words = (
            np.ndarray(len(ends), ">u8", padded, strides=(1,))
            & _PREFIX_MASKS[np.minimum(self._remaining, 7)]
        )
        self.order = self._sort()
        preceding_bytes = self.data[self.order - 1]
        self._left_differs = flag_run_starts(preceding_bytes) | (
            preceding_bytes == _TERMINATOR
        )
        self.common = self._common_prefixes()

    def maximal_repeats(self, min_length: int) -> Repeats:
        """Return repeats of at least ``min_length`` bytes that cannot be extended without losing an occurrence.

        Every LCP interval is right-maximal. A stack-based, bottom-up traversal of the nested intervals reports
        those that are also left-maximal, meaning their suffixes are not all preceded by the same byte.
        """
        positions, lcp, left_differs = self._diverse_intervals(min_length)
        repeats, stack, last_diff_idx = [], [(0, 0)], 0
        for idx, (depth, differs) in enumerate(
            zip([*lcp.tolist(), 0], [*left_differs.tolist(), False])
        ):
            low = idx - 1
            while depth < stack[-1][0]:
                length, low = stack.pop()
                if last_diff_idx > low:
                    repeats += length, low, idx
            if depth > stack[-1][0]:
                stack.append((depth, low))
            if differs:
                last_diff_idx = idx
        return Repeats(positions, *np.array(repeats, np.int64).reshape(-1, 3).T)

    def longest_repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of ``maximal_repeats`` and the length of the longest repeat at each.

        A suffix's longest repeat is its innermost enclosing LCP interval that contains a suffix with a different
        preceding byte. Its depth is the minimum LCP between the two suffixes, so one scan in each direction finds
        it without enumerating the intervals.
        """
        positions, lcp, left_differs = self._diverse_intervals(min_length)
        forward_min = _running_minimum(lcp, left_differs)
        backward_min = _running_minimum(
            np.roll(lcp, -1)[::-1], np.roll(left_differs, -1)[::-1]
        )[::-1]
        longest = np.maximum(forward_min, backward_min)
        return positions[longest > 0], longest[longest > 0]

    def distinct_windows(self, length: int) -> np.ndarray:
        """Return the first position of each distinct substring of ``length`` bytes."""
        first_positions = np.minimum.reduceat(
            self.order, np.flatnonzero(self.common < length)
        )
        return first_positions[self._remaining[first_positions] >= length]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its string index and its offset within that string."""
        string_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return string_indices, positions - self.offsets[string_indices]

    def _diverse_intervals(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, LCP and preceding-byte change flag of each suffix that may start a maximal repeat."""
        meets_min_length = self.common >= min_length
        interval_ids = np.cumsum(~meets_min_length)
        is_left_diverse = np.zeros(interval_ids[-1] + 1, bool)
        is_left_diverse[interval_ids[meets_min_length & self._left_differs]] = True
        # If an outermost interval is not left-diverse, none of its nested intervals is.
        indices = np.flatnonzero(is_left_diverse[interval_ids])
        return (
            self.order[indices],
            self.common[indices] * meets_min_length[indices],
            self._left_differs[indices],
        )

    def _sort(self) -> np.ndarray:
        """Sort suffixes by their first ``_HEAD_BYTES`` bytes, breaking ties by the rank of their landmark suffix.

        Only the landmark (minimizer) suffixes need prefix doubling.
        """
        positions = np.arange(len(self._words))
        ends = self.offsets[1:] - 1
        word_order = np.argsort(self._words)
        word_ranks = _compute_ranks(word_order, self._words[word_order])
        head_ranks = _compute_ranks(
            *_sort_pairs(
                word_ranks, word_ranks[positions + np.minimum(self._remaining, 8)]
            )
        )
        head_ranks[ends] += np.arange(len(ends))

        landmarks = positions + self._steps_to_landmarks()
        is_landmark = np.zeros(len(positions), bool)
        is_landmark[landmarks] = True
        sampled = np.flatnonzero(is_landmark)
        successors = (np.cumsum(is_landmark) - 1)[landmarks]
        return _sort_pairs(
            head_ranks,
            _rank_chains(head_ranks[sampled], successors[sampled])[successors],
        )[0]

    def _steps_to_landmarks(self) -> np.ndarray:
        """Return the distance from each suffix to its landmark.

        The landmark is the 3-byte minimizer within the suffix's first ``_HEAD_BYTES`` bytes, or the end of the
        string if the suffix is shorter than that.
        """
        hashes = ((self._words >> np.uint64(40)) * GOLDEN_GAMMA).view(np.int64)
        positions = np.arange(len(hashes))
        packed = np.append(
            hashes >> 32 << 32 | positions, np.zeros(_HEAD_BYTES - 3, np.int64)
        )
        minimizer_positions = sliding_minimum(packed[1:], _HEAD_BYTES - 3) & 0xFFFFFFFF
        return np.where(
            self._remaining < _HEAD_BYTES,
            self._remaining,
            minimizer_positions - positions,
        )

    def _common_prefixes(self) -> np.ndarray:
        """Compute the LCP array, comparing bytes only for irreducible entries.

        If adjacent suffixes have the same preceding byte, their LCP is one less than that of the suffixes
        starting one byte earlier.
        """
        irreducible = np.flatnonzero(self._left_differs)[1:]
        suffix_starts = self.order[irreducible]
        positions = np.arange(len(self.order), dtype=np.int32)
        match_ends = positions.copy()
        match_ends[suffix_starts] += self._match_lengths(
            self.order[irreducible - 1], suffix_starts
        )
        return (np.maximum.accumulate(match_ends) - positions)[self.order]

    def _match_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limit = np.minimum(self._remaining[a], self._remaining[b])
        lengths = np.zeros(len(a), np.int32)
        active = np.arange(len(a))
        width = 1
        while len(active):
            offsets = lengths[active, None] + 8 * np.arange(width, dtype=np.int32)
            diff = self._words.take(a[active, None] + offsets, mode="clip")
            diff ^= self._words.take(b[active, None] + offsets, mode="clip")
            mismatch_idx = (diff != 0).argmax(axis=1)
            first_diff = diff[np.arange(len(active)), mismatch_idx]
            equal_bytes = (
                8 * mismatch_idx
                + 8
                - np.searchsorted(_BYTE_STEPS, first_diff, side="right")
            )
            lengths[active] += np.where(first_diff == 0, 8 * width, equal_bytes)
            active = active[(first_diff == 0) & (lengths[active] < limit[active])]
            width = max(1, min(2 * width, _COMPARE_BATCH_SIZE // max(len(active), 1)))
        return np.minimum(lengths, limit)


def _sort_pairs(
    primary: np.ndarray, secondary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rank pairs and return the sort order and the sorted composite keys."""
    bits = len(primary).bit_length()
    keys = primary << bits | secondary
    if 3 * bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << bits | np.arange(len(keys)))
    return packed & ((1 << bits) - 1), packed >> bits


def _compute_ranks(order: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(flag_run_starts(sorted_keys)) - 1
    return ranks


def _rank_chains(symbols: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Rank chains by prefix doubling, re-sorting only ties. Chains must end in unique terminal symbols."""
    chains = np.argsort(symbols)
    keys = symbols[chains]
    slots = np.arange(len(chains))
    ranks = np.empty(len(chains), np.int64)
    while True:
        is_run_start = flag_run_starts(keys)
        ranks[chains] = active_ranks = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        if not len(tied):
            return ranks
        slots, chains = slots[tied], chains[tied]
        keys = active_ranks[tied] << 32 | ranks[successors[chains]]
        key_order = np.argsort(keys, kind="stable")
        chains = chains[key_order]
        keys = keys[key_order]
        successors = successors[successors]


def _running_minimum(values: np.ndarray, reset_flags: np.ndarray) -> np.ndarray:
    segment_offsets = np.cumsum(reset_flags, dtype=np.int64) << 32
    return np.minimum.accumulate(values - segment_offsets) + segment_offsets
