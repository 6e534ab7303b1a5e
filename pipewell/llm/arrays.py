"""NumPy views of Arrow batches, so that tasks handle many texts at once instead of word by word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = 0x20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Byte translations that turn every separator into a space. The first also lower-cases A-Z.
ALPHANUMERIC = bytes(
    b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256)
).lower()
NON_BLANK = bytes(SPACE if 0x09 <= b <= 0x0D else b for b in range(256))

_ROW_OVERHEAD = 256


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into consecutive ranges of at most ``limit`` in total. A larger item is a range of its own."""
    ends, low = np.cumsum(sizes, dtype=np.int64), 0
    while low < len(ends):
        high = max(
            low + 1,
            int(np.searchsorted(ends, ends[low] - sizes[low] + limit, side="right")),
        )
        yield low, high
        low = high


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in bytes; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, which bounds a task's working memory."""
    for batch in batches:
        for low, high in split_ranges_by_size(
            byte_lengths(batch["text"]) + _ROW_OVERHEAD, limit
        ):
            yield batch.slice(low, high - low)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + count - 1``, one after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    differs = np.zeros(len(columns[0]), dtype=bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach = reach + step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """An Arrow list column that gives row ``i`` the values from ``offsets[i]`` to ``offsets[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_span_lists(
    size: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """For each of ``size`` rows, the maximal runs that its spans cover."""
    base = rows.astype(np.int64) << 32
    starts, ends = merge_spans(base + starts, base + ends)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return build_list_array(np.searchsorted(starts >> 32, np.arange(size + 1)), spans)


def merge_span_lists(spans: pa.ListArray) -> pa.ListArray:
    """``merge_spans`` for each row of a list column. Null is the empty list."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return build_span_lists(len(spans), rows, starts, ends)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each ``data[start:end]`` as a binary value."""
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, each followed by the terminator, and their offsets. Null is empty."""
    ended = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = counts_to_offsets(byte_lengths(ended))
    return np.frombuffer(ended.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


class SpanHasher:
    """Polynomial hashes of any spans of a sequence, from one running sum. It keeps its powers between calls."""

    def __init__(self, base: int = 0xD1342543DE82EF95):
        self._base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(values) * 9 // 8 + 1, base, np.uint64))
                for base in (self._base, pow(self._base, -1, 1 << 64))
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=sums[1:])
        return np.cumsum(sums, out=sums)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """A hash of each ``values[start:end]``."""
        sums = self._sums(values)
        return mix64((sums[ends] - sums[starts]) * self._inverse_powers[starts])

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """A hash of each run of ``width`` values. Only its high bits are well mixed."""
        sums = self._sums(values)
        hashes = sums[width:] - sums[:-width]
        hashes *= self._inverse_powers[: len(hashes)]
        hashes *= GOLDEN_GAMMA
        return hashes


class TokenizedTexts:
    """The words of many texts, as positions in one array of translated bytes."""

    def __init__(self, texts: pa.Array, translation: bytes = ALPHANUMERIC):
        self.raw, self.text_offsets = concat_bytes(texts, b"\n")
        self.data = np.frombuffer(self.raw.tobytes().translate(translation), np.uint8)
        self._inside = self.data != SPACE
        self._edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """All words, text after text."""
        if not len(self._edges):
            return pa.array([], pa.large_string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Each word's index in the vocabulary, or -1."""
        return (
            pc.index_in(self.strings(), vocabulary.cast(pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The index of the text that holds each of these words."""
        return np.searchsorted(self.offsets, words, side="right") - 1

    def spaced(self) -> pa.Array:
        """Each text as its words alone, with one space after each."""
        kept = self._inside.copy()
        kept[self.ends] = True
        offsets = counts_to_offsets(self.ends - self.starts + 1)[self.offsets]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[kept])]
        return pa.Array.from_buffers(pa.large_string(), len(self.counts), buffers)
