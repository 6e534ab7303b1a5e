"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each benchmark item is split into sliding windows, represented as sets of word shingles and their offsets. A document
span matches a window if it contains a threshold fraction of that set. Any match must include one of the window's
first few shingles under any fixed ordering, so only that prefix is indexed, ordered by ascending corpus frequency.
A prefix hit determines the candidate window's position. Candidates are pruned by length and position filters, and
the remainder are verified word by word.

The benchmark is broadcast in size-bounded blocks, so the corpus is never shuffled for this join. Each block requires
two corpus scans: one to count shingle frequencies and one to join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from pipewell.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    split_ranges_by_size,
    build_list_array,
    merge_span_lists,
    slice_batches,
    build_span_lists,
    expand_ranges,
)
from pipewell.llm.frames import broadcast_with_code, document_key, map_texts
from pipewell.operators.aggregates import summarize
from pipewell.operators.ordering import with_preceding_aggregates
from pipewell.sources.scratch import stage

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_OVERLAP_TYPE = pa.struct(
    {"n_words": pa.int64(), "spans": _SPANS_TYPE, "item_ids": pa.list_(pa.string())}
)
_VERIFY_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class ContainmentRule:
    """Contamination criteria: a match needs ``threshold`` of the shingles in a window of ``window_words`` words.

    A shorter item forms a single window. The default threshold requires a word-for-word match.
    ``block_bytes`` limits the benchmark text per broadcast; a block may exceed it by up to one item.
    """

    window_words: int = 10
    shingle_words: int = 3
    threshold: float = 1.0
    block_bytes: int = 2 << 20


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word ``spans`` and sorted matching ``item_ids``.

    ``benchmark`` requires ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Spans are zero-based, end-exclusive word offsets. Null text has no words, and
    text is never truncated. Items without words never match; items with a null ID match but are not listed.
    Each row of ``docs`` is evaluated independently, including duplicates and null IDs. Empty input returns no rows.
    """
    return _with_overlap(docs, benchmark, rule).selectExpr(
        "bigint(row.doc_id) AS doc_id", "overlap.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows with no ``find_benchmark_overlap`` match, preserving all columns."""
    return (
        _with_overlap(docs, benchmark, rule)
        .where("size(overlap.spans) = 0")
        .select("row.*")
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    keyed_docs = docs.selectExpr("struct(*) AS row", document_key("text"), "text")
    first_block, *remaining_blocks = _split_benchmark(benchmark, rule.block_bytes)

    def match_block(block: DataFrame) -> DataFrame:
        return keyed_docs.withColumn(
            "overlap", _build_probe_column(docs, block.toArrow(), rule)
        )

    if not remaining_blocks:
        return match_block(first_block)
    # The inline() generator blocks predicate pushdown, which would evaluate the join UDF twice.
    block_overlaps = (
        match_block(block).selectExpr("doc", "inline(array(overlap))")
        for block in remaining_blocks
    )
    matches = reduce(
        DataFrame.union, (stage(df.where("size(spans) > 0")) for df in block_overlaps)
    )
    doc_matches = summarize(
        matches,
        ["doc"],
        *(f"flatten(collect_set({name})) AS {name}" for name in ("spans", "item_ids")),
    )

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_spans(spans: pa.Array) -> pa.Array:
        return merge_span_lists(spans)

    overlap = struct(
        "overlap.n_words",
        merge_spans(expr("concat(overlap.spans, coalesce(spans, array()))")).alias(
            "spans"
        ),
        expr(
            "sort_array(array_union(overlap.item_ids, coalesce(item_ids, array()))) AS item_ids"
        ),
    )
    return (
        match_block(first_block)
        .join(doc_matches, "doc", "left")
        .select("row", overlap.alias("overlap"))
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0)"
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).where("text <> ''")
    (total_bytes,) = summarize(items, [], f"coalesce(sum({size_expr}), 0)").first()
    if total_bytes <= block_bytes:
        return [items]
    items_with_offsets = stage(
        with_preceding_aggregates(
            items.distinct(), [], ["item_id", "text"], before=("sum", size_expr)
        )
    )
    block_ids = (
        items_with_offsets.selectExpr(f"before div {block_bytes}").distinct().collect()
    )
    return [
        items_with_offsets.where(f"before div {block_bytes} = {block_id}").drop(
            "before"
        )
        for (block_id,) in block_ids
    ]


def _build_probe_column(
    docs: DataFrame, items: pa.Table, rule: ContainmentRule
) -> Column:
    """Count the block's shingles across the corpus, index the rarest, and return a column that probes the index."""
    windows = _Windows(items, rule)
    windows_bc = broadcast_with_code(docs.sparkSession, windows)

    def count_shingles(batches):
        counts = np.zeros(len(windows_bc.value.shingles), np.int64)
        for batch in slice_batches(batches):
            codes = TokenizedTexts(batch["text"]).positions_in(
                windows_bc.value.vocabulary
            )
            np.add.at(counts, windows_bc.value.find_shingles(codes)[1], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.selectExpr("string(text) AS text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    total_counts = summarize(partial_counts, ["shingle"], "sum(n) AS n").toArrow()
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[total_counts["shingle"].to_numpy()] = total_counts["n"].to_numpy()
    index_bc = broadcast_with_code(
        docs.sparkSession, _PrefixIndex(windows, frequencies)
    )
    windows_bc.destroy()
    return map_texts(lambda texts: index_bc.value.overlap(texts), _OVERLAP_TYPE)


def _compute_shingle_keys(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        keys = (keys + (codes[starts + offset] + 1).astype(np.uint64)) * GOLDEN_GAMMA
    return keys


class _Windows:
    """A benchmark block's distinct windows, stored as rows of word codes padded with -1, and their shingles."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = TokenizedTexts(items["text"].combine_chunks())
        encoded_words = words.strings().dictionary_encode()
        self.rule = rule
        self.vocabulary = encoded_words.dictionary
        self.item_ids = encoded_ids.dictionary

        lengths = np.minimum(words.counts, rule.window_words)
        windows_per_item = (words.counts - lengths + 1) * (lengths > 0)
        item_idx = np.repeat(np.arange(len(items)), windows_per_item)
        columns = np.arange(rule.window_words)
        codes = np.append(encoded_words.indices.to_numpy(), np.int32(-1))
        codes = codes.take(
            expand_ranges(words.offsets[:-1], windows_per_item)[:, None] + columns,
            mode="clip",
        )
        codes[columns >= lengths[item_idx, None]] = -1
        self.codes, window_idx = np.unique(codes, axis=0, return_inverse=True)
        self.lengths = (self.codes >= 0).sum(axis=1)
        self.widths = np.minimum(self.lengths, rule.shingle_words)
        self.sizes = self.lengths - self.widths + 1
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_idx]
        self.items = _Postings(
            window_idx[item_codes >= 0], len(self.codes), item_codes[item_codes >= 0]
        )

        self.window = np.repeat(np.arange(len(self.codes), dtype=np.int32), self.sizes)
        self.offset = expand_ranges(np.zeros_like(self.sizes), self.sizes).astype(
            np.int32
        )
        keys = np.empty(len(self.window), np.uint64)
        self._shingle_widths = np.unique(self.widths).tolist()
        for width in self._shingle_widths:
            width_mask = self.widths[self.window] == width
            starts = (
                self.window[width_mask] * rule.window_words + self.offset[width_mask]
            )
            keys[width_mask] = _compute_shingle_keys(self.codes.ravel(), starts, width)
        self.shingles, shingle_idx = np.unique(keys, return_inverse=True)
        self.shingle = shingle_idx.astype(np.int32)

    def find_shingles(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and indices of the block's shingles found in a sequence of word codes."""
        unknown_cumsum = np.concatenate(([0], np.cumsum(codes < 0)))
        matches = [(unknown_cumsum[:0], unknown_cumsum[:0])]
        for width in self._shingle_widths:
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            keys = _compute_shingle_keys(codes, starts, width)
            shingle_idx = np.searchsorted(self.shingles, keys)
            is_match = self.shingles.take(shingle_idx, mode="clip") == keys
            matches.append((starts[is_match], shingle_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))


class _Postings:
    """An inverted index mapping each of ``n_keys`` integer keys to its values."""

    def __init__(self, keys: np.ndarray, n_keys: int, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self._offsets = np.searchsorted(keys[order], np.arange(n_keys + 1))
        self._values = values[order]

    def join(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``keys`` paired with their matching values, in size-bounded batches."""
        counts = self._offsets[keys + 1] - self._offsets[keys]
        for start, end in split_ranges_by_size(counts, _VERIFY_BATCH_SIZE):
            entries = expand_ranges(self._offsets[keys[start:end]], counts[start:end])
            yield np.repeat(np.arange(start, end), counts[start:end]), self._values[
                entries
            ]


class _PrefixIndex:
    """An index of windows by their k + 1 rarest shingles, where a match may be missing at most k shingles."""

    def __init__(self, windows: _Windows, frequencies: np.ndarray):
        self._windows = windows
        self._needed = np.maximum(
            np.ceil(windows.sizes * windows.rule.threshold - 1e-9), 1
        )
        rarest_first = np.lexsort(
            (windows.shingle, frequencies[windows.shingle], windows.window)
        )
        prefix = rarest_first[
            windows.offset <= (windows.sizes - self._needed)[windows.window]
        ]
        self._prefixes = _Postings(
            windows.shingle[prefix], len(windows.shingles), prefix
        )

    def overlap(self, texts: pa.Array) -> pa.Array:
        windows = self._windows
        words = TokenizedTexts(texts)
        text_idx, starts, window_idx = self._occurrences(words)
        n_items = max(len(windows.item_ids), 1)
        pairs = np.empty(0, np.int64)
        for match_idx, item_codes in windows.items.join(window_idx):
            pairs = np.union1d(pairs, text_idx[match_idx] * n_items + item_codes)
        offsets = np.searchsorted(pairs // n_items, np.arange(len(texts) + 1))
        item_ids = build_list_array(offsets, windows.item_ids.take(pairs % n_items))
        spans = build_span_lists(
            len(texts), text_idx, starts, starts + windows.lengths[window_idx]
        )
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids], _OVERLAP_TYPE.names
        )

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        windows = self._windows
        codes = words.positions_in(windows.vocabulary)
        positions, shingles = windows.find_shingles(codes)
        matches = [(positions[:0],) * 3]
        for probe_idx, entry_idx in self._prefixes.join(shingles):
            text_idx = words.text_of(positions[probe_idx])
            window_idx = windows.window[entry_idx]
            starts = (
                positions[probe_idx]
                - windows.offset[entry_idx]
                - words.offsets[text_idx]
            )
            max_starts = words.counts[text_idx] - windows.lengths[window_idx]
            # Apply the position filter on both sides, which implies the length filter (max_starts >= 0).
            in_bounds = (starts >= 0) & (starts <= max_starts)
            text_idx = text_idx[in_bounds]
            starts = starts[in_bounds]
            window_idx = window_idx[in_bounds]
            is_match = (
                self._shared_shingles(
                    codes, words.offsets[text_idx] + starts, window_idx
                )
                >= self._needed[window_idx]
            )
            matches.append((text_idx[is_match], starts[is_match], window_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _shared_shingles(
        self, codes: np.ndarray, starts: np.ndarray, window_idx: np.ndarray
    ) -> np.ndarray:
        run_lengths = np.zeros(len(window_idx), np.int64)
        shared_counts = np.zeros(len(window_idx), np.int64)
        for offset, expected in enumerate(self._windows.codes[window_idx].T):
            run_lengths = (run_lengths + 1) * (
                (codes.take(starts + offset, mode="clip") == expected) & (expected >= 0)
            )
            shared_counts += run_lengths >= self._windows.widths[window_idx]
        return shared_counts
