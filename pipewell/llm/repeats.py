"""Find and remove repeated substrings across a corpus using distributed suffix arrays.

A single suffix array cannot span a cluster, so all occurrences of a substring are shuffled to the same task:

1. Each window of ``min_length`` bytes has an anchor (a minimizer): the minimum hash of its shorter substrings.
   Identical windows have the same anchor, as do dozens of adjacent windows, which collapse into one narrow row.
2. Anchors that occur only once cannot be part of a repeat and are dropped. Every other anchor gets a partition key,
   ``home``, derived from one of its locations. Consecutive windows with the same key form a region, and only
   regions are shuffled by that key.
3. Each task builds a suffix array over complete key groups and scans it for maximal repeats.
4. Skewed keys, flagged as ``crowded``, are salted into shards. Each shard finds its local repeats and emits each
   distinct window once. Longer anchors prune most of these, leaving few candidates for cross-shard repeats.

The input requires ``doc_id`` and ``text``. Positions are 0-based UTF-8 byte offsets, and ends are exclusive.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pipewell.llm.arrays import (
    SpanHasher,
    byte_lengths,
    flag_run_starts,
    split_ranges_by_size,
    concat_bytes,
    merge_span_lists,
    merge_spans,
    slice_batches,
    sliding_minimum,
    expand_ranges,
    substrings,
)
from pipewell.llm.frames import (
    DOC_ID,
    TEXT,
    document_key,
    with_group_aggregates,
    stage_with_shuffle_cleanup,
)
from pipewell.llm.suffix_array import SuffixArray
from pipewell.operators.aggregates import summarize
from pipewell.session import get_shuffle_partitions
from pipewell.sources.scratch import release_staged, scratch_scope

MIN_LENGTH = 200
SHARD_BYTES = 1 << 20

# Regions are split at block boundaries, so that a very large document is spread over many partition keys.
_BLOCK_BYTES = 1 << 16
# Small enough to fit in the CPU cache.
_WORK_BYTES = 1 << 17
_DOC_KEY_DDL = "doc struct<id: long, content: int>"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all occurrences of any substring of at least ``min_length`` bytes that is repeated in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` spans, ``kept`` bytes, and those bytes decoded as ``text``,
    with U+FFFD replacing any partially removed character. Occurrences may overlap or be in the same document.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as repeats of each other and
    are all returned. Ids may be null or duplicated. Empty input gives an empty result. ``shard_bytes`` does not
    affect the result.
    """

    def find_repeated_spans(batches):
        for regions in _rebatch_by_shard(batches):
            regions, duplicate_spans = _deduplicate_regions(regions)
            index = SuffixArray(regions["bytes"])
            positions, lengths = index.longest_repeats(min_length)
            for repeated_spans in (
                duplicate_spans,
                _to_document_spans(
                    regions, index, *merge_spans(positions, positions + lengths)
                ),
            ):
                yield repeated_spans.append_column(
                    "bytes", pa.nulls(len(repeated_spans), pa.binary())
                )
            is_skewed = regions["crowded"].to_numpy(zero_copy_only=False)
            if is_skewed.any():
                windows = index.distinct_windows(min_length).astype(np.int64)
                windows = windows[is_skewed[index.locate(windows)[0]]]
                starts, ends = merge_spans(windows, windows + 1)
                ends += min_length - 1
                yield _to_document_spans(regions, index, starts, ends).append_column(
                    "bytes", substrings(index.data, starts, ends)
                )

    with scratch_scope() as retain:
        regions = _repartition_by_shard(
            _find_candidate_regions(docs, min_length, shard_bytes)
        )
        shard_results = stage_with_shuffle_cleanup(
            regions.mapInArrow(
                find_repeated_spans,
                f"{_DOC_KEY_DDL}, start long, end long, bytes binary",
            )
        )
        spans, cross_shard_candidates = shard_results.where("bytes IS NULL").drop(
            "bytes"
        ), shard_results.where("bytes IS NOT NULL")
        if not cross_shard_candidates.isEmpty():
            spans = spans.unionByName(
                _find_cross_shard_windows(cross_shard_candidates, min_length)
            )
        spans = retain(
            stage_with_shuffle_cleanup(
                summarize(spans, ["doc"], "collect_set(struct(start, end)) AS spans")
            )
        )
    docs_with_spans = (
        docs.selectExpr(document_key("text"), DOC_ID, TEXT)
        .join(spans, "doc", "left")
        .drop("doc")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return docs_with_spans.mapInArrow(_remove_spans, schema).selectExpr(
        "*", "make_valid_utf8(string(kept)) AS text"
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_id``, ``length``, ``doc_id`` and ``start``.

    A repeat that contains a more frequent substring may be reported as that substring plus the fragments on either
    side. Every group lists all its occurrences, and together they cover the spans that ``remove_repeats`` removes.
    Nulls, duplicates and other edge cases are handled as in ``remove_repeats``.
    """

    def find_occurrences(batches):
        for regions in _rebatch_by_shard(batches):
            index = SuffixArray(regions["bytes"])
            repeats = index.maximal_repeats(min_length)
            counts = repeats.high - repeats.low
            for chunk_start, chunk_end in split_ranges_by_size(counts, _WORK_BYTES):
                interval_starts, lengths = (
                    repeats.low[chunk_start:chunk_end],
                    repeats.length[chunk_start:chunk_end],
                )
                strings = (
                    index.data[start : start + size]
                    for start, size in zip(repeats.positions[interval_starts], lengths)
                )
                digests = [hashlib.md5(string).digest() for string in strings]
                repeat_indices = np.repeat(
                    np.arange(chunk_end - chunk_start), counts[chunk_start:chunk_end]
                )
                starts = repeats.positions[
                    expand_ranges(interval_starts, counts[chunk_start:chunk_end])
                ]
                occurrences = _to_document_spans(
                    regions, index, starts, starts + lengths[repeat_indices]
                )
                yield occurrences.append_column(
                    "digest", pa.array(digests, pa.binary()).take(repeat_indices)
                )

    regions = _find_candidate_regions(docs, min_length, shard_bytes)
    unskewed_occurrences = _repartition_by_shard(
        regions.where("NOT crowded")
    ).mapInArrow(
        find_occurrences, f"{_DOC_KEY_DDL}, start long, end long, digest binary"
    )
    skewed_windows = with_group_aggregates(
        _windows(regions.where("crowded"), min_length),
        ["digest"],
        "count(*) AS n",
        having="n > 1",
    )
    occurrences = _merge_repeat_fragments(
        stage_with_shuffle_cleanup(
            unskewed_occurrences.unionByName(skewed_windows.drop("n")).distinct()
        )
    )
    return occurrences.join(
        docs.selectExpr(document_key("text"), DOC_ID), "doc"
    ).selectExpr("lower(hex(digest)) AS repeat_id", "length", "doc_id", "start")


def _merge_repeat_fragments(occurrences: DataFrame) -> DataFrame:
    """Merge fragments of a repeat that was split across partition keys or shards.

    Fragments are merged if they overlap and their occurrences have the same relative offsets.
    """
    with_first_occurrence = with_group_aggregates(
        occurrences, ["digest"], "min(struct(doc, start, end)) AS first"
    )
    layout_expr = (
        "struct(first.doc, bit_xor(xxhash64(doc, start - first.start))) AS layout"
    )
    fragments = summarize(
        with_first_occurrence, ["first"], "min(digest) AS digest", layout_expr
    ).select("first.*", "digest", "layout")
    # Each layout belongs to a single document, which bounds the size of the window partitions.
    window_template = "OVER (PARTITION BY layout ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    with_start_flags = fragments.selectExpr(
        "*", f"start > max(end) {window_template.format('1 PRECEDING')} AS opens"
    )
    merged_repeats = summarize(
        with_start_flags.selectExpr(
            "*", f"count_if(opens) {window_template.format('CURRENT ROW')} AS chain"
        ),
        ["layout", "chain"],
        "min_by(digest, struct(start, end)) AS digest",
        "max(end) - min(start) AS length",
    )
    return occurrences.join(
        stage_with_shuffle_cleanup(merged_repeats.select("digest", "length")), "digest"
    )


def _find_candidate_regions(
    docs: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return regions that may repeat, as ``doc``, ``start``, ``bytes``, ``shard`` and the skew flag ``crowded``."""
    texts = docs.selectExpr(document_key("text"), TEXT)
    regions = _find_shared_anchor_regions(
        texts, min_length, max(min_length // 3, min(min_length, 8))
    )
    shard_counts = summarize(
        regions, ["home"], f"ceil(sum(length(bytes)) / {shard_bytes}) AS shards"
    )
    return regions.join(
        stage_with_shuffle_cleanup(shard_counts.where("shards > 1")), "home", "left"
    ).selectExpr(
        "doc",
        "start",
        "bytes",
        "xxhash64(home, pmod(xxhash64(doc, start), shards)) AS shard",
        "shards IS NOT NULL AS crowded",
    )


def _find_cross_shard_windows(candidates: DataFrame, min_length: int) -> DataFrame:
    """Return the windows emitted by more than one shard.

    Most other candidates differ from a common passage by only a word or two. An anchor nearly as long as the window
    captures that difference, so they are pruned before exploding to one row per window.
    """
    texts = candidates.selectExpr("struct(doc, start) AS doc", "bytes AS text")
    regions = _find_shared_anchor_regions(
        texts, min_length, min_length - min_length // 10
    )
    windows = _windows(
        regions.selectExpr("doc.doc", "doc.start + start AS start", "bytes"), min_length
    )
    with_shard_counts = windows.selectExpr(
        "*", "count(*) OVER (PARTITION BY digest) AS shards"
    )
    return with_shard_counts.where("shards > 1").select("doc", "start", "end")


def _find_shared_anchor_regions(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return regions of windows whose anchor occurs more than once, as ``doc``, ``start``, ``home`` and ``bytes``."""
    doc_ddl = f"doc {dict(texts.dtypes)['doc']}"
    anchors = stage_with_shuffle_cleanup(
        texts.mapInArrow(
            lambda batches: _compute_anchors(batches, min_length, anchor_length),
            f"{doc_ddl}, start int, windows int, anchor long",
        )
    )
    partition_key_expr = f"min(xxhash64(doc, start div {_BLOCK_BYTES})) AS home"
    shared_anchors = with_group_aggregates(
        anchors, ["anchor"], partition_key_expr, "count(*) AS n", having="n > 1"
    )
    runs = stage_with_shuffle_cleanup(
        summarize(
            shared_anchors,
            ["doc"],
            "sort_array(collect_set(struct(start, windows, home))) AS runs",
        )
    )
    release_staged(anchors)

    # Rows with the same id and text share a result, so two copies are enough to detect the repeat.
    capped_texts = texts.selectExpr(
        "*", "row_number() OVER (PARTITION BY doc ORDER BY doc) AS copy"
    ).where("copy <= 2")
    regions = stage_with_shuffle_cleanup(
        capped_texts.join(runs, "doc").mapInArrow(
            lambda batches: _extract_regions(batches, min_length),
            f"{doc_ddl}, start long, home long, bytes binary",
        )
    )
    release_staged(runs)
    return regions


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor, or two if the anchor recurs within the run."""
    hasher = SpanHasher()
    for batch in slice_batches(batches, limit=_WORK_BYTES):
        batch = batch.filter(byte_lengths(batch["text"]) >= min_length)
        if not len(batch):
            continue
        data, offsets = concat_bytes(batch["text"])
        window_start_limits = offsets[1:] - min_length + 1
        block_starts = [
            np.arange(start, end, _BLOCK_BYTES)
            for start, end in zip(offsets, window_start_limits)
        ]
        boundaries = np.concatenate([window_start_limits, *block_starts])
        for chunk_start in range(0, window_start_limits[-1], _WORK_BYTES):
            hashes = hasher.windows(
                data[chunk_start : chunk_start + _WORK_BYTES + min_length - 1],
                anchor_length,
            )
            min_hashes = sliding_minimum(hashes, min_length - anchor_length + 1)
            is_run_start = flag_run_starts(min_hashes)
            is_run_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(min_hashes))
                ]
                - chunk_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            doc_indices = (
                np.searchsorted(offsets, chunk_start + run_starts, side="right") - 1
            )
            runs = {
                "doc": batch["doc"].take(doc_indices),
                "start": (chunk_start + run_starts - offsets[doc_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(min_hashes)).astype(np.int32),
                "anchor": min_hashes[run_starts].view(np.int64),
            }
            anchor_recurs = np.logical_or.reduceat(
                ~is_run_start & (np.roll(hashes, 1)[: len(min_hashes)] == min_hashes),
                run_starts,
            )
            rows_per_run = (
                chunk_start + run_starts < window_start_limits[doc_indices]
            ) * (1 + anchor_recurs)
            yield pa.record_batch(runs).take(
                np.repeat(np.arange(len(run_starts)), rows_per_run)
            )


def _extract_regions(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = concat_bytes(batch["text"])
        doc_indices = batch["runs"].value_parent_indices().to_numpy()
        starts, window_counts, partition_keys = (
            field.to_numpy().astype(np.int64)
            for field in batch["runs"].flatten().flatten()
        )
        is_region_start = flag_run_starts(
            doc_indices, partition_keys, starts // _BLOCK_BYTES
        )
        is_region_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
        ends = (starts + window_counts)[np.roll(is_region_start, -1)] + min_length - 1
        doc_indices = doc_indices[is_region_start]
        starts = starts[is_region_start]
        content = substrings(
            data, offsets[doc_indices] + starts, offsets[doc_indices] + ends
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "start": starts,
                "home": partition_keys[is_region_start],
                "bytes": content,
            }
        )


def _repartition_by_shard(regions: DataFrame) -> DataFrame:
    # An explicit partition count stops Spark from coalescing: repeated text compresses well but is slow to index.
    return regions.repartition(
        get_shuffle_partitions(regions.sparkSession), "shard"
    ).sortWithinPartitions("shard")


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of a few complete shards.

    Regions with different ``home`` keys have no windows in common, so they can safely share a suffix array.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        shard_starts = np.flatnonzero(flag_run_starts(batch["shard"].to_numpy()))
        for start, end in split_ranges_by_size(
            np.add.reduceat(byte_lengths(batch["bytes"]), shard_starts)[:-1],
            _WORK_BYTES,
        ):
            yield batch[shard_starts[start] : shard_starts[end]]
        pending = [batch[shard_starts[-1] :]]
    yield from pending


def _deduplicate_regions(
    regions: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the regions deduplicated by content, and the spans of all regions that have a duplicate.

    The suffix array needs only one copy of each.
    """
    content_codes = regions["bytes"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_codes, return_index=True, return_counts=True
    )
    duplicates = regions.filter(counts[content_codes] > 1)
    starts = duplicates["start"].to_numpy()
    spans = pa.record_batch(
        {
            "doc": duplicates["doc"],
            "start": starts,
            "end": starts + byte_lengths(duplicates["bytes"]),
        }
    )
    return regions.take(first_indices), spans


def _to_document_spans(
    regions: pa.RecordBatch, index: SuffixArray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert spans in the suffix array's data to document-relative spans."""
    region_indices, offsets = index.locate(starts)
    span_starts = regions["start"].to_numpy()[region_indices] + offsets
    return pa.record_batch(
        {
            "doc": regions["doc"].take(region_indices),
            "start": span_starts,
            "end": span_starts + ends - starts,
        }
    )


def _windows(stretches: DataFrame, length: int) -> DataFrame:
    return stretches.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {length})) AS at"
    ).selectExpr(
        "doc",
        "start + at AS start",
        f"start + at + {length} AS end",
        f"unhex(md5(substring(bytes, at + 1, {length}))) AS digest",
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        removed_spans = merge_span_lists(batch["spans"])
        retained_bytes = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(removed_spans.value_lengths().to_numpy()):
            boundaries = [
                0,
                *(
                    offset
                    for span in removed_spans[row].as_py()
                    for offset in span.values()
                ),
                None,
            ]
            retained_bytes[row] = b"".join(
                retained_bytes[row][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        columns = [
            batch["doc_id"],
            byte_lengths(batch["text"]),
            removed_spans,
            pa.array(retained_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
