"""Encode a corpus as bit-packed token ids, and read it back in full or by document.

A dataset is a directory of ``.bin`` shards plus a Parquet table, ``index``. Each shard has a header of ``MAGIC`` and
one byte for the bits per id, followed by blocks of whole documents in the ``bit_packing`` format. The index has one
row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``, ``block_offset`` (in bytes) and
``position`` (token offset within the block).

Tasks write shards through PyArrow filesystems: a shared mount, HDFS, S3 or GCS. Each task attempt uses a unique file
name, and only the attempt that Spark commits is indexed, so a lost executor leaves at most an orphaned file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pipewell.llm.arrays import flag_run_starts, slice_batches
from pipewell.llm.bit_packing import GROUP_SIZE, pack, unpack
from pipewell.llm.encoding import Encoder
from pipewell.llm.frames import (
    DOC_ID,
    TEXT,
    broadcast_with_code,
    stage_with_shuffle_cleanup,
)
from pipewell.operators.aggregates import summarize
from pipewell.session import get_shuffle_partitions
from pipewell.sources.filesystem import Folder
from pipewell.sources.scratch import release_staged

MAGIC = b"TOKBITS"

_BLOCK_TEXT_BYTES = 2 << 20


def write_tokens(docs: DataFrame, path: str, encoder: Encoder) -> DataFrame:
    """Write token ids in ascending ``doc_id`` order to a new or empty directory, and return the index.

    Null or empty text encodes to just the end token. Texts are never truncated and rows are not deduplicated.
    Null ``doc_id`` values sort first, and ties are ordered by text. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    uri = folder.uri()
    encoder_bc = broadcast_with_code(spark, encoder)
    sorted_docs = (
        docs.selectExpr(DOC_ID, TEXT)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "doc_id long, n_tokens long, file string, block_offset long, position long, shard int, in_shard long"
    staged_index = stage_with_shuffle_cleanup(
        sorted_docs.mapInArrow(
            lambda batches: _write_shard(batches, uri, encoder_bc.value), schema
        )
    )
    # The unpartitioned window is cheap because there is only one row per task.
    shard_offsets = summarize(
        staged_index, ["shard"], "sum(n_tokens) AS total"
    ).selectExpr("shard", "sum(total) OVER (ORDER BY shard) - total AS before")
    index = staged_index.join(shard_offsets, "shard").selectExpr(
        "doc_id",
        "before + in_shard AS start",
        "n_tokens",
        "file",
        "block_offset",
        "position",
    )
    index.write.parquet(f"{path}/index")
    release_staged(staged_index)
    return spark.read.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, index: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes).

    Pass a filtered ``index`` to read only those documents.
    """
    uri = Folder(spark, path).uri()

    def read_partition(batches):
        for batch in batches:
            file_codes = batch["file"].dictionary_encode().indices.to_numpy()
            boundaries = [
                *np.flatnonzero(
                    flag_run_starts(file_codes, batch["block_offset"].to_numpy())
                ),
                len(batch),
            ]
            for rows in (
                batch[low:high] for low, high in zip(boundaries, boundaries[1:])
            ):
                starts, counts = (
                    rows["position"].to_numpy(),
                    rows["n_tokens"].to_numpy(),
                )
                filename, offset, first_pos = (
                    rows[col][0].as_py() for col in ("file", "block_offset", "position")
                )
                ids = read_ids(
                    f"{uri}/{filename}",
                    offset,
                    first_pos,
                    int(starts[-1] + counts[-1]) - first_pos,
                )
                buffers = [
                    ids[start : start + count].tobytes()
                    for start, count in zip(starts - first_pos, counts)
                ]
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", pa.array(buffers, pa.binary())
                )

    index = spark.read.parquet(f"{path}/index") if index is None else index
    # An explicit partition count prevents AQE coalescing: index rows are small, but the blocks they refer to are not.
    blocks = index.repartition(get_shuffle_partitions(spark), "file", "block_offset")
    blocks = blocks.sortWithinPartitions("file", "block_offset", "position")
    return blocks.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_ids(
    shard_uri: str, block_offset: int, position: int, count: int
) -> np.ndarray:
    """Read ``count`` consecutive token ids from a block, fetching only their byte range. Does not require Spark."""
    filesystem, path = _resolve_filesystem(shard_uri)
    with filesystem.open_input_file(path) as shard:
        header = shard.read_at(len(MAGIC) + 1, 0)
        if header[:-1] != MAGIC:
            raise ValueError(f"{shard_uri} is not a token shard.")
        bits, (group, group_offset) = header[-1], divmod(position, GROUP_SIZE)
        packed = shard.read_at(
            -(-(group_offset + count) // GROUP_SIZE) * bits, block_offset + group * bits
        )
    ids = unpack(packed, bits)[group_offset : group_offset + count]
    if len(ids) < count:
        raise ValueError(f"{shard_uri} is cut short.")
    return ids


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    blocks = slice_batches(batches, _BLOCK_TEXT_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.bin"
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{filename}") as shard:
        block_offset, token_offset = shard.write(MAGIC + bytes([encoder.bits])), 0
        for block in chain([first_block], blocks):
            ids, offsets = encoder.encode(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(filename, len(block)),
                    "block_offset": np.full(len(block), block_offset),
                    "position": offsets[:-1],
                    "shard": np.full(len(block), partition_id, np.int32),
                    "in_shard": token_offset + offsets[:-1],
                }
            )
            block_offset += shard.write(pack(ids, encoder.bits))
            token_offset += len(ids)
