"""Packed token IDs round-trip and match the tokenizer output exactly."""

import multiprocessing
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from pipewell.llm import encoding
from pipewell.llm.bit_packing import get_bit_width, pack, unpack
from pipewell.llm.encoding import Encoder
from pipewell.llm.token_files import read_ids, read_tokens, write_tokens
from pipewell.session import build_session
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text

EDGE_PIECES = [*" \x01\t\n\x0b\x1c\x85\xa0\u0301Σ'", "'s", "<|endoftext|>"]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoders():
    return [
        Encoder(tokenizer_file("word_bpe_49k.json"), 2, by_word)
        for by_word in (True, False)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_bytes_match_single_little_endian_integer(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    ).astype(np.uint32)
    packed = pack(ids, bits)
    assert packed == sum(
        int(value) << i * bits for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [
        get_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_PIECES) | st.text()).map("".join)))
def test_word_cache_does_not_change_token_ids(encoders, texts):
    cached, uncached = (
        [part.tolist() for part in encoder.encode(pa.array(texts, pa.string()))]
        for encoder in encoders
    )
    assert cached == uncached


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 0)
    for texts in (
        pa.array([make_random_text(seed, 500), make_random_text(1, 500)])
        for seed in range(3)
    ):
        assert np.array_equal(*(encoder.encode(texts)[0] for encoder in encoders))


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_token_files_round_trip_all_rows_in_order(
    spark, configure, tmp_path, name, end_id, by_word
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (doc_id * 37 % 50, make_random_text(doc_id, doc_id)) for doc_id in range(50)
    ] + make_edge_case_rows()
    path = str(tmp_path / "token files")
    index_df = write_tokens(
        make_documents_df(spark, rows),
        path,
        Encoder(tokenizer_file(name), end_id, by_word),
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)

    def read_sorted_rows(entries_df):
        token_rows = read_tokens(spark, path, entries_df).collect()
        return sorted(
            ((*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows),
            key=lambda row: row[1],
        )

    assert read_sorted_rows(None) == expected
    assert read_sorted_rows(index_df.where("start % 3 = 0")) == [
        row for row in expected if row[1] % 3 == 0
    ]
    entry = index_df.where("doc_id = 903").first()
    token_slice = read_ids(
        f"{path}/{entry.file}", entry.block_offset, entry.position + 1_001, 5
    )
    assert (
        token_slice.tolist()
        == next(row[3] for row in expected if row[0] == 903)[1_001:1_006]
    )


def write_with_dying_workers(rows, path):
    """Write token files with task retries enabled. Each task's first attempt crashes after opening its shard."""

    class CrashingEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().encode(texts)

    spark_conf = {
        "spark.master": "local[2, 3]",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with build_session("dying-workers", spark_conf) as spark:
        write_tokens(
            make_documents_df(spark, rows),
            path,
            CrashingEncoder(tokenizer_file("word_bpe_49k.json"), 2),
        )


def test_ignores_shards_from_failed_task_attempts(spark, tmp_path, encoders):
    texts = [make_random_text(doc_id, 20) for doc_id in range(60)]
    args = list(enumerate(texts)), str(tmp_path)
    process = multiprocessing.get_context("spawn").Process(
        target=write_with_dying_workers, args=args, daemon=True
    )
    process.start()
    process.join(300)
    assert process.exitcode == 0 and len(list(tmp_path.glob("*.bin"))) == 6
    actual = read_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids, offsets = encoders[1].encode(pa.array(texts))
    assert [row.start for row in actual] == offsets[:-1].tolist()
    assert b"".join(row.ids for row in actual) == ids.astype("<u4").tobytes()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, encoders
):
    write_tokens(make_documents_df(spark, []), str(tmp_path), encoders[0])
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, []), str(tmp_path), encoders[0])
