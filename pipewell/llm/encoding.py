"""Turn a task's texts into token ids with the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pipewell.llm.arrays import (
    NON_BLANK,
    SpanHasher,
    TokenizedTexts,
    concat_bytes,
    counts_to_offsets,
    expand_ranges,
)
from pipewell.llm.bit_packing import get_bit_width

_REMEMBERED_BYTES = 80 << 20
_TEXT_BATCH_SIZE = 64
_WORD_BATCH_SIZE = 200
_WORD_SEPARATOR = " \x01 "


class Encoder:
    """A file of the ``tokenizers`` library, and the id that ends each document.

    Pass ``by_word`` if the tokenizer drops white space and never joins text across it. Each worker then remembers
    the ids of the words that it has seen, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._loaded: Tokenizer | None = None
        self._memory = _WordCache()
        self.bits = get_bit_width(
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and their offsets."""
        ids, offsets = (
            self._encode_words(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # A task has one core, and the library's own threads would only take those of other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = []
        for low in range(0, len(texts), _TEXT_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                texts[low : low + _TEXT_BATCH_SIZE], add_special_tokens=False
            )
            each += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(each), np.uint32), counts_to_offsets(
            np.fromiter(map(len, each), np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, NON_BLANK)
        encoded = words.strings().dictionary_encode()
        ids, starts, lengths = self._memory.look_up(
            encoded.dictionary, self._encode_new
        )
        word = encoded.indices.to_numpy()
        return (
            ids[expand_ranges(starts[word], lengths[word])],
            counts_to_offsets(lengths[word])[words.offsets],
        )

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A call costs more than a word, so many go in one text with marks between, unless they hold the mark's id."""
        groups = (
            words[low : low + _WORD_BATCH_SIZE]
            for low in range(0, len(words), _WORD_BATCH_SIZE)
        )
        ids, _ = self._encode_whole(
            [_WORD_SEPARATOR.join([*group, ""]) for group in groups]
        )
        mark, _ = self._encode_whole([_WORD_SEPARATOR])
        ends = np.flatnonzero(np.isin(ids, mark))
        if len(mark) != 1 or len(ends) != len(words):
            return self._encode_whole(words)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))


class _WordCache:
    """The ids of the first words seen, which include the frequent ones. A word is found by hash and then compared."""

    def __init__(self):
        self._hasher = SpanHasher()
        self._hashes = np.zeros(1, np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(2, np.int64)

    def look_up(
        self, words: pa.Array, encode: Callable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and the start and length in it of each of some distinct words."""
        data, edges = concat_bytes(words, b" ")
        hashes = self._hasher.spans(data, edges[:-1], edges[1:])
        by_hash = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[by_hash])
        entries = np.empty(len(words), np.int32)
        entries[by_hash] = self._entries.take(places, mode="clip")
        is_new = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[by_hash]
        new = by_hash[is_new]

        new_ids, new_offsets = encode(
            words.take(new).to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.append(self._ids, new_ids)
        offsets = np.append(self._offsets, len(self._ids) + new_offsets[1:])
        entries[new] = len(self._words) + np.arange(len(new))
        if (
            sum(
                part.nbytes
                for part in (ids, offsets, self._words, self._hashes, self._entries)
            )
            < _REMEMBERED_BYTES
        ):
            self._ids, self._offsets, self._words = (
                ids,
                offsets,
                pa.concat_arrays([self._words, words.take(new)]),
            )
            self._hashes = np.insert(self._hashes, places[is_new], hashes[new])
            self._entries = np.insert(self._entries, places[is_new], entries[new])
        return ids, offsets[entries], offsets[entries + 1] - offsets[entries]
