"""Batch text tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trialtide.llm.runtime import slice_by_bytes
from trialtide.llm.text_arrays import binary_array, sizes_to_offsets, byte_view

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_ENCODE_BATCH_BYTES = 1 << 16
_MAX_CACHE_BYTES = 80 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and never merges tokens across it. Each
    distinct word is then encoded only once, which is several times faster and gives the same ids.
    With `keeps_space`, each word instead retains its leading whitespace, as in byte-level BPE.
    """

    definition: str
    end_id: int
    by_word: bool = False
    keeps_space: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
        keeps_space: bool = False,
    ) -> Vocabulary:
        """Load a tokenizer file from `folder` (default `$TOKENIZER_DIR`), on the driver only."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word, keeps_space)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 ids plus `end_id`, treating null as empty."""
        encoder = _get_encoder(self.definition)
        texts = texts.fill_null("")
        split_words = (
            _split_before_space if self.keeps_space else pc.ascii_split_whitespace
        )
        if self.by_word:
            ids, offsets = encoder.word_by_word(split_words(texts))
        else:
            ids, offsets = encoder.text_by_text(texts)
        terminated_ids = np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self.end_id
        )
        return binary_array(terminated_ids, offsets + np.arange(len(offsets)))


class _Encoder:
    """A tokenizer with a size-limited word cache that is reused across a worker's tasks."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._seen: list[pa.RecordBatch] = []

    def text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(self._id_lists(texts))

    def word_by_word(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = _flatten(self._recall(words.dictionary).take(words.indices))
        return (
            ids,
            word_offsets[sizes_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each distinct word, encoding only the cache misses."""
        if sum(batch.nbytes for batch in self._seen) > _MAX_CACHE_BYTES:
            self._seen.clear()
        cache = pa.Table.from_batches(
            self._seen, pa.schema({"word": words.type, "ids": _ID_LIST_TYPE})
        )
        word_indices = pc.index_in(cache["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._id_lists(new_words)
        self._seen.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        id_lists = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return id_lists.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        id_batches = []
        for batch in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_batches)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _flatten(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), sizes_to_offsets(
        id_lists.value_lengths().to_numpy()
    )


def _split_before_space(texts: pa.Array) -> pa.ListArray:
    """Split before each space or line feed, unless the previous character may be whitespace."""
    data, offsets = byte_view(texts)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last_byte, penultimate_byte = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2)
    )
    may_follow_space = (last_byte <= ord(" ")) | (
        (last_byte > 0x7F) & np.isin(penultimate_byte, _WHITESPACE_PENULTIMATE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~may_follow_space]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = binary_array(data, word_offsets).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)
