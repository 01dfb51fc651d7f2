"""Batches of texts as flat NumPy arrays. `bounds[i]:bounds[i + 1]` is the segment for text `i`."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The 64-bit hash and byte length of each whitespace-delimited word in a batch."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class ValueCounts(NamedTuple):
    """Each text's distinct values in ascending order, with their counts."""

    values: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_reduce(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one double, such as its sum or maximum. Empty segments return 0."""
    is_nonempty = np.diff(bounds) > 0
    result = np.zeros(len(is_nonempty))
    result[is_nonempty] = operation.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer (Steele et al. 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word."""
    data, bounds = byte_view(texts)
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    # Read words in 8-byte chunks; the left shift discards bytes read past the end of a word.
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * segment_positions(n_chunks)
    remaining_bytes = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        np.repeat(starts, n_chunks) + chunk_offsets
    ]
    chunks <<= 8 * (8 - np.minimum(remaining_bytes, 8))
    prefix_sums = np.concatenate(
        (
            np.zeros(1, np.uint64),
            np.cumsum(splitmix64(chunks + remaining_bytes * _HASH_MULTIPLIER)),
        )
    )
    return Words(
        np.diff(prefix_sums[sizes_to_offsets(n_chunks)]),
        lengths,
        np.searchsorted(starts, bounds),
    )


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of all `size`-word shingles. A shorter text is a single shingle."""
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], size - 1), 0)
    hashes = padded[: len(padded) - size + 1].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    text_starts = words.bounds[:-1] + (size - 1) * np.arange(len(n_words))
    return splitmix64(
        hashes[np.repeat(text_starts, n_shingles) + segment_positions(n_shingles)]
    ), sizes_to_offsets(n_shingles)


def segment_value_counts(values: np.ndarray, bounds: np.ndarray) -> ValueCounts:
    """Count the occurrences of each distinct value within each segment."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return ValueCounts(
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )
