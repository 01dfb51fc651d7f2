"""Document fingerprints from closed syncmers (Edgar 2021).

A k-mer (`k` consecutive characters) is an anchor if its minimum-hash s-mer is at its start or end.
Selection is context-independent, so a passage has the same anchors in every text that contains it,
and any window of `2k - s - 1` characters contains at least one. A fingerprint stores the hashes and
positions of a text's anchors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from trialtide.llm.runtime import prepare_workers, make_text_udf
from trialtide.llm.text_arrays import sizes_to_offsets

_ENTRY_TYPE = np.dtype("<u8")
_HALF_BITS = np.uint64(32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)
_MATCH_TYPE = pa.struct({"likeness": pa.float64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths in code points. Anchor density is about `2 / (k - s + 1)`."""

    k: int = 32
    s: int = 8


def fingerprint(text: Column | str, scheme: SyncmerConfig = SyncmerConfig()) -> Column:
    """Return a binary fingerprint: text length, then each anchor's hash and position, sorted by hash.

    Each entry is a little-endian 64-bit integer, with the anchor's hash in the upper 32 bits. A text
    too short to contain an anchor is treated as a single anchor. Null is treated as empty, long
    texts are not truncated, and identical texts have identical fingerprints. An s-mer that ties for
    the minimum hash qualifies. Empty input produces no fingerprints.
    """
    return make_text_udf(
        partial(fingerprint_texts, scheme=scheme), "binary", _SLICE_BYTES
    )(text)


def match_fingerprints(
    left: Column | str, right: Column | str, scheme: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return a struct of two fingerprints' `likeness` and shared `spans`, or null if either is null.

    Anchors with equal hashes are matched in position order. `likeness` is the Jaccard similarity of
    the anchors, so it is 1 for identical texts. Overlapping matches with the same relative offset
    are merged into a span with a `start` in the left text, `other_start` in the right, and `length`.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf(
        "likeness double, spans array<struct<start: long, other_start: long, length: long>>"
    )
    def match(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [a and b and match_pair(a, b, scheme) for a, b in pairs], _MATCH_TYPE
        )

    return match(left, right)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint32(15))


def _reduce_sliding_windows(
    combine: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered range in each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def substring_hashes(code_points: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash for each window of `length` code points."""
    return _mix_hashes(
        _reduce_sliding_windows(
            lambda left, right: _mix_hashes(left) + right,
            _mix_hashes(code_points),
            length,
        )
    )


def fingerprint_texts(
    texts: pa.Array, scheme: SyncmerConfig = SyncmerConfig()
) -> pa.Array:
    """Compute a batch's fingerprints in one pass over its concatenated texts."""
    strings = texts.fill_null("").to_pylist()
    bounds = sizes_to_offsets([len(text) for text in strings])
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    smer_hashes = substring_hashes(code_points, scheme.s)
    last_smer_offset = scheme.k - scheme.s
    min_hashes = _reduce_sliding_windows(np.minimum, smer_hashes, last_smer_offset + 1)
    starts = np.flatnonzero(
        np.minimum(smer_hashes[: len(min_hashes)], smer_hashes[last_smer_offset:])
        == min_hashes
    )
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    is_in_bounds = starts + scheme.k <= bounds[text_indices + 1]
    starts = starts[is_in_bounds]
    text_indices = text_indices[is_in_bounds]
    hashes = smer_hashes[starts + last_smer_offset]
    for shift in range(0, last_smer_offset, scheme.s):
        hashes = _mix_hashes(hashes) + smer_hashes[starts + shift]
    entries = (hashes.astype(_ENTRY_TYPE) << _HALF_BITS) | (
        starts - bounds[text_indices]
    ).astype(_ENTRY_TYPE)

    fingerprints = []
    for text, (start, stop) in zip(
        strings, pairwise(np.searchsorted(starts, bounds).tolist())
    ):
        anchors = np.sort(entries[start:stop])
        if not len(anchors):
            anchors = np.array([crc32(text.encode()) << 32], _ENTRY_TYPE)
        fingerprints.append(
            len(text).to_bytes(_ENTRY_TYPE.itemsize, "little") + anchors.tobytes()
        )
    return pa.array(fingerprints, pa.binary())


def decode_fingerprint(packed: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Decode a fingerprint into the text length, anchor hashes and anchor positions."""
    fields = np.frombuffer(packed, "<u4").astype(np.int64)
    return int(fields[0]), fields[3::2], fields[2::2]


def match_pair(
    left: bytes, right: bytes, scheme: SyncmerConfig = SyncmerConfig()
) -> dict:
    """Compute the `match_fingerprints` result for a single pair of fingerprints."""
    left_length, left_hashes, left_positions = decode_fingerprint(left)
    _, right_hashes, right_positions = decode_fingerprint(right)
    occurrence = np.arange(len(left_hashes)) - left_hashes.searchsorted(left_hashes)
    right_indices = right_hashes.searchsorted(left_hashes) + occurrence
    is_match = (right_indices < len(right_hashes)) & (
        right_hashes.take(right_indices, mode="clip") == left_hashes
    )
    starts = left_positions[is_match]
    if not len(starts):
        return {"likeness": 0.0, "spans": []}
    shifts = right_positions[right_indices[is_match]] - starts
    order = np.lexsort((starts, shifts))
    starts, shifts = starts[order], shifts[order]
    split_indices = (
        np.flatnonzero(
            (shifts[1:] != shifts[:-1]) | (starts[1:] - starts[:-1] > scheme.k)
        )
        + 1
    )
    spans = []
    for start_index, stop_index in pairwise([0, *split_indices.tolist(), len(starts)]):
        start = int(starts[start_index])
        stop = min(int(starts[stop_index - 1]) + scheme.k, left_length)
        spans.append((start, start + int(shifts[start_index]), stop - start))
    similarity = len(starts) / (len(left_hashes) + len(right_hashes) - len(starts))
    return {"likeness": similarity, "spans": sorted(spans)}
