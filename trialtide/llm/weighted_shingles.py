"""TF-IDF weighted word shingles and their signatures, using improved consistent weighted sampling.

Document frequencies are computed over the whole corpus without exploding to one row per shingle
and document. Documents are hash-partitioned into chunks. Each chunk pre-aggregates its shingle
counts and packs them by hash range; each range sums the partial counts and returns the totals in
request order. A shingle that occurs in every document therefore costs one entry per chunk, and no
shingle table is broadcast.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from trialtide.llm import text_arrays
from trialtide.llm.runtime import prepare_workers, slice_by_bytes
from trialtide.llm.text_arrays import (
    ValueCounts,
    binary_array,
    sizes_to_offsets,
    byte_view,
    splitmix64,
)

SHINGLE_TYPE = np.dtype("<u8")
WEIGHT_TYPE = np.dtype("<f4")

_TAG_TYPE = np.dtype("<u4")
_COUNT_TYPE = np.dtype("<f4")
_HALF_WORD_BITS = np.uint64(32)
_POOL_SIZE = 1 << 18
_SHINGLE_BATCH_SIZE = 512
_WEIGHTED_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "weight": pa.float64(),
        "size": pa.int64(),
        "rarity": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SketchConfig:
    """Settings for shingle size, similarity threshold, LSH banding and per-task chunk size.

    With 24 bands of 6 samples, two documents with similarity 0.8 share at least one band with
    probability 0.9993.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    band_samples: int = 6
    seed: int = 0
    chunk_bytes: int = 6 << 20


def inverse_document_frequency(frequency: np.ndarray, n_documents: int) -> np.ndarray:
    """Return `1 + log_N(N / df)`: 1 for a shingle in all N documents, 2 for a shingle in only one.

    Duplicating a text lowers the weight of exactly the shingles its copies share. With a fixed log
    base, a heavily duplicated text would no longer be similar to its own near-duplicates.
    """
    return 1 + np.log(n_documents / frequency) / np.log(max(n_documents, 2))


@lru_cache(maxsize=1)
def _generate_variates(n_samples: int, seed: int) -> tuple[np.ndarray, ...]:
    """Return sliding windows over random pools of r, beta and ln(c) - r * (1 - beta).

    Each shingle's hash selects its window.
    """
    rng = np.random.default_rng(seed)
    r, c = rng.gamma(2.0, size=(2, _POOL_SIZE + n_samples - 1))
    beta = rng.random(len(r))
    pools = r, beta, np.log(c) - r * (1 - beta)
    return tuple(
        sliding_window_view(pool.astype(np.float32), n_samples) for pool in pools
    )


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute a set's signature using improved consistent weighted sampling (Ioffe 2010).

    Each sample is a hash. The probability that two sets agree on a sample equals their weighted
    Jaccard similarity.
    """
    min_ln_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    sample_indices = np.arange(n_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        window_indices = (shingles[batch] % np.uint64(_POOL_SIZE)).astype(np.intp)
        r, beta, ln_a = (
            pool[window_indices] for pool in _generate_variates(n_samples, seed)
        )
        steps = np.log(weights[batch])[:, None] / r
        steps += beta
        r *= np.floor(steps, out=steps)
        ln_a -= r
        min_indices = ln_a.argmin(axis=0)
        batch_samples = shingles[batch][min_indices] + steps[
            min_indices, sample_indices
        ].astype(np.int64).view(np.uint64)
        samples = np.where(
            ln_a[min_indices, sample_indices] < min_ln_a, batch_samples, samples
        )
        min_ln_a = np.minimum(min_ln_a, ln_a[min_indices, sample_indices])
    return samples


def compute_band_keys(
    shingles: np.ndarray, weights: np.ndarray, config: SketchConfig
) -> np.ndarray:
    """Return one 64-bit key per LSH band, salted by position so different bands do not collide."""
    n_samples = config.n_bands * config.band_samples
    samples = compute_weighted_minhash(shingles, weights, n_samples, config.seed)
    salted_hashes = splitmix64(
        splitmix64(samples) + np.arange(n_samples, dtype=np.uint64)
    )
    return salted_hashes.reshape(config.n_bands, -1).sum(axis=1).view(np.int64)


def build_weighted_sets(texts: DataFrame, config: SketchConfig) -> DataFrame:
    """Compute a shingle `digest` and matching features for each row of `id` and `text`.

    The features are the document's total `weight`, mean IDF (`rarity`) and LSH `bands`, plus the
    count (`size`), hashes (`shingles`) and `weights` of the shingles it shares with other
    documents. They are null if the shared weight is too low for any match to reach the threshold.

    Within a hash range, shingles are counted by 32 bits of their hash, so collisions inflate the
    document frequency of about one shingle in 10,000. Matching uses all 64 bits.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    n_documents, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_ranges = max(1, ceil(2 * (n_bytes or 0) / config.chunk_bytes))
    n_chunks = max(n_ranges // 2, spark.sparkContext.defaultParallelism)
    chunk_id = pmod(xxhash64("id", "text"), lit(n_chunks))
    chunks = texts.withColumn("chunk", chunk_id).groupBy("chunk")
    partial_counts = chunks.applyInArrow(
        lambda chunk: _count_chunk(chunk, config, n_ranges),
        "asker long, range long, tags binary, counts binary",
    )
    global_counts = partial_counts.groupBy("range").applyInArrow(
        _sum_range_frequencies, "asker long, range long, frequencies binary"
    )
    return chunks.cogroup(global_counts.groupBy("asker")).applyInArrow(
        lambda chunk, totals: _compute_chunk_weights(
            chunk, totals, config, n_ranges, n_documents
        ),
        f"id {texts.schema['id'].dataType.simpleString()}, digest binary, weight double, "
        "size long, rarity double, shingles binary, weights binary, bands array<long>",
    )


def _count_shingles(chunk: pa.Table, config: SketchConfig) -> ValueCounts:
    batch_results = []
    for texts in slice_by_bytes(chunk["text"].combine_chunks()):
        words = text_arrays.split_words(pc.utf8_lower(texts))
        shingles = text_arrays.shingle_hashes(words, config.shingle_words)
        values, counts, offsets = text_arrays.segment_value_counts(*shingles)
        batch_results.append((values, counts.astype(WEIGHT_TYPE), np.diff(offsets)))
    values, counts, sizes = map(np.concatenate, zip(*batch_results))
    return ValueCounts(values, counts, sizes_to_offsets(sizes))


def _counter_keys(shingles: np.ndarray, n_ranges: int) -> np.ndarray:
    """Pack each shingle's hash range into the high 32 bits and its tag into the low 32 bits."""
    ranges = ((shingles >> _HALF_WORD_BITS) * np.uint64(n_ranges)) >> _HALF_WORD_BITS
    return (ranges << _HALF_WORD_BITS) | shingles.astype(_TAG_TYPE)


def _count_chunk(chunk: pa.Table, config: SketchConfig, n_ranges: int) -> pa.Table:
    keys = _counter_keys(_count_shingles(chunk, config).values, n_ranges)
    keys, counts = np.unique(keys, return_counts=True)
    ranges, sizes = np.unique(
        (keys >> _HALF_WORD_BITS).astype(np.int64), return_counts=True
    )
    return pa.table(
        {
            "asker": np.full(len(ranges), chunk["chunk"][0].as_py()),
            "range": ranges,
            "tags": binary_array(keys.astype(_TAG_TYPE), sizes_to_offsets(sizes)),
            "counts": binary_array(counts.astype(_COUNT_TYPE), sizes_to_offsets(sizes)),
        }
    )


def _sum_range_frequencies(asked: pa.Table) -> pa.Table:
    tags, offsets = byte_view(asked["tags"].combine_chunks())
    counts = byte_view(asked["counts"].combine_chunks())[0].view(_COUNT_TYPE)
    tag_indices = pa.array(tags.view(_TAG_TYPE)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(tag_indices, counts).astype(_COUNT_TYPE)[tag_indices]
    frequencies = binary_array(totals, offsets // _TAG_TYPE.itemsize)
    return asked.select(["asker", "range"]).append_column("frequencies", frequencies)


def _compute_chunk_weights(
    chunk: pa.Table,
    global_counts: pa.Table,
    config: SketchConfig,
    n_ranges: int,
    n_documents: int,
) -> pa.Table:
    shingles, counts, offsets = _count_shingles(chunk, config)
    totals = byte_view(global_counts.sort_by("range")["frequencies"].combine_chunks())[
        0
    ]
    key_indices = np.unique(_counter_keys(shingles, n_ranges), return_inverse=True)[1]
    frequencies = totals.view(_COUNT_TYPE)[key_indices]
    weights = (counts * inverse_document_frequency(frequencies, n_documents)).astype(
        WEIGHT_TYPE
    )
    is_shared = frequencies > 1
    total_weights = text_arrays.segment_reduce(np.add, weights, offsets).tolist()
    shared_weights = text_arrays.segment_reduce(
        np.add, weights * is_shared, offsets
    ).tolist()
    rows = []
    for (start, stop), total_weight, shared_weight in zip(
        pairwise(offsets.tolist()), total_weights, shared_weights
    ):
        doc_slice = slice(start, stop)
        row = {
            "digest": xxhash.xxh3_128_digest(
                shingles[doc_slice].tobytes() + counts[doc_slice].tobytes()
            )
        }
        if total_weight and shared_weight / total_weight >= config.threshold:
            shared_indices = start + np.flatnonzero(is_shared[doc_slice])
            row |= {
                "weight": total_weight,
                "size": len(shared_indices),
                "rarity": total_weight / counts[doc_slice].sum(dtype=np.float64),
                "shingles": shingles[shared_indices].tobytes(),
                "weights": weights[shared_indices].tobytes(),
                "bands": compute_band_keys(
                    shingles[doc_slice], weights[doc_slice], config
                ),
            }
        rows.append(row)
    return pa.Table.from_pylist(rows, _WEIGHTED_SET_SCHEMA).add_column(
        0, "id", chunk["id"]
    )
