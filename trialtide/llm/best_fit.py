"""Best-fit sequence packing that splits only documents longer than the sequence length.

Best fit decreasing (Ding et al. 2024) assigns each piece, longest first, to the smallest gap that
fits it. This implementation matches all pending pieces in parallel, in bulk-synchronous steps:

1. Range-partition pieces and gaps together by descending size.
2. Sweep the rows, pushing gaps onto a stack. Each piece pops the top gap, which is the smallest
   that fits. Ranges are swept independently, starting at the stack depth left by earlier ranges.
3. Pieces competing for the same gap are thus matched by rank: the second gets the next gap up.
4. Subtract the assigned sizes from the gaps and carry unmatched pieces over to the next step.

New sequences are opened only when the pending pieces provably need them. Tasks stay balanced even
when sizes are skewed, and the driver collects only counts per size.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from trialtide.functions.logic import typed_literal
from trialtide.llm.packing import SEQUENCE_LENGTH
from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.llm.text_arrays import (
    binary_array,
    sizes_to_offsets,
    byte_view,
    segment_positions,
)
from trialtide.llm.tokenization import ID_TYPE, Vocabulary

# Pieces are considered small when the largest fits into a sequence at least this many times.
_SMALL_PIECES = 8


class PackingStep(NamedTuple):
    """The plan for one packing step, derived from the piece and gap size histograms.

    A gap that fits the `largest` pending piece several times is split into up to `max_offers`
    offers, so it can accept several pieces in one step. `runs` interleaves the piece count and
    the offer count for each size, starting at 0.
    """

    n_opened: int
    smallest: int
    largest: int
    max_offers: int
    runs: np.ndarray


def plan_step(piece_counts: np.ndarray, gap_counts: np.ndarray) -> PackingStep:
    """Plan a packing step from piece and gap counts indexed by size, from 0 to the capacity.

    A gap fits at most `gap // size` pieces of that size or larger. Any excess pieces need new
    sequences under every possible packing, so opening that many wastes none. Total volume gives
    another lower bound, but using it spreads the largest pieces over too many sequences. It is
    applied only once all pieces are small, when it saves steps and barely affects packing quality.
    """
    capacity = len(gap_counts) - 1
    all_sizes = np.arange(len(gap_counts))
    sizes = np.flatnonzero(piece_counts)
    n_at_least = np.cumsum(piece_counts[::-1])[::-1][sizes]
    n_slots = np.array([gap_counts @ (all_sizes // size) for size in sizes])
    n_opened = max(0, int(np.max(-((n_slots - n_at_least) // (capacity // sizes)))))
    smallest, largest = int(sizes[0]), int(sizes[-1])
    if largest * _SMALL_PIECES <= capacity:
        excess = np.cumsum(((piece_counts - gap_counts) * all_sizes)[::-1]).max()
        n_opened = max(n_opened, ceil(excess / capacity))

    gap_counts = np.where(all_sizes >= smallest, gap_counts, 0)
    gap_counts[capacity] += n_opened
    for max_offers in range(1, capacity // largest + 1):
        n_offers = np.clip(all_sizes // largest, 1, max_offers)
        if gap_counts[largest:] @ n_offers[largest:] >= piece_counts.sum():
            break
    offer_counts = np.zeros_like(gap_counts)
    offer_counts[largest] = gap_counts @ (n_offers - 1)
    np.add.at(offer_counts, all_sizes - (n_offers - 1) * largest, gap_counts)
    return PackingStep(
        n_opened,
        smallest,
        largest,
        max_offers,
        np.column_stack((piece_counts, offer_counts)).ravel(),
    )


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Pack (`key`, `size`) rows and return the `sequence_id` and `offset` for each `key`.

    Keys must be unique, non-negative longs that are stable across reads; they break ties on size.
    Sizes range from 1 to `capacity`. An item larger than half the capacity opens a sequence with
    its key as the id; all other sequences have negative ids. Items are contiguous from offset 0.
    """
    spark = items.sparkSession
    is_large = 2 * col("size") > capacity
    placements = [
        items.filter(is_large).selectExpr("key", "key AS sequence_id", "0L AS offset")
    ]
    pending_size = (
        when(is_large, capacity - col("size")).otherwise(col("size")).cast("long")
    )
    pending = items.select(is_large.alias("is_gap"), "key", pending_size.alias("size"))
    n_opened = 0
    while step := _plan_next_step(pending, capacity):
        new_sequences = spark.range(n_opened, n_opened + step.n_opened)
        pending = pending.union(
            new_sequences.select(lit(True), -1 - col("id"), lit(capacity))
        )
        n_opened += step.n_opened
        filled = materialize_with_shuffle_cleanup(
            _fill_gaps(
                _match_pieces_to_gaps(_build_gap_offers(pending, step), step), capacity
            )
        )
        placements.append(
            filled.dropna(subset="offset").select("key", "sequence_id", "offset")
        )
        pending = filled.filter("offset IS NULL").select("is_gap", "key", "size")
    return reduce(DataFrame.union, placements)


def _plan_next_step(pending: DataFrame, capacity: int) -> PackingStep | None:
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in pending.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return plan_step(*counts) if counts[0].any() else None


def _build_gap_offers(pending: DataFrame, step: PackingStep) -> DataFrame:
    """Return one row per piece and per `offer` of each usable gap, with its `run` index."""
    n_offers = (
        f"if(is_gap, greatest(1, least(size div {step.largest}, {step.max_offers})), 1)"
    )
    offer_size = (
        f"if(offer > 1, {step.largest}, size - ({n_offers} - 1) * {step.largest})"
    )
    return (
        pending.filter(col("size") >= step.smallest)
        .withColumn("offer", explode(expr(f"sequence(1, {n_offers})")))
        .withColumn("run", expr(f"int(2 * {offer_size} + int(is_gap))"))
    )


def _match_pieces_to_gaps(entries: DataFrame, step: PackingStep) -> DataFrame:
    """Add `sequence_id`: the gap's key for a matched piece, otherwise the row's own key.

    Range boundaries come from the run counts, so no sampling is needed. A run that spans several
    ranges is distributed across them by hash. Each piece matches the gap last pushed at its stack
    depth (`height`). A run visits each depth at most once, which bounds the size of that window.
    """
    n_ranges = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_entries = int(step.runs.sum())
    run_start, run_length = (
        get(typed_literal(counts.tolist(), "array<long>"), "run")
        for counts in (n_entries - np.cumsum(step.runs), step.runs)
    )
    position = run_start + pmod(xxhash64("key", "offer"), run_length)
    with_range = entries.withColumn(
        "range", floor(position / ceil(n_entries / n_ranges))
    )

    depth_delta = F.sum(expr("if(is_gap, 1, -1)"))
    range_deltas = with_range.groupBy("range").agg(depth_delta.alias("rise"))
    start_depth = F.sum("rise").over(Window.orderBy("range")) - col("rise")
    # Small enough to broadcast: one row per range.
    start_depths = broadcast(range_deltas.select("range", start_depth.alias("carried")))
    sweep_window = Window.partitionBy("range").orderBy(desc("run"), "key", "offer")
    depth = col("carried") + depth_delta.over(
        sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_depth = with_range.join(start_depths, "range").withColumn(
        "height", depth + expr("if(is_gap, 0, 1)")
    )
    gap_key = lag("key").over(Window.partitionBy("height").orderBy(desc("run")))
    return with_depth.withColumn(
        "sequence_id", coalesce(when(~col("is_gap"), gap_key), "key")
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the `offset` of each matched piece and the remaining `size` of each gap."""
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "is_gap", desc("size"), "key"
    )
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    used_size = F.sum(expr("if(is_gap, 0, size)")).over(running_window)
    gap_size = F.max(expr("if(is_gap, size, NULL)")).over(full_window)
    return matched.filter("offer = 1").select(
        "is_gap",
        "key",
        when(col("is_gap"), gap_size - used_size).otherwise(col("size")).alias("size"),
        "sequence_id",
        when(~col("is_gap"), capacity - gap_size + used_size - col("size")).alias(
            "offset"
        ),
    )


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Tokenize each document into pieces of `max_length` tokens, with any remainder first."""
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = byte_view(broadcast_vocab.value.encode(batch["text"]))
            n_full, remainder = np.divmod(
                np.diff(offsets) // ID_TYPE.itemsize - 1, max_length
            )
            rows = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_idx = segment_positions(n_full + 1)
            lengths = np.where(piece_idx == 0, remainder[rows] + 1, max_length)
            pieces = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_idx.astype(np.int32),
                "start": remainder[rows] + 1 + piece_idx * max_length - lengths,
                "length": lengths,
                "ids": binary_array(ids, sizes_to_offsets(lengths * ID_TYPE.itemsize)),
            }
            yield pa.record_batch(pieces)
        pa.default_memory_pool().release_unused()

    texts = docs.select(id_column, text_column).toDF("doc_id", "text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(chunk_batches, schema).withColumn("ids_crc32", crc32("ids"))


def pack_best_fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents and return one row per piece with its `ids`, `sequence_id` and `offset`.

    A piece holds `length` token ids from position `start` of its document. Only lengths are
    shuffled during packing. Token ids are materialized once and shuffled only if the caller
    selects them, as `packing.assemble_sequences` does.

    Null or empty text yields only the end token. Text longer than a sequence is split into
    full-length pieces, except that the first may be shorter. Ties on length are broken by storage
    order. Every row is packed, including those with null or duplicate ids. Other columns are
    ignored, and empty input produces empty output.
    """
    chunked = chunk_documents(docs, vocabulary, sequence_length, id_column, text_column)
    pieces = materialize_with_shuffle_cleanup(
        chunked.withColumn("key", monotonically_increasing_id())
    )
    placements = best_fit(pieces.selectExpr("key", "length AS size"), sequence_length)
    return pieces.join(placements, "key").drop("key")
