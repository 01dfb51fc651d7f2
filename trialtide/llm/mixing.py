"""Mix sources to target weights using balanced sampling of whole documents.

A source sampled at a rate of 1.4 contributes each document once, plus an extra copy with
probability 0.4. The cube method samples the extra copies so that both word and document counts
match their expected values. Its flight phase runs in bounded-size blocks, regardless of source
size. The few documents left undecided in each block are merged into progressively fewer blocks,
until one block per source remains for the landing phase.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trialtide.functions.logic import fill_missing
from trialtide.llm import cube_method
from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import keep_first, with_group_row_number
from trialtide.sources.scratch import release

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings, including output size as a multiple of the corpus and max epochs per source."""

    total: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    block_rows: int = 20_000


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return fill_missing(regexp_count(text, lit(_WORD_PATTERN)), 0).cast("long")


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` size for each source, based on `source_size` and `weight`.

    The total is allocated in proportion to weight. Any excess over a source's limit is
    redistributed to the other sources by weight, until none exceeds its limit.
    """
    weight = col("weight")
    limit = col("source_size") * float(config.max_repeats)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= limit
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.total
            - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * size_per_weight, limit))
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many `copies` of each row to include. `weights` has `source` and `weight`.

    Also returns `doc_id`, `source`, the row's `size` in words, its source's `source_size` and
    `target`, and `key`, the hash of ID, source and text. Sampling depends on those three values and
    the seed, not on row order or partitioning.

    A null source is treated as a regular source, and sources without a positive weight contribute
    nothing. Null or empty texts have size 0. Documents are never split, so one that dominates its
    source can leave it off target by up to half the document's size. Each row is a separate
    sampling unit, even if it is a duplicate or has a null ID. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    key = xxhash64(id_column, source_column, text_column)
    row_id = monotonically_increasing_id()
    doc_sizes = docs.select(
        id_column, source_column, word_count(text_column), key, row_id
    )
    doc_sizes = materialize_with_shuffle_cleanup(
        doc_sizes.toDF("doc_id", "source", "size", "key", "place")
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(count("*") / config.block_rows).alias("n_blocks"),
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = lookup_join(sources, weights, "source", null_matches=True)
    sources = materialize_with_shuffle_cleanup(
        sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    sampling_rate = fill_missing(try_divide("target", "source_size"), 0.0)
    numbered = with_group_row_number(doc_sizes, "key", ["place"], "occurrence").drop(
        "place"
    )
    units = lookup_join(
        numbered, source_targets(sources, config), "source", "inner", null_matches=True
    )
    units = units.withColumns(
        {"whole": floor(sampling_rate), "chance": sampling_rate - floor(sampling_rate)}
    )
    sampled = _draw(
        units.drop("weight"), sources.agg(F.max("n_blocks")).first()[0] or 1, config
    )
    release(doc_sizes, sources)
    copies = (col("whole") + col("chance").cast("long")).alias("copies")
    return sampled.select(
        "doc_id", "source", "size", "source_size", "target", copies, "key"
    )


def _draw(units: DataFrame, max_blocks: int, config: MixConfig) -> DataFrame:
    """Resolve each `chance` to 0 or 1. Duplicate rows are assigned to blocks round-robin."""
    merge_factor = max(2, config.block_rows // cube_method.LANDING_UNITS)
    is_decided = col("chance").isin(0.0, 1.0)
    units = units.withColumn(
        "block", expr("(pmod(key, n_blocks) + occurrence - 1) % n_blocks")
    )
    round_results = []
    while True:
        seed = config.seed, len(round_results)
        balanced = materialize_with_shuffle_cleanup(
            units.groupBy("source", "block").applyInArrow(_balancer(seed), units.schema)
        )
        round_results.append(balanced.filter(is_decided))
        if max_blocks == 1:
            return reduce(DataFrame.union, round_results)
        max_blocks = ceil(max_blocks / merge_factor)
        units = balanced.filter(~is_decided).withColumns(
            {
                "block": floor(col("block") / merge_factor),
                "n_blocks": F.ceil(col("n_blocks") / merge_factor),
            }
        )


def _balancer(seed: tuple[int, int]) -> Callable[[pa.Table], pa.Table]:
    def balance_block(block: pa.Table) -> pa.Table:
        # Sort so similar-sized documents exchange probability, preserving the length distribution.
        block = block.sort_by([("size", "ascending"), ("key", "ascending")])
        rng = np.random.default_rng([*seed, abs(block["key"][0].as_py())])
        sizes = block["size"].to_numpy()
        probabilities = cube_method.run_flight_phase(
            block["chance"].to_numpy(), sizes, rng
        )
        if block["n_blocks"][0].as_py() == 1:
            probabilities = cube_method.run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    return balance_block


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed corpus by replicating rows per `plan_mix` and spreading out their copies.

    Rows with the same ID, source and text are all represented by one of them.
    """
    plan = plan_mix(docs, weights, config, id_column, text_column, source_column)
    # Using two plain, non-null key columns lets the window and the join share one shuffle.
    join_keys = ["key", "id_hash"]
    selected = plan.filter("copies > 0").selectExpr(
        "key", "xxhash64(doc_id) AS id_hash", "copies"
    )
    key = xxhash64(id_column, source_column, text_column)
    keyed_docs = docs.select(key, xxhash64(id_column), struct("*")).toDF(
        *join_keys, "row"
    )
    copy_index = explode(sequence(lit(1), "copies"))
    replicated = selected.join(
        keep_first(keyed_docs, join_keys, "key"), join_keys
    ).withColumn("copy", copy_index)
    return replicated.sortWithinPartitions(xxhash64("key", "copy")).select("row.*")
