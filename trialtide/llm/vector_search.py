"""Exact top-k inner product search with one ball tree per shard.

Vectors are shuffled once, into shards ordered by descending norm. Each task builds a shard's tree
once and streams blocks of queries from shared storage. Neither side is broadcast or replicated,
and a task holds only one shard and one query block in memory.

Shards are searched in waves, each eight times the size of the previous one. A query's current k-th
score is its pruning threshold in the next wave, starting at the root: a shard whose norms are too
small to reach it costs a single bound check. Only results that beat the threshold are returned, so
the candidate count per query grows with the number of waves, not the number of shards.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    spark_partition_id,
    transform,
    when,
)

from trialtide.functions.logic import fill_missing
from trialtide.llm.ball_tree import NO_SCORE, BallTree
from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.llm.text_arrays import segment_positions
from trialtide.operators.ranking import top_per_group
from trialtide.sources.scratch import TaskReader, materialize, release
from trialtide.sources.small import literal_table

_WAVE_GROWTH = 8


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must hold integer arrays, such as those from `quantize`. Ties are broken by the
    smaller id. `skip_own_id` excludes the vector with the same id as the query.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded, and scores saturate at the
    int64 limits. A query with fewer than `k` candidates gets all of them, so the result is empty if
    either input is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    materialized_inputs = [
        materialize_with_shuffle_cleanup(
            _filter_valid_vectors(df, id_column, vector_column)
        )
        for df in (queries, vectors)
    ]
    queries, vectors = map(_deduplicate_by_id, materialized_inputs)
    width = queries.agg(F.max(size("vector"))).first()[0] or 0
    shards, n_waves = _write_shards_by_norm(vectors, shard_rows)
    schema = (
        f"query_id {queries.dtypes[0][1]}, vec_id {vectors.dtypes[0][1]}, score long"
    )
    top_k = literal_table(spark, [], f"{schema}, rank int")
    for wave in range(n_waves):
        wave_queries = materialize_with_shuffle_cleanup(
            _with_score_thresholds(queries, top_k.filter(col("rank") == k))
        )
        search = _ShardSearch(
            TaskReader(wave_queries, block_rows), width, k + skip_own_id, shard_rows
        )
        matches = (
            shards.filter(col("wave") == wave)
            .drop("wave")
            .mapInArrow(search.run, schema)
        )
        matches = matches.filter("query_id != vec_id") if skip_own_id else matches
        previous_top_k = top_k
        candidates = top_k.drop("rank").union(matches)
        top_k = materialize_with_shuffle_cleanup(
            top_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
        )
        release(wave_queries, previous_top_k)
    release(shards, *materialized_inputs)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(id_column, col(vector_column).cast("array<long>")).toDF(
        "id", "vector"
    )
    return vectors.dropna().filter(forall("vector", isnotnull))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the smallest vector per id. If there are no duplicates, only the ids are shuffled."""
    if rows.groupBy("id").count().filter("count > 1").isEmpty():
        return rows
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _write_shards_by_norm(vectors: DataFrame, shard_rows: int) -> tuple[DataFrame, int]:
    """Write one file per shard, in descending norm order and partitioned by `wave`.

    Return the materialized shards and the number of waves.
    """
    n_shards = max(1, ceil(vectors.count() / shard_rows))
    wave_starts = [0]
    while (start := wave_starts[-1] * _WAVE_GROWTH + 1) < n_shards:
        wave_starts.append(start)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = vectors.withColumn("norm", squared_norm)
    partitioned = with_norm.repartitionByRange(n_shards, desc("norm"), "id")
    with_shard_id = partitioned.withColumn("shard", spark_partition_id())
    wave = (
        size(
            F.filter(lit(wave_starts), lambda first_shard: first_shard <= col("shard"))
        )
        - 1
    )
    return materialize(
        with_shard_id.select("id", "vector", wave.alias("wave")), "wave"
    ), len(wave_starts)


def _with_score_thresholds(queries: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Add the score (`floor`) and id (`floor_id`) of each query's current k-th match, if any."""
    thresholds = kth_matches.selectExpr(
        "query_id AS id", "score AS floor", "vec_id AS floor_id"
    )
    return queries.join(thresholds, "id", "left").withColumn(
        "floor", fill_missing("floor", NO_SCORE)
    )


class _ShardSearch:
    """Searches a task's shards. Vectors are truncated to `width`, as queries are zero beyond it."""

    def __init__(
        self, queries: TaskReader, width: int, k: int, shard_rows: int
    ) -> None:
        self._queries = queries
        self._width = width
        self._k = k
        self._shard_rows = shard_rows

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in self._shards(batches):
            vectors = shard["vector"].combine_chunks()
            width = min(self._width, vectors.value_lengths().to_numpy().max())
            tree = BallTree(_to_matrix(vectors, width))
            ids = shard["id"].combine_chunks()
            for block in self._queries:
                yield self._candidates(tree, ids, block)

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Group batches into shard-sized tables, as Spark may assign several files to one task."""
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= self._shard_rows:
                yield pa.Table.from_batches(buffer).sort_by("id")
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer).sort_by("id")

    def _candidates(
        self, tree: BallTree, ids: pa.Array, block: pa.RecordBatch
    ) -> pa.RecordBatch:
        thresholds = block["floor"].to_numpy()
        result = tree.search(
            _to_matrix(block["vector"], tree.width), thresholds, self._k
        )
        query_indices, match_indices = np.nonzero(result.scores != NO_SCORE)
        match_ids = ids.take(result.rows[query_indices, match_indices])
        scores = result.scores[query_indices, match_indices]
        wins_tie = pc.less(match_ids, block["floor_id"].take(query_indices))
        columns = {
            "query_id": block["id"].take(query_indices),
            "vec_id": match_ids,
            "score": scores,
        }
        return pa.record_batch(columns).filter(
            pc.or_kleene(scores > thresholds[query_indices], wins_tie)
        )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    components = vectors.flatten().to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = components[
        segment_positions(lengths) < width
    ]
    return matrix
