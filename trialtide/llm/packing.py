"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass materializes the token ids and counts them per partition. Prefix sums of those counts
give each partition's offset in a global token stream. The second pass splits that stream at every
multiple of the sequence length. No tokens are shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.llm.text_arrays import (
    binary_array,
    sizes_to_offsets,
    byte_view,
    segment_positions,
)
from trialtide.llm.tokenization import ID_TYPE, Vocabulary
from trialtide.sources.small import literal_table

SEQUENCE_LENGTH = 2048


def token_stream(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids`, `doc_tokens` and its global `doc_offset`.

    Rows are concatenated in storage order. Offsets are computed from a materialized table, so
    they stay contiguous when tasks are retried.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids = broadcast_vocabulary.value.encode(batch["text"])
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            bounds = batch_offset + sizes_to_offsets(token_counts)
            batch_offset = bounds[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "doc_tokens": token_counts,
                    "before": bounds[:-1],
                }
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(id_column, text_column).toDF("doc_id", "text")
    schema = f"doc_id {texts.dtypes[0][1]}, ids binary, doc_tokens long, before long"
    tokens = materialize_with_shuffle_cleanup(
        texts.mapInArrow(tokenize, schema).withColumn("part", spark_partition_id())
    )
    partition_totals = dict(sorted(tokens.groupBy("part").sum("doc_tokens").collect()))
    partition_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    with_offsets = tokens.join(
        broadcast(literal_table(spark, partition_offsets, "part int, start long")),
        "part",
    )
    return with_offsets.selectExpr(
        "doc_id", "ids", "doc_tokens", "start + before AS doc_offset"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per chunk.

    A chunk's `ids` holds `length` tokens, beginning at index `start` of its document. The chunk is
    located at `offset` in sequence `sequence_id`. Every token belongs to exactly one chunk.

    A null or empty text yields only the end token, and a long text can span multiple sequences.
    Every row is packed, even if its id is null or duplicated; `doc_offset` distinguishes such rows.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    stream = token_stream(docs, vocabulary, id_column, text_column)
    schema = (
        f"doc_id {stream.dtypes[0][1]}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, doc_offset long, ids binary"
    )
    return stream.mapInArrow(
        partial(_split_at_sequence_boundaries, window=sequence_length), schema
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_offsets = batch["doc_offset"].to_numpy()
        token_counts = batch["doc_tokens"].to_numpy()
        n_chunks = (
            (doc_offsets + token_counts - 1) // window - doc_offsets // window + 1
        )
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        doc_offsets = doc_offsets[row_indices]
        token_counts = token_counts[row_indices]
        sequence_ids = doc_offsets // window + segment_positions(n_chunks)
        chunk_starts = np.maximum(doc_offsets, sequence_ids * window)
        lengths = (
            np.minimum(doc_offsets + token_counts, (sequence_ids + 1) * window)
            - chunk_starts
        )
        chunks = {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": chunk_starts - doc_offsets,
            "length": lengths,
            "doc_tokens": token_counts,
            "sequence_id": sequence_ids,
            "offset": chunk_starts % window,
            "doc_offset": doc_offsets,
            "ids": binary_array(
                byte_view(batch["ids"])[0], sizes_to_offsets(lengths * ID_TYPE.itemsize)
            ),
        }
        yield pa.record_batch(chunks)


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `ids`, `n_tokens` excluding padding, and `boundaries`.

    `boundaries` lists each chunk's offset, length, document id and start, for attention masks.
    """
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padding = lit(np.array(padding_id, ID_TYPE).tobytes())
    boundary = struct("offset", "length", "doc_id", "start")
    return chunks.groupBy("sequence_id").agg(
        rpad(ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(boundary)).alias("boundaries"),
    )
