"""Compress integer vectors to one byte per subvector (product quantization, Jégou et al. 2011).

Each subspace has its own codebook, trained on all vectors with Lloyd's algorithm in exact integer
arithmetic. Vectors are never shuffled: each partition builds cover trees over blocks of its vectors
once and materializes them. Each iteration reads the trees, assigns whole subtrees where possible,
and emits only a count and a sum per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    conv,
    desc,
    flatten,
    forall,
    get,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from trialtide.functions.logic import ColumnOrName, as_column, typed_literal, is_true
from trialtide.llm.cover_tree import NODE_TYPE, CoverTree
from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.llm.text_arrays import binary_array
from trialtide.sources.scratch import release

_STORED_TYPE = np.dtype("<i4")
_TREES_TYPE = pa.list_(pa.struct(dict.fromkeys(CoverTree._fields, pa.binary())))
# Limit rows per file: each block is a large row, and readers load a file's rows in one batch.
_BLOCKS_PER_FILE = {"spark.sql.files.maxRecordsPerFile": 8}


@dataclass(frozen=True)
class QuantizationConfig:
    """Number of subvectors, centroids per codebook, Lloyd iterations and components per block."""

    n_parts: int = 8
    n_entries: int = 16
    n_iterations: int = 6
    block_components: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.n_entries <= 256 or self.n_parts < 1:
            raise ValueError(
                "A code needs at least one part, and from 1 to 256 entries for each"
            )


class Codebooks(NamedTuple):
    """One matrix per subspace, with one centroid per row."""

    parts: list[np.ndarray]

    def sha256(self) -> str:
        """Hash the comma-separated decimal components, ordered by subspace, centroid and position."""
        components = (
            str(value)
            for centroids in self.parts
            for value in centroids.ravel().tolist()
        )
        return hashlib.sha256(",".join(components).encode()).hexdigest()

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct a vector from its code, or return null for a null code."""
        table = typed_literal(
            [centroids.tolist() for centroids in self.parts],
            "array<array<array<long>>>",
        )

        def lookup_centroid(centroids: Column, subspace: Column) -> Column:
            index = conv(F.hex(substring(as_column(code), subspace + 1, 1)), 16, 10)
            return get(centroids, index.cast("int"))

        return flatten(transform(table, lookup_centroid))


class CompressionResult(NamedTuple):
    """The encoded rows and the codebooks needed to decode them."""

    rows: DataFrame
    codebooks: Codebooks


def compress_vectors(
    vectors: DataFrame,
    quantizing: QuantizationConfig = QuantizationConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressionResult:
    """Train codebooks and return each row's id, `keep` columns, binary `code` and squared `error`.

    Vectors are split into contiguous subvectors; in an uneven split, the leading ones get one extra
    component. Codebooks are initialized from the rows with the lowest ids (nulls last, ties broken
    by vector) and have fewer centroids if there are too few rows. Each iteration assigns every
    subvector to the nearest centroid, breaking ties by lowest index, and updates each centroid to
    the floored mean of its subvectors. Unused centroids are unchanged. The result does not depend
    on partitioning.

    A row is excluded from training and gets a null code and error if its vector is null, contains a
    null, differs from the most common dimension, or has a component large enough for a distance to
    overflow 64 bits. Duplicate rows all count. Columns outside `keep` are ignored, as are input
    columns named `code` or `error`. Empty input returns an empty DataFrame and empty codebooks.
    """
    prepare_workers(vectors.sparkSession)
    passthrough_columns = [
        name
        for name in dict.fromkeys((id_column, *keep))
        if name not in ("code", "error")
    ]
    rows = vectors.select(
        struct(*passthrough_columns), col(vector_column).cast("array<long>")
    )
    rows = rows.toDF("row", "vector")
    width = _most_common_dimension(rows)
    valid_rows = rows.where(_is_valid_vector(width))

    codebooks = _init_codebooks(valid_rows, width, quantizing, id_column)
    row_type = rows.schema["row"].dataType
    block_schema = (
        StructType()
        .add("rows", ArrayType(row_type))
        .add("trees", from_arrow_type(_TREES_TYPE))
    )
    build_trees = partial(_build_cover_trees, width=width, quantizing=quantizing)
    blocks = materialize_with_shuffle_cleanup(
        valid_rows.mapInArrow(build_trees, block_schema), _BLOCKS_PER_FILE
    )
    for _ in range(quantizing.n_iterations):
        previous = codebooks
        codebooks = _update_centroids(blocks, codebooks)
        if all(map(np.array_equal, previous.parts, codebooks.parts)):
            break

    encoded_schema = (
        StructType().add("row", row_type).add("code", "binary").add("error", "long")
    )
    encoded_rows = blocks.mapInArrow(
        partial(_encode, codebooks=codebooks), encoded_schema
    )
    invalid_rows = rows.where(~_is_valid_vector(width)).select("row")
    result = encoded_rows.unionByName(invalid_rows, allowMissingColumns=True).select(
        "row.*", "code", "error"
    )
    result = materialize_with_shuffle_cleanup(result)
    release(blocks)
    return CompressionResult(result, codebooks)


def _most_common_dimension(rows: DataFrame) -> int:
    dimension_counts = (
        rows.groupBy(array_size("vector").alias("width")).count().where("width > 0")
    )
    most_common = dimension_counts.orderBy(desc("count"), "width").first()
    return most_common.width if most_common else 1


def _is_valid_vector(width: int) -> Column:
    limit = isqrt(np.iinfo(np.int64).max // width) // 2
    is_in_range = forall("vector", lambda component: component.between(-limit, limit))
    return is_true((array_size("vector") == width) & is_in_range)


def _init_codebooks(
    rows: DataFrame, width: int, quantizing: QuantizationConfig, id_column: str
) -> Codebooks:
    sorted_rows = rows.orderBy(col("row")[id_column].asc_nulls_last(), "vector")
    seeds = np.array(
        [row.vector for row in sorted_rows.take(quantizing.n_entries)], np.int64
    )
    return Codebooks(
        np.array_split(seeds.reshape(-1, width), quantizing.n_parts, axis=1)
    )


def _build_cover_trees(
    batches: Iterator[pa.RecordBatch], width: int, quantizing: QuantizationConfig
) -> Iterator[pa.RecordBatch]:
    rows_per_block = max(1, quantizing.block_components // width)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block)
            matrix = block["vector"].flatten().to_numpy().reshape(len(block), width)
            subspaces = np.array_split(matrix, quantizing.n_parts, axis=1)
            trees = [
                _serialize_tree(CoverTree.build(np.ascontiguousarray(subvectors)))
                for subvectors in subspaces
            ]
            rows = pa.ListArray.from_arrays([0, len(block)], block["row"])
            yield pa.record_batch(
                {"rows": rows, "trees": pa.array([trees], _TREES_TYPE)}
            )


def _serialize_tree(tree: CoverTree) -> tuple[bytes, ...]:
    int32_buffers = (
        values.astype(_STORED_TYPE).tobytes() for values in (tree.points, tree.rows)
    )
    return *int32_buffers, tree.nodes.tobytes()


def _deserialize_tree(packed: dict[str, bytes]) -> CoverTree:
    rows = np.frombuffer(packed["rows"], _STORED_TYPE)
    points = np.frombuffer(packed["points"], _STORED_TYPE).astype(np.int64)
    nodes = np.frombuffer(packed["nodes"], NODE_TYPE)
    return CoverTree(points.reshape(len(rows), len(points) // len(rows)), rows, nodes)


def _update_centroids(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration, collecting only codebook-sized aggregates to the driver."""
    partial_totals = blocks.select("trees").mapInArrow(
        partial(_sum_parts, codebooks=codebooks), "part long, cell long, total long"
    )
    totals = [
        np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for centroids in codebooks.parts
    ]
    for subspace, cell, total in (
        partial_totals.groupBy("part", "cell").sum("total").collect()
    ):
        totals[subspace].flat[cell] = total
    return Codebooks(
        [
            np.where(
                stats[:, :1] > 0, stats[:, 1:] // np.maximum(stats[:, :1], 1), centroids
            )
            for stats, centroids in zip(totals, codebooks.parts)
        ]
    )


def _sum_parts(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for trees in batch["trees"]:
            for subspace, (tree, centroids) in enumerate(
                zip(trees.as_py(), codebooks.parts)
            ):
                totals[subspace] = (
                    totals.get(subspace, 0)
                    + _deserialize_tree(tree).totals(centroids).ravel()
                )
    for subspace, stats in totals.items():
        cells = np.arange(len(stats))
        yield pa.record_batch(
            {"part": np.full_like(cells, subspace), "cell": cells, "total": stats}
        )


def _encode(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, trees in zip(batch["rows"], batch["trees"]):
            pairs = zip(map(_deserialize_tree, trees.as_py()), codebooks.parts)
            centroid_indices, errors = zip(
                *(tree.nearest(centroids) for tree, centroids in pairs)
            )
            codes = np.column_stack(centroid_indices).astype(np.uint8)
            packed_codes = binary_array(
                codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
            )
            yield pa.record_batch(
                {"row": rows.values, "code": packed_codes, "error": sum(errors)}
            )
