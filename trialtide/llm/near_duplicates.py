"""Cluster near-duplicate documents by weighted Jaccard similarity.

Documents that share an LSH band are candidates, and verified candidates are connected by an edge.
The clusters match those from verifying every pair in every bucket, without enumerating the pairs.
Exact duplicates are collapsed first. Each bucket is then compared with its pivot (its most
representative member), which resolves most candidates. Finally, any document still outside a
bucket's largest cluster is compared with all other members of that bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trialtide.llm.runtime import materialize_with_shuffle_cleanup
from trialtide.llm.text_arrays import byte_view, segment_reduce
from trialtide.llm.weighted_shingles import (
    SHINGLE_TYPE,
    WEIGHT_TYPE,
    SketchConfig,
    build_weighted_sets,
)
from trialtide.operators.graph import connected_components_from_edges
from trialtide.operators.joins import (
    add_group_stats,
    flag_exists,
    lookup_join,
    remap_keys,
)
from trialtide.operators.ranking import keep_first
from trialtide.sources.scratch import release

TILE_SHINGLES = 128_000

# Fixed cost added to each document's shingle count, which also limits the documents per tile.
_DOCUMENT_OVERHEAD = 500
_DOCUMENT_KEY = ["id", "version"]


def near_duplicate_classes(
    docs: DataFrame,
    sketch_config: SketchConfig = SketchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's id and `class_id`, the minimum id in its near-duplicate cluster.

    Text is lowercased and split on whitespace, and is never truncated. A text with fewer words than
    the shingle size is a single shingle. Texts without words form one cluster. A null text is a
    singleton cluster, and a null id gets a null `class_id`. All rows with the same id share a
    cluster, and duplicate rows count as one document. The similarity threshold is inclusive.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    duplicates = _find_duplicates(
        docs, sketch_config, id_column, text_column, tile_shingles
    )
    clusters = lookup_join(docs.select(col(id_column).alias("id")), duplicates, "id")
    return clusters.select("id", coalesce("root", "id")).toDF(id_column, "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    sketch_config: SketchConfig = SketchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the minimum id in each cluster from `near_duplicate_classes`.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    duplicates = _find_duplicates(
        docs, sketch_config, id_column, text_column, TILE_SHINGLES
    )
    rows = docs.select(id_column, struct("*")).toDF("id", "row")
    deduplicated = keep_first(
        rows.dropna(), "id", col("row")[text_column].asc_nulls_last()
    )
    return (
        deduplicated.join(duplicates, "id", "anti")
        .union(rows.filter("id IS NULL"))
        .select("row.*")
    )


def _find_duplicates(
    docs: DataFrame,
    sketch_config: SketchConfig,
    id_column: str,
    text_column: str,
    tile_shingles: int,
) -> DataFrame:
    """Return `id` and `root` for each document whose id is not the minimum in its cluster."""
    texts = docs.select(id_column, text_column).toDF("id", "text")
    duplicate_ids = materialize_with_shuffle_cleanup(
        texts.groupBy("id").count().filter("count > 1").select("id").dropna()
    )
    shingle_sets = materialize_with_shuffle_cleanup(
        build_weighted_sets(
            _distinct_rows(texts.dropna(), duplicate_ids), sketch_config
        )
    )
    exact_edges = materialize_with_shuffle_cleanup(
        _exact_duplicate_edges(shingle_sets, duplicate_ids)
    )
    representatives = keep_first(shingle_sets.filter("size > 0"), "digest", "id")
    distinct_sets = materialize_with_shuffle_cleanup(
        representatives.withColumn("version", xxhash64("digest"))
    )
    release(duplicate_ids, shingle_sets)

    members = distinct_sets.select(
        *_DOCUMENT_KEY, "size", "rarity", explode("bands").alias("bucket")
    )
    pivot = min_by("version", struct("rarity", *_DOCUMENT_KEY)).alias("pivot")
    members = add_group_stats(members, "bucket", pivot, count("*").alias("n_members"))
    members = materialize_with_shuffle_cleanup(
        members.filter("n_members > 1").drop("rarity")
    )

    def verify_candidates(groups: DataFrame) -> DataFrame:
        return materialize_with_shuffle_cleanup(
            _verify_groups(
                groups, distinct_sets, sketch_config.threshold, tile_shingles
            )
        )

    pivot_groups = members.selectExpr(
        "pivot AS group",
        *_DOCUMENT_KEY,
        "size",
        "id AS label",
        "version = pivot AS probe",
    )
    pivot_edges = verify_candidates(pivot_groups.distinct())
    bridge_edges = exact_edges.filter("is_bridge").select("high", "low")
    roots = materialize_with_shuffle_cleanup(
        connected_components_from_edges(pivot_edges.union(bridge_edges), "label")
    )
    non_pivots = members.filter("n_members > 2 AND version != pivot").withColumn(
        "label", col("id")
    )
    unresolved = materialize_with_shuffle_cleanup(
        _find_unresolved_buckets(remap_keys(non_pivots, roots, "label", "root"))
    )
    remaining_edges = verify_candidates(unresolved)
    merged_roots = materialize_with_shuffle_cleanup(
        connected_components_from_edges(remaining_edges, "label")
    )
    release(distinct_sets, members, pivot_edges, unresolved, remaining_edges)
    exact_duplicates = exact_edges.filter("NOT is_bridge").selectExpr(
        "high AS id", "low AS root"
    )
    return _merge_classes(_merge_classes(exact_duplicates, roots), merged_roots)


def _distinct_rows(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate rows, comparing only those whose id is in `duplicate_ids`."""
    if duplicate_ids.isEmpty():
        return texts
    unique_id_rows, duplicate_id_rows = (
        lookup_join(texts, duplicate_ids, "id", how) for how in ("anti", "semi")
    )
    return unique_id_rows.union(duplicate_id_rows.distinct())


def _exact_duplicate_edges(
    shingle_sets: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Link each exact duplicate (`high`) to the minimum id with the same shingles (`low`).

    An exact duplicate inherits that document's cluster and is left out of the graph, unless its id
    is in `duplicate_ids`. Those edges are flagged `is_bridge`, as they may connect several clusters.
    """
    keys = shingle_sets.select("digest", col("id").alias("high"))
    edges = add_group_stats(keys, "digest", F.min("high").alias("low")).filter(
        "high != low"
    )
    return flag_exists(
        edges.select("high", "low"), duplicate_ids, {"id": "high"}, "is_bridge"
    )


def _merge_classes(duplicates: DataFrame, roots: DataFrame) -> DataFrame:
    """Mark each label in `roots` as a duplicate of its root, and remap its duplicates to that root."""
    root_mapping = roots.toDF("root", "new_root")
    return remap_keys(duplicates, root_mapping, "root", "new_root").union(root_mapping)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, marking those outside the largest cluster as probes."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    largest = max_by("label", struct("count", "label")).alias("largest")
    unresolved = (
        cluster_sizes.groupBy("bucket")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup_join(members, unresolved, "bucket", "inner").selectExpr(
        "bucket AS group", *_DOCUMENT_KEY, "size", "label", "label != largest AS probe"
    )


def _verify_groups(
    groups: DataFrame, shingle_sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return (`high`, `low`) edges between the labels of each group's probes and their near duplicates.

    Each group's probes and members are split into blocks. A tile pairs one probe block with one
    member block and is processed independently.
    """
    cost = col("size") + _DOCUMENT_OVERHEAD
    with_block_counts = add_group_stats(
        groups,
        "group",
        ceil(F.sum(when(col("probe"), cost)) / tile_shingles).alias("n_rows"),
        ceil(F.sum(cost) / tile_shingles).alias("n_columns"),
    )
    row, column = (pmod("version", name) for name in ("n_rows", "n_columns"))
    width = col("n_columns")
    member_tiles = sequence(column, col("n_rows") * width - 1, width)
    probe_tiles = sequence(row * width, (row + 1) * width - 1)
    tile_ids = when(col("probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tiles = with_block_counts.withColumn("tile", explode(tile_ids))
    is_probe = col("probe") & (floor(col("tile") / width) == row)
    tiles = tiles.select(
        "group", "tile", *_DOCUMENT_KEY, "label", is_probe.alias("probe")
    )
    shingles = shingle_sets.select(*_DOCUMENT_KEY, "weight", "shingles", "weights")
    tiles_with_shingles = lookup_join(tiles, shingles, _DOCUMENT_KEY, "inner").drop(
        *_DOCUMENT_KEY
    )
    label_type = groups.schema["label"].dataType.simpleString()
    return tiles_with_shingles.groupBy("group", "tile").applyInArrow(
        lambda tile: _link_tile(tile, threshold), f"high {label_type}, low {label_type}"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge each probe with matching clusters in the tile, and return edges from labels to roots."""
    shingles, bounds = byte_view(tile["shingles"].combine_chunks())
    bounds = bounds // SHINGLE_TYPE.itemsize
    shingle_indices = (
        pa.array(shingles.view(SHINGLE_TYPE)).dictionary_encode().indices.to_numpy()
    )
    weights = byte_view(tile["weights"].combine_chunks())[0].view(WEIGHT_TYPE)
    total_weights = tile["weight"].to_numpy()
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    probe_weights = np.zeros(len(shingle_indices), WEIGHT_TYPE)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        if not roots.any():
            break
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        probe_weights[shingle_indices[probe_slice]] = weights[probe_slice]
        intersection = segment_reduce(
            np.add, np.minimum(weights, probe_weights[shingle_indices]), bounds
        )
        probe_weights[shingle_indices[probe_slice]] = 0
        is_match = (
            intersection / (total_weights + total_weights[probe] - intersection)
            >= threshold
        )
        is_match[probe] = True
        matched_roots = roots[label_indices[is_match]]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    edges = {"high": labels[non_roots], "low": labels[roots[non_roots]]}
    return pa.table(edges, pa.schema(dict.fromkeys(edges, tile["label"].type)))
