"""Find connected components and resolve roots at any depth in a logarithmic number of passes.

Each pass is materialized to shared storage, which truncates lineage and limits recomputation after
an executor failure to one pass. Loops run to convergence, with no iteration cap that could leave a
component split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from trialtide.functions.logic import Names
from trialtide.operators.checks import find_duplicates, require_no_violations
from trialtide.operators.joins import lookup_join, remap_keys
from trialtide.sources.scratch import materialize, release


def connected_components(
    memberships: DataFrame, node_col: str, keys: Names
) -> DataFrame:
    """Find the components of nodes connected, directly or transitively, by shared keys.

    Nodes may be of any orderable type. Returns `node_col` and `root`, the smallest node in the
    component, for every non-root node. Each key links its nodes only to the smallest of them,
    so there are never more edges than memberships.
    """
    nodes = memberships.dropna(subset=keys).withColumnRenamed(node_col, "high")
    linked_nodes = find_duplicates(nodes, keys, F.min("high").alias("low"))
    edges = materialize(linked_nodes.filter("high != low").select("high", "low"))
    return connected_components_from_edges(edges, node_col)


def connected_components_from_edges(edges: DataFrame, node_col: str) -> DataFrame:
    """Like `connected_components`, but for materialized edges directed from `high` to `low`."""
    # Most components are already stars. Contracting each node into its smallest neighbour resolves
    # those, so the loop processes only the few edges left between distinct contracted nodes.
    parents = _lowest_neighbours(edges)
    with_parents = _with_parent(_with_parent(edges, parents, "high"), parents, "low")
    contracted = _build_canonical_edges(
        with_parents, col("high_parent"), col("low_parent")
    )
    roots = _collapse_to_stars(materialize(contracted)).toDF("root", "final")
    return (
        remap_keys(parents.toDF(node_col, "root"), roots, "root", "final")
        .union(roots)
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _with_parent(edges: DataFrame, parents: DataFrame, endpoint: str) -> DataFrame:
    joined = lookup_join(edges, parents, {"high": endpoint})
    return joined.withColumn(f"{endpoint}_parent", coalesce("parent", endpoint)).drop(
        "parent"
    )


def _build_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()


def _collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014)."""
    while not _is_star_forest(edges):
        large_star = _with_parent(edges, _lowest_neighbours(edges), "low")
        large_star = large_star.select("high", col("low_parent").alias("low"))
        small_star = _with_parent(large_star, _lowest_neighbours(large_star), "high")
        child = expr("if(low = high_parent, high, low)")
        previous = edges
        edges = materialize(
            _build_canonical_edges(small_star, child, col("high_parent"))
        )
        release(previous)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def resolve_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root` and the distance to it, `n_hops`, for each node that has a parent.

    Uses pointer jumping: each pass points unresolved nodes at their grandparent, halving the paths.
    """
    pointers = edges.select(
        node_col, col(parent_col).alias("root"), lit(1).alias("n_hops")
    )
    pending, resolved = materialize(pointers), []
    n_pending = pending.count()
    while n_pending:
        next_hops = reduce(DataFrame.union, resolved, pending).toDF(
            "root", "_next", "_more_hops"
        )
        joined = materialize(lookup_join(pending, next_hops, "root"))
        resolved.append(joined.filter("_next IS NULL").select(pointers.columns))
        pending = joined.filter("_next IS NOT NULL").selectExpr(
            node_col, "_next AS root", "n_hops + _more_hops AS n_hops"
        )
        n_previous, n_pending = n_pending, pending.count()
        if n_pending == n_previous:
            require_no_violations(pending, "The links run in a circle")
    return reduce(DataFrame.union, resolved or [pending])
