"""Cluster linked nodes under cannot-link constraints, which also hold across transitive links.

The result matches a sequential greedy algorithm that processes links in `turn` order and merges
their two groups unless that would violate a constraint. No task iterates over the links, though.
Each pass accepts all safe links, meaning those the greedy algorithm is guaranteed to accept, and
contracts their endpoints into one node. This affects no other decision, since it only performs
merges within the final groups earlier.

A node is still a singleton when its earliest link is processed. That link is safe if it is also the
other endpoint's earliest, or if none of the node's cannot-link neighbours has an earlier link, as
none of them can have merged with the other endpoint by then. A high-degree node therefore merges
with all its non-conflicting neighbours in one pass.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, least, min_by, when

from trialtide.operators.graph import resolve_roots
from trialtide.operators.joins import add_group_stats, lookup_join, remap_keys
from trialtide.operators.reshape import stack
from trialtide.session import run_concurrently
from trialtide.sources.scratch import materialize, release


def constrained_groups(
    links: DataFrame, cannot_link: DataFrame, node: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its group.

    Both inputs hold node pairs in `one` and `other`, and each link has a unique `turn`. Self-loops
    and pairs containing a null are ignored. Iterates until every link is accepted or rejected. This
    takes few passes unless cannot-link pairs form a long chain of dependent decisions.
    """
    pairs = links.select("one", "other", "turn").dropna()
    pairs = pairs.unionByName(
        cannot_link.select("one", "other"), allowMissingColumns=True
    )
    edges = materialize(_deduplicate_edges(pairs))
    groups = edges.selectExpr(f"one AS {node}", "other AS root").limit(0)
    while not edges.dropna(subset="turn").isEmpty():
        merges = resolve_roots(_certain_links(edges), "node", "other").select(
            "node", "root"
        )
        remapped = remap_keys(groups, merges.toDF("root", "into"), "root", "into")
        contracted = edges
        for endpoint in ("one", "other"):
            contracted = remap_keys(
                contracted, merges.toDF(endpoint, "into"), endpoint, "into"
            )
        previous = groups, edges
        groups, edges = run_concurrently(
            links.sparkSession,
            partial(materialize, remapped.union(merges)),
            partial(materialize, _deduplicate_edges(contracted)),
        )
        release(*previous)
    with_min = add_group_stats(
        groups, "root", least(F.min(node), "root").alias("lowest")
    )
    # Contraction leaves an arbitrary root, so swap it with the group's smallest node.
    return with_min.selectExpr(
        f"if({node} = lowest, root, {node}) AS {node}", "lowest AS root"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return one row per node pair with its earliest `turn`, or null for a cannot-link pair."""
    endpoints = greatest("one", "other").alias("one"), least("one", "other").alias(
        "other"
    )
    earliest_turn = when(count("turn") == count("*"), F.min("turn"))
    return (
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(earliest_turn.alias("turn"))
    )


def _certain_links(edges: DataFrame) -> DataFrame:
    """Return each node's earliest link, if safe, as a forest of `node` to `other` pointers."""
    src, dst = col("one"), col("other")
    directions = [{"node": src, "other": dst}, {"node": dst, "other": src}]
    directed = stack(edges, directions, keep="turn")
    min_turns = directed.groupBy(col("node").alias("other")).agg(
        F.min("turn").alias("other_start")
    )
    earliest_links = (
        lookup_join(directed, min_turns, "other", "inner")
        .groupBy("node")
        .agg(
            F.min("turn").alias("turn"),
            min_by("other", "turn").alias("other"),
            min_by("other_start", "turn").alias("other_start"),
            F.min(when(isnull("turn"), col("other_start"))).alias("rival_start"),
        )
    )
    is_safe = "if(other_start = turn, node > other, rival_start IS NULL OR rival_start > turn)"
    return earliest_links.dropna(subset="turn").filter(is_safe).select("node", "other")
