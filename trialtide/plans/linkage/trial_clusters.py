"""Transitive clustering of trials by shared trial number, beyond single-hop deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from trialtide.operators.graph import connected_components_from_edges, resolve_roots
from trialtide.operators.joins import add_group_stats, lookup_join
from trialtide.operators.ranking import with_global_row_number
from trialtide.plans.database.duplicates import find_shared_trial_numbers
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.sources.scratch import materialize


def with_cluster_primary(trials: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add `cluster_primary`, the highest-precedence trial reachable via shared trial numbers."""
    shared = materialize(
        find_shared_trial_numbers(numbers).selectExpr(
            "id", "precedence", "winner.id AS won"
        )
    )
    # Number the linked trials by precedence so that the graph iterations shuffle only integers.
    ranked = with_global_row_number(
        shared.select("id", "precedence").distinct(), ["precedence"], "high"
    )
    vertices = ranked.select("id", "high")
    duplicates = lookup_join(shared.filter("id != won"), vertices, "id")
    edges = materialize(
        lookup_join(duplicates, vertices.toDF("won", "low"), "won").select(
            "high", "low"
        )
    )
    roots = connected_components_from_edges(edges, "high").join(vertices, "high")
    primaries = lookup_join(roots, vertices.toDF("cluster_primary", "root"), "root")
    linked = trials.join(primaries.select("id", "cluster_primary"), "id", "left")
    return linked.withColumn("cluster_primary", coalesce("cluster_primary", "id"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trials transitively by shared trial number and pick one primary per cluster."""
    database = DerivedDatabase(spark, data_dir)
    # Assign each number to a single trial so that a sum gives the distinct count per cluster.
    assignments = database.numbers.groupBy("trn").agg(F.min("id").alias("id"))
    trials = database.ids.join(assignments.groupBy("id").count(), "id", "left")
    return add_group_stats(
        materialize(
            with_cluster_primary(trials.select("id", "count"), database.numbers)
        ),
        "cluster_primary",
        count("*").alias("n_trials"),
        expr("coalesce(sum(count), 0) AS n_numbers"),
    ).drop("count")


def resolve_primary_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate to its root trial by following `dupe_primary` links."""
    links = DerivedDatabase(spark, data_dir).links
    roots = resolve_roots(links, "id", "dupe_primary").withColumnRenamed(
        "root", "root_id"
    )
    return links.select("id", "dupe_primary").join(roots, "id")
