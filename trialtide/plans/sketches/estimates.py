"""Distinct counts, quartiles and overlaps estimated by shuffling per-group sketches, not rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from trialtide.functions.identifiers import doi_key
from trialtide.functions.numbers import sum_or_zero
from trialtide.operators.checks import require_no_violations
from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import keep_first
from trialtide.operators.reshape import union_labelled
from trialtide.operators.summaries import QUARTILES
from trialtide.plans.database.trials import deduplicate_by_trialid
from trialtide.sources.increments import AppendTable
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

# Sketches with 2^14 buckets have a standard error below 1%.
SKETCH_BITS = 14
# Quartile rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000

_GRAINS = {"type_month": ["pub_type", "pub_month"], "type": ["pub_type"], "all": []}


def publication_sketches(results: DataFrame) -> DataFrame:
    """Compute the row count and mergeable DOI and trial sketches per snapshot, type and month.

    The row number range and `digest` identify the source rows of each group.
    """
    month = trunc("date_publication", "month").alias("pub_month")
    return results.groupBy("snapshot_date", "pub_type", month).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(doi_key("doi"), SKETCH_BITS).alias("dois"),
        hll_sketch_agg("trialid", SKETCH_BITS).alias("trials"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
        expr(
            "bit_xor(xxhash64(row_no, pub_type, date_publication, doi, trialid)) AS digest"
        ),
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one folder per snapshot and digest, raising if the remaining row ranges overlap."""
    part_keys = ["snapshot_date", "folder"]
    parts = (
        sketches.dropna(subset="n_rows")
        .groupBy(part_keys)
        .agg(
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            bit_xor("digest").alias("digest"),
        )
    )
    deduped = materialize(keep_first(parts, ["snapshot_date", "digest"], "folder"))
    prev_end = lag("last_row").over(
        Window.partitionBy("snapshot_date").orderBy("first_row")
    )
    require_no_violations(
        deduped.withColumn("reached", prev_end)
        .filter("reached >= first_row")
        .select(part_keys),
        "Some folders overlap in a snapshot without being copies of each other",
    )
    return lookup_join(sketches, deduped, part_keys, "semi")


def approx_distinct_publications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct publications and trials per type and month, per type, and overall.

    Runs are incremental: sketches are stored with their source file paths, and a rerun reads only
    new files, regardless of snapshot. A snapshot may span multiple input folders, either as exact
    copies (counted once) or as consecutive row ranges. Any other overlap raises an error.
    """
    raw = RawTables(spark, data_dir)
    table = "manual_results"

    def build_batch(files: list[str]) -> DataFrame:
        manifest = literal_table(spark, zip(files), "file string")
        sketches = publication_sketches(raw.read_files(table, files))
        batch = sketches.unionByName(manifest, allowMissingColumns=True)
        return batch.withColumn("folder", lit(raw.location(table)))

    sketch_table = AppendTable(
        Store(spark, out_dir), "publication_sketches", build_batch([]).schema
    )
    stored = sketch_table.read()
    processed_files = dict(stored.select("file", "folder").dropna().collect())
    has_multiple_folders = len({*processed_files.values(), raw.location(table)}) > 1
    if new_files := sorted(raw.files(table) - set(processed_files)):
        batch = build_batch(new_files)
        if has_multiple_folders:
            batch = materialize(batch)
            _deduplicate_sketches(stored.union(batch))
        stored = stored.union(sketch_table.append(batch))
    if has_multiple_folders:
        stored = _deduplicate_sketches(stored)

    estimates = [
        sum_or_zero("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("dois")).alias("approx_dois"),
        hll_sketch_estimate(hll_union_agg("trials")).alias("approx_trials"),
    ]
    stored = stored.filter("file IS NULL")
    return union_labelled(
        {
            grain: stored.groupBy(keys).agg(*estimates)
            for grain, keys in _GRAINS.items()
        },
        "grain",
    )


def approx_lag_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of days from registration to publication, per registry and type."""
    raw = RawTables(spark, data_dir)
    trials = deduplicate_by_trialid(raw.read("ictrp_trials"))
    lags = (
        lookup_join(
            raw.latest("manual_results"), trials.drop("row_no"), "trialid", "inner"
        )
        .withColumn(
            "lag", datediff("date_publication", "date_registration").cast("bigint")
        )
        .dropna(subset="lag")
    )
    quartiles = percentile_approx("lag", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return lags.groupBy("source_register", "pub_type").agg(
        count("*").alias("n"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def approx_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trial union and intersection sizes for each pair of result types, per snapshot."""
    results = RawTables(spark, data_dir).read("manual_results")
    sketches = materialize(
        results.dropna(subset=["pub_type", "trialid"])
        .groupBy("snapshot_date", "pub_type")
        .agg(theta_sketch_agg("trialid", SKETCH_BITS).alias("trials"))
    )
    left, right = (
        sketches.toDF("snapshot_date", f"type_{side}", side) for side in ("a", "b")
    )
    n_union = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    n_intersection = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        left.join(right, "snapshot_date")
        .filter("type_a < type_b")
        .withColumns(
            {"approx_either": n_union, "approx_both": least(n_intersection, n_union)}
        )
        .drop("a", "b")
    )
