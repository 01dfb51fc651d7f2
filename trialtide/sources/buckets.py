"""Tables hash-bucketed by a join key, so that joins on that key avoid a shuffle.

Each bucket is read by a single task, so a key holding, say, a third of the rows would cause a
straggler. Skewed and null keys are therefore stored in an overflow partition, which can be written
and read in parallel.

    <table>/v000001/_layout=buckets/     one file per bucket, sorted by the key
    <table>/v000001/_layout=overflow/

Spark tracks bucketing only in its catalog. Tables are registered there temporarily while being
written or opened, so only the table directory needs to persist.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    when,
    xxhash64,
)

from trialtide.operators.checks import DataQualityError
from trialtide.operators.ranking import find_large_groups
from trialtide.sources import files
from trialtide.sources.store import Store, Version

_LAYOUT = "_layout"
# Set this option to false to disable glob expansion of the table location.
_GLOB_PATHS_OPTION = "__globPaths__"
_BUCKET_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)


@dataclass(frozen=True)
class BucketedTable:
    """A table split into buckets and overflow. Skewed keys (`crowded`) never outnumber buckets."""

    key: str
    buckets: DataFrame
    overflow: DataFrame
    crowded: Sequence

    @classmethod
    def open(cls, store: Store, version: Version) -> BucketedTable:
        """Open a table version written by `save_bucketed` in any session."""
        spark = store.spark
        metadata = store.facts(version)
        key = metadata["key"]
        partition_prefix = f"{version.path}/{_LAYOUT}="
        location = f"{partition_prefix}buckets".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temporary_table_name(spark) as temp_table:
            spark.sql(
                f"""CREATE TABLE {temp_table} ({metadata["columns"]}) USING parquet
                    CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {metadata["n_buckets"]} BUCKETS
                    OPTIONS ({_GLOB_PATHS_OPTION} false) LOCATION '{location}'"""
            )
            buckets = spark.table(temp_table)
        overflow = buckets.limit(0)
        if metadata["n_overflow"]:
            overflow = store.read_paths(
                [f"{partition_prefix}overflow"], metadata["columns"]
            )
        return cls(key, buckets, overflow, metadata["crowded"])

    @property
    def rows(self) -> DataFrame:
        """All rows. Bucketing is preserved as long as the overflow is empty."""
        return self.buckets.union(self.overflow)

    @property
    def keyed_rows(self) -> DataFrame:
        """Rows with a non-null key. Bucketing is preserved as long as no key is skewed."""
        return self.buckets.union(self._of_crowded(self.overflow))

    @property
    def keyed_parts(self) -> list[DataFrame]:
        """Rows with a non-null key, split into the buckets and the skewed-key rows, if any."""
        return (
            [self.buckets, self._of_crowded(self.overflow)]
            if self.crowded
            else [self.buckets]
        )

    def with_parents(self, parents: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join this table to `parents`, which must have at most one row per key.

        No shuffle is needed if `parents` has the same number of buckets. The overflow keeps its
        partitioning, and the few parent rows with skewed keys are broadcast.
        """
        joined_overflow = self.overflow.join(
            broadcast(self._of_crowded(parents)), self.key, how
        )
        return self.buckets.join(parents, self.key, how).union(joined_overflow)

    def add_totals(self, parents: DataFrame, **aggregates: Column) -> DataFrame:
        """Add this table's per-key aggregates to `parents`, with nulls for unmatched parents.

        For the overflow, only each task's partial aggregates are shuffled.
        """
        agg_struct = struct(*(agg.alias(name) for name, agg in aggregates.items()))
        bucket_aggs = self.buckets.groupBy(self.key).agg(agg_struct.alias("_ordinary"))
        skewed_aggs = (
            self._of_crowded(self.overflow)
            .groupBy(self.key)
            .agg(agg_struct.alias("_crowded"))
        )
        joined = parents.join(bucket_aggs, self.key, "left")
        joined = joined.join(broadcast(skewed_aggs), self.key, "left")
        coalesced = coalesce("_ordinary", "_crowded")
        return joined.select(
            *parents.columns, *(coalesced[name].alias(name) for name in aggregates)
        )

    def _of_crowded(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.key).isin(list(self.crowded)))


def save_bucketed(
    store: Store,
    name: str,
    df: DataFrame,
    key: str,
    label: str = "",
    unique: bool = False,
) -> Version:
    """Replace a table, bucketing by a string or integer key with one bucket per shuffle partition.

    The version metadata includes `n_rows` and `n_keys` (distinct non-null keys), both counted during
    the write. With `unique`, a null or duplicate key fails the write and no version is committed.
    """
    spark = store.spark
    n_buckets = min(int(spark.conf.get(setting)) for setting in _BUCKET_COUNT_SETTINGS)
    # Any key outside the top `n_buckets` has fewer rows than an average bucket.
    largest_groups = (
        []
        if unique
        else find_large_groups(df, [key]).orderBy(desc("_size")).take(n_buckets)
    )
    skewed_keys = [row[0] for row in largest_groups if row[0] is not None]

    # Spark's hash ignores nulls, so an unsalted key lands in the partition matching its bucket.
    salt = when(isnull(key) | col(key).isin(skewed_keys), xxhash64(*df.columns))
    # Unique keys need no salting, and input already partitioned by the key is not reshuffled.
    partition_keys = [key] if unique else [key, "_salt"]
    repartitioned = df.withColumn("_salt", salt).repartition(n_buckets, *partition_keys)
    with_layout = repartitioned.withColumns(
        {
            "_place": row_number().over(
                Window.partitionBy(partition_keys).orderBy(key)
            ),
            _LAYOUT: expr("if(_salt IS NULL, 'buckets', 'overflow')"),
        }
    )
    metrics = Observation()
    observed = with_layout.observe(
        metrics,
        count("*").alias("n_rows"),
        count("_salt").alias("n_overflow"),
        (count_if(expr("_salt IS NULL AND _place = 1")) + len(skewed_keys)).alias(
            "n_keys"
        ),
    )

    def write(path: str) -> dict:
        writer = observed.drop("_salt", "_place").write.option(
            _GLOB_PATHS_OPTION, False
        )
        writer = writer.partitionBy(_LAYOUT).bucketBy(n_buckets, key).sortBy(key)
        with _temporary_table_name(spark) as temp_table:
            writer.saveAsTable(temp_table, "parquet", path=path)
        files.make_folder(spark, f"{path}/{_LAYOUT}=buckets")
        if unique and metrics.get["n_keys"] != metrics.get["n_rows"]:
            raise DataQualityError(
                f"{name} has null or repeated values of {key}: {metrics.get}"
            )
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        layout = {
            "key": key,
            "columns": schema_ddl,
            "n_buckets": n_buckets,
            "crowded": skewed_keys,
        }
        return layout | metrics.get

    return store.publish(name, write, label)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, leaving its files intact."""
    name = f"trialtide_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
