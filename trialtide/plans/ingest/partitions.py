"""Partition raw tables by snapshot so that job cost does not grow with table history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialtide.operators.reshape import union_labelled
from trialtide.session import run_concurrently
from trialtide.sources.raw import SNAPSHOT_TABLES, RawTables
from trialtide.sources.schemas import RAW_SCHEMAS
from trialtide.sources.snapshots import replace_snapshots
from trialtide.sources.store import Store


def _copy_changed_snapshots(raw: RawTables, store: Store, table: str) -> None:
    """Copy the snapshots, or the whole non-snapshot table, with changes since the last copy."""
    checkpoint = f"copied/{table}"
    df = raw.read(table)
    copied_digests = (
        store.facts(store.current(checkpoint)) if store.versions(checkpoint) else {}
    )
    if table in SNAPSHOT_TABLES:
        source_digests = raw.snapshot_digests(table)
        dates = [
            day
            for day, digest in source_digests.items()
            if copied_digests.get(str(day)) != digest
        ]
        digests = {str(day): source_digests[day] for day in dates}
        df = df.filter(col("snapshot_date").isin(dates))
    else:
        dates, digests = None, {"all": raw.fingerprint(table)}
    if digests.items() - copied_digests.items() or not copied_digests:
        replace_snapshots(store.root, table, df, dates)
        store.publish(checkpoint, lambda _: copied_digests | digests)


def partition_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy raw tables with one partition per snapshot, and summarise each table's latest snapshot.

    The output is a valid raw directory for every job. A rerun copies only snapshots that are new
    or contain new files, and retains those that were removed from the source.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    tables = [table for table in RAW_SCHEMAS if raw.has(table)]
    target = RawTables(spark, store.root)
    if any(raw.location(table) == target.location(table) for table in tables):
        raise ValueError("The partitioned copy needs a folder of its own")
    run_concurrently(
        spark,
        *(partial(_copy_changed_snapshots, raw, store, table) for table in tables),
    )
    summaries = {
        table: target.latest(table).agg(
            lit(len(target.snapshot_days(table))).cast("long").alias("n_snapshots"),
            F.max("snapshot_date").alias("snapshot_date"),
            count("*").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        for table in SNAPSHOT_TABLES
        if table in tables
    }
    return union_labelled(summaries, "table_name")
