"""Raw tables stored in batches, with manually maintained sheets partitioned by snapshot date.

    manual_results.parquet/batch=000000/snapshot_date=2021-02-08/part-....parquet

Snapshots are discovered from folder names, so reading the latest one does not list or open the
files of any other. Each batch is written to a staging folder and then renamed into place.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trialtide.sources import files
from trialtide.sources.schemas import SchemaError

SNAPSHOT_DATE = "snapshot_date"

_DATE_SUFFIX_PATTERN = re.compile(r"=(\d{4}-\d{2}-\d{2})$")


def list_snapshot_partitions(
    spark: SparkSession, table_path: str
) -> dict[date | None, list[str]]:
    """Return a table's partition paths by snapshot date, or an empty dict if it is unpartitioned.

    Partitions may be nested in batch folders or, as with a plain `partitionBy`, sit at the table
    root. Files alongside partition folders raise an error, as Spark would silently skip them.
    """
    partitions = defaultdict(list)
    for pattern in (f"{SNAPSHOT_DATE}=*", f"*=*/{SNAPSHOT_DATE}=*"):
        for path in files.glob(spark, table_path, pattern):
            date_match = _DATE_SUFFIX_PATTERN.search(path)
            partitions[
                date.fromisoformat(date_match[1]) if date_match else None
            ].append(path)
    if partitions:
        names = (
            path.rpartition("/")[2] for path in files.glob(spark, table_path, "[^_.]*")
        )
        if unexpected_names := [name for name in names if "=" not in name]:
            raise SchemaError(
                f"{table_path} is partitioned by snapshot, but also holds {unexpected_names[0]}"
            )
    return dict(partitions)


def next_batch_no(spark: SparkSession, raw_dir: str, name: str) -> int:
    """Return a raw table's next batch number, which is the count of its numbered batches."""
    return len(files.glob(spark, f"{raw_dir}/{name}.parquet", "batch?[0-9]*"))


def add_batch(raw_dir: str, name: str, df: DataFrame, batch_no: int) -> None:
    """Atomically append a batch to a raw table."""
    target_path = f"{raw_dir}/{name}.parquet/batch={batch_no:06d}"
    files.rename(df.sparkSession, _write_to_staging(raw_dir, df), target_path)


def replace_snapshots(
    raw_dir: str, name: str, df: DataFrame, days: Collection[date | None] | None = None
) -> None:
    """Overwrite a raw table's snapshots for the given dates (default: all) with `df`.

    The old data is archived under `replaced/` just before the new data is moved in, so readers
    never see both. Rerunning recovers from a failure between the two steps.
    """
    spark = df.sparkSession
    table_path = f"{raw_dir}/{name}.parquet"
    batch_id = f"whole-{uuid4().hex}"
    staging_path = _write_to_staging(raw_dir, df)
    if days is None:
        old_paths = files.glob(spark, table_path, "batch=*")
    else:
        partitions = list_snapshot_partitions(spark, table_path)
        old_paths = [path for day in days for path in partitions.get(day, ())]
    for path in old_paths:
        relative_path = path.rpartition(f"/{name}.parquet/")[2]
        files.rename(
            spark, path, f"{raw_dir}/replaced/{name}/by-{batch_id}/{relative_path}"
        )
    files.rename(spark, staging_path, f"{table_path}/batch={batch_id}")


def _write_to_staging(raw_dir: str, df: DataFrame) -> str:
    path = f"{raw_dir}/unfinished-{uuid4().hex}"
    df.write.parquet(
        path, partitionBy=SNAPSHOT_DATE if SNAPSHOT_DATE in df.columns else None
    )
    return path
