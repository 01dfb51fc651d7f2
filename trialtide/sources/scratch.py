"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from trialtide.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_READ_BUFFER_BYTES = 1 << 20
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialtide-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/trialtide-scratch-{uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    return f"{_get_scratch_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The copy is kept until it is released.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics. The `partition_by` column comes last and also enables partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    table = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    _MATERIALIZED_PATHS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from `materialize` that will not be read again. Ignore other DataFrames."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            files.remove(table.sparkSession, path)


class TaskReader:
    """Lets any task stream a whole table from `materialize`, which may be too large to broadcast.

    The table must be unpartitioned, and the shared folder must be accessible to PyArrow.
    """

    def __init__(self, table: DataFrame, batch_rows: int) -> None:
        self._file_system, self._folder = files.resolve_worker_filesystem(
            table.sparkSession, _MATERIALIZED_PATHS[table]
        )
        self._batch_rows = batch_rows

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for file_info in self._file_system.get_file_info(FileSelector(self._folder)):
            if file_info.extension == "parquet":
                with self._file_system.open_input_file(file_info.path) as source:
                    file = pq.ParquetFile(
                        source, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
                    )
                    yield from file.iter_batches(self._batch_rows, use_threads=False)
