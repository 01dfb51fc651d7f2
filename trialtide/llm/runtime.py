"""Run NumPy kernels inside Spark tasks with bounded memory and scratch space."""

import io
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from trialtide.sources import files
from trialtide.sources.scratch import materialize, new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to Python workers and limit the Arrow batch size.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def materialize_with_shuffle_cleanup(
    df: DataFrame, settings: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize `df` and let Spark immediately delete the shuffle files it no longer needs.

    `settings` overrides the session configuration for this write only.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_SETTING: "true", **(settings or {})}
    original_settings = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly `max_bytes` each, without splitting any string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(values)]):
        yield values[start:stop]


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = _SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to one slice of complete texts at a time."""
    prepare_workers(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch) for batch in slice_by_bytes(texts, max_bytes)]
        )

    return arrow_udf(apply, return_type)


def add_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    passthrough_names = df.drop(*field_names).columns
    passthrough_columns = [
        df["`{}`".format(name.replace("`", "``"))] for name in passthrough_names
    ]
    return df.select(
        F.struct(*passthrough_columns).alias("own"), struct.alias("added")
    ).select("own.*", "added.*")
