"""Helpers for moving small, bounded datasets between Python and Spark."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct non-null dates. Their low cardinality makes collecting safe."""
    return df.agg(sort_array(collect_set(column))).first()[0]
