"""Shared test helpers for writing small input datasets and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from trialtide import sql_models
from trialtide.sources.schemas import RAW_SCHEMAS
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_file(folder: Path, table: str, rows: Iterable[Mapping]) -> Path:
    """Append a Parquet part file to a raw table. Columns missing from a row are set to null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in RAW_SCHEMAS[table].items()}
    )
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return path


def write_raw(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables, leaving unspecified tables empty."""
    for table in RAW_SCHEMAS:
        add_file(folder, table, tables.get(table, ()))
    return str(folder)


def raw_rows(data_dir: str, table: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_export(store: Store, name: str) -> list[dict[str, str]]:
    """Read the records of a CSV export in file name order."""
    records = []
    for path in sorted(
        Path(store.current(f"csv/{name}").path.removeprefix("file:")).glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables and return its column names and rows."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    relation = connection.sql(sql)
    return relation.columns, relation.fetchall()


def model_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL model and return its rows as dicts."""
    columns, rows = run_sql(data_dir, sql_models.build_query(name))
    return [dict(zip(columns, row)) for row in rows]


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, schema: str
) -> list:
    """Evaluate the expression for each input row. Single-column rows may be passed as scalars."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in literal_table(spark, rows, schema).select(expression).collect()
    ]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _order(row: Sequence) -> list:
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order, within float tolerance."""
    rows = sorted(actual.collect(), key=_order)
    expected_rows = sorted(expected, key=_order)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named SQL model."""
    columns, rows = run_sql(data_dir, sql_models.build_query(name))
    assert actual.columns == columns
    assert_rows(actual, rows)


def constrained_groups_reference(
    nodes: Iterable, edges: Iterable, cannot_link: Sequence
) -> dict:
    """Map each node to its group, merging edges in order unless a cannot-link pair would join."""
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        if not any(map(merged.issuperset, cannot_link)):
            groups |= dict.fromkeys(merged, merged)
    return groups
