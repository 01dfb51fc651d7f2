"""Synthetic text and table helpers for the corpus operator tests."""

import random
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo pe da".split(),
    "bb": "sch ung eit ber ach ver tz pf ö ü".split(),
    "cc": "да но ри ку же ст вы ля по ще".split(),
}
_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        rng.choices(_SYLLABLES[language], k=rng.randint(2, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_words(text: str, *positions: int, mark: str = "edited") -> str:
    """Replace the words at the given zero-based positions with `mark`."""
    return " ".join(
        mark if i in positions else word for i, word in enumerate(text.split(" "))
    )


def with_row_limit(kernel: Callable, max_rows: int) -> Callable:
    """Wrap `kernel` to fail its task with a MemoryError if a group exceeds `max_rows`."""

    def wrapper(group, *args):
        if len(group) > max_rows:
            raise MemoryError(f"A group of {len(group)} rows came to one task.")
        return kernel(group, *args)

    return wrapper


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, creating empty tables for any not provided."""
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).fetchall()
