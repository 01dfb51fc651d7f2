"""Select, rename, reorder and cast DataFrame columns."""

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from trialtide.functions.csv_text import NAME_REWRITES, DEFAULT_COLUMN_NAME
from trialtide.functions.logic import is_true
from trialtide.functions.parsing import PARSERS, inferred_type
from trialtide.functions.text import column_of


def columns_starting_with(df: DataFrame, *prefixes: str) -> list[str]:
    """Return the column names that start with any of the prefixes, for `select` or `drop`."""
    return [name for name in df.columns if name.startswith(prefixes)]


def derive_columns(df: DataFrame, *column_maps: Mapping[str, Column]) -> DataFrame:
    """Add derived columns in order. Each mapping can reference columns added by earlier ones."""
    for column_map in column_maps:
        df = df.withColumns(dict(column_map))
    return df


def exclude_rows(
    df: DataFrame, condition: Column, drop_unknown: bool = True
) -> DataFrame:
    """Drop rows where `condition` is true and, if `drop_unknown` is set, rows where it is null."""
    return df.filter(~condition if drop_unknown else ~is_true(condition))


def clean_names(df: DataFrame) -> DataFrame:
    """Normalize column names to snake_case, suffixing duplicates with _2, _3 and so on."""
    names: list[str] = []
    collision_counts: Counter[str] = Counter()
    for base_name in df.columns:
        for pattern, replacement in NAME_REWRITES:
            base_name = re.sub(pattern, replacement, base_name)
        name = base_name = base_name.lower() or DEFAULT_COLUMN_NAME
        while name in names:
            collision_counts[base_name] += 1
            name = f"{base_name}_{collision_counts[base_name] + 1}"
        names.append(name)
    return df.toDF(*names)


def relocate_by_suffix(df: DataFrame) -> DataFrame:
    """Move columns with a `_<number>` suffix to the end, grouped by that number."""

    def parse_suffix(name: str) -> int:
        match = re.search(r"_(\d+)$", name)
        return int(match[1]) if match else -1

    return df.select(sorted(df.columns, key=parse_suffix))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, in one pass."""
    string_cols = {
        f.name: column_of(f) for f in df.schema if f.dataType.typeName() == "string"
    }
    if not string_cols:
        return df
    dtypes = df.agg(*map(inferred_type, string_cols.values())).first()
    return df.withColumns(
        {
            name: PARSERS[t](string_cols[name])
            for name, t in zip(string_cols, dtypes)
            if t in PARSERS
        }
    )
