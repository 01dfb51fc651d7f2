"""Reshaping DataFrames between wide and long formats."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    struct,
    try_element_at,
)

from trialtide.functions.logic import Names, as_names
from trialtide.functions.text import split_on


def union_labelled(frames: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union by column name, with each DataFrame's key in `label_col`; missing columns are null."""
    labelled = (df.select(lit(key).alias(label_col), "*") for key, df in frames.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def _to_struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    return array(
        *(struct(*(lit(row[name]).alias(name) for name in row)) for row in rows)
    )


def stack(
    df: DataFrame, rows: Iterable[Mapping[str, Any]], keep: Names = ()
) -> DataFrame:
    """Expand every input row into `rows`, each a mapping of output names to columns or literals.

    This lets several summaries of one table share a single scan and a single shuffle.
    """
    return df.select(*as_names(keep), inline(_to_struct_array(rows)))


def summary_rows(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute a fixed list of rows of aggregates and literals in one pass, even on empty input."""
    return df.agg(_to_struct_array(rows).alias("_rows")).select(inline("_rows"))


def pivot_longer(
    df: DataFrame,
    ids: Names,
    columns: Names,
    name_col: str,
    value_col: str,
    drop_nulls: bool = True,
) -> DataFrame:
    """Unpivot columns of the same type into rows of `name_col` and `value_col`."""
    long_df = df.unpivot(as_names(ids), as_names(columns), name_col, value_col)
    return long_df.filter(col(value_col).isNotNull()) if drop_nulls else long_df


def pivot_wider(
    df: DataFrame, ids: Names, names_from: str, names: Sequence, values: Names
) -> DataFrame:
    """Pivot each of `values` into columns `<value>_<name>`. Expects one row per ids and name."""
    values = as_names(values)
    cells = df.groupBy(as_names(ids)).agg(
        map_from_entries(collect_list(struct(names_from, struct(*values)))).alias(
            "_cells"
        )
    )
    by_name = {name: try_element_at("_cells", lit(name)) for name in names}
    pivoted = (
        by_name[name][value].alias(f"{value}_{name}")
        for value in values
        for name in names
    )
    return cells.select(*as_names(ids), *pivoted)


def unpivot_column_groups(
    df: DataFrame, ids: Names, prefix: str, default_field: str
) -> DataFrame:
    """Unpivot columns `<prefix>[<field>_]<n>` to one row per `slot` n, dropping all-null slots."""
    slots: dict[int, dict[str, str]] = defaultdict(dict)
    for name in df.columns:
        if match := re.fullmatch(rf"{re.escape(prefix)}(?:(.+)_)?(\d+)", name):
            slots[int(match[2])][match[1] or default_field] = name
    fields = list(dict.fromkeys(field for names in slots.values() for field in names))
    rows = (
        {
            "slot": slot,
            **{
                field: col(names[field]) if field in names else None for field in fields
            },
        }
        for slot, names in slots.items()
    )
    return stack(df, rows, keep=ids).dropna(how="all", subset=fields)


def explode_delimited(
    df: DataFrame, column: str, separator: str, sentinel: str | None = None
) -> DataFrame:
    """Explode a delimited string into one row per item, with its 1-based `position`.

    Values that are null or equal to the sentinel produce no rows.
    """
    items = posexplode(split_on(nullif(column, lit(sentinel)), separator))
    other_cols = (name for name in df.columns if name != column)
    exploded = df.select(*other_cols, items.alias("position", column))
    return exploded.withColumn("position", col("position") + 1)
