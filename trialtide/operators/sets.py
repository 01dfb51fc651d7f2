"""Overlaps between a few named sets, given as rows of a key and a set label."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    try_divide,
    when,
)

from trialtide.operators.joins import fill_missing_groups
from trialtide.sources.small import literal_table


def collect_members(
    df: DataFrame, key: str, label_col: str, sets: Sequence[str]
) -> DataFrame:
    """Collect the listed sets that contain each key into `members`, in the order of `sets`."""
    memberships = (when(bool_or(col(label_col) == name), name) for name in sets)
    return df.groupBy(key).agg(array_compact(array(*memberships)).alias("members"))


def set_combinations(
    df: DataFrame, key: str, label_col: str, sets: Sequence[str]
) -> DataFrame:
    """Return the key count `n` for each observed combination of `members`."""
    return (
        collect_members(df, key, label_col, sets)
        .groupBy("members")
        .agg(count("*").alias("n"))
    )


def venn_regions(
    df: DataFrame, key: str, label_col: str, sets: Mapping[str, str]
) -> DataFrame:
    """Return the size `n` and `share` of the union for every disjoint region, even empty ones.

    `sets` maps the name of each membership column to its set's label.
    """
    flags = (
        array_contains("members", value).alias(name) for name, value in sets.items()
    )
    sizes = set_combinations(df, key, label_col, list(sets.values())).select(
        *flags, "n"
    )
    regions = literal_table(
        df.sparkSession,
        filter(any, product((True, False), repeat=len(sets))),
        ", ".join(f"{name} boolean" for name in sets),
    )
    union_size = F.sum("n").over(Window.partitionBy())
    return fill_missing_groups(sizes, regions, zero="n").withColumn(
        "share", try_divide("n", union_size)
    )
