"""Prepare categorical columns for display by lumping rare levels and ordering levels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    try_element_at,
    when,
)

from trialtide.functions.logic import typed_literal, fill_missing, is_in
from trialtide.operators.joins import flag_exists
from trialtide.operators.ranking import with_group_row_number, with_global_row_number
from trialtide.operators.reshape import pivot_longer
from trialtide.sources.scratch import materialize


@dataclass(frozen=True)
class Category:
    """Display settings for a categorical string column.

    Levels seen fewer than `min_count` times become `other`. Levels are ordered by descending
    frequency, or else alphabetically, except those pinned `first` and `last`.
    """

    column: str
    min_count: int = 1
    other: str = "Other"
    first: tuple[str, ...] = ()
    last: tuple[str, ...] = ()
    by_frequency: bool = True

    def pins(self) -> dict[str, int]:
        """Return the sort weights of the pinned levels. Unpinned levels have weight 0."""
        first_weights = {
            level: weight for weight, level in enumerate(self.first, -len(self.first))
        }
        return first_weights | {
            level: weight for weight, level in enumerate(self.last, 1)
        }


def lump_rare(df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Replace each category's rare levels with its `other` label, preserving nulls."""
    lumped = df
    for category in (category for category in categories if category.min_count > 1):
        level = col(category.column)
        common_levels = (
            df.groupBy(level).count().filter(col("count") >= category.min_count)
        )
        label = when(col("_is_common") | level.isNull(), level).otherwise(
            category.other
        )
        lumped = flag_exists(lumped, common_levels, category.column, "_is_common")
        lumped = lumped.withColumn(category.column, label).drop("_is_common")
    return lumped


def lump_counts(counts: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Lump rare levels in aggregated `variable, level, count` rows, summing all non-key columns."""
    rare_labels = (
        when((col("variable") == c.column) & (col("count") < c.min_count), c.other)
        for c in categories
    )
    sums = (
        F.sum(name).alias(name) for name in counts.drop("variable", "level").columns
    )
    return counts.groupBy(
        "variable", coalesce(*rare_labels, "level").alias("level")
    ).agg(*sums)


def order_levels(df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Return `variable, level, level_order` for each non-null category level, numbered from 1."""
    levels = pivot_longer(df, [], [c.column for c in categories], "variable", "level")
    counts = materialize(levels.groupBy("variable", "level").count())
    return with_level_order(counts, categories).drop("count")


def with_level_order(counts: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Add `level_order` to a materialized table of `variable`, `level` and `count`."""
    pins = typed_literal(
        {c.column: c.pins() for c in categories}, "map<string, map<string, int>>"
    )
    pin_weight = fill_missing(
        try_element_at(try_element_at(pins, "variable"), "level"), 0
    )
    by_frequency = is_in("variable", (c.column for c in categories if c.by_frequency))
    sort_keys = [pin_weight, when(by_frequency, col("count")).desc(), "level"]
    ranked = with_group_row_number(counts, "variable", sort_keys, "level_order")
    return ranked.withColumn("level_order", col("level_order").cast("int"))


def order_levels_by(df: DataFrame, column: str, metric: str) -> DataFrame:
    """Return a metric's count `n` and `mean` per level, with `level_order` by ascending mean."""
    means = df.groupBy(column).agg(count(metric).alias("n"), avg(metric).alias("mean"))
    sort_keys = [asc_nulls_last("mean"), asc_nulls_last(column)]
    ranked = with_global_row_number(means, sort_keys, "level_order")
    return ranked.withColumn("level_order", col("level_order").cast("int"))
