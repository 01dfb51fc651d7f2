"""Skew-safe ranking, deduplication and window functions that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from trialtide.functions.logic import (
    ColumnOrName,
    Names,
    as_column,
    as_names,
    typed_literal,
    fill_missing,
    recode,
)
from trialtide.functions.text import prefix_pad
from trialtide.operators.joins import lookup_join
from trialtide.sources.scratch import materialize

Order = Sequence[ColumnOrName]

MAX_GROUP_ROWS_SETTING = "spark.trialtide.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_SAMPLE_ROWS_PER_LIMIT = 200
_SLICE = "_slice"
# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Names, order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows per key with their rank.

    This is safe for a hot key. Spark plans a rank filter as a partial `WindowGroupLimit`, so each
    map task sends at most `k` rows per key into the shuffle, much like a partial aggregate.
    """
    rank = row_number().over(Window.partitionBy(as_names(keys)).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")


def keep_first(df: DataFrame, keys: Names, *order_by: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order and reducing map-side.

    `dropDuplicates` would keep an arbitrary row. Rows that tie must be exact duplicates.
    """
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Names, *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values; nulls rank lowest."""
    return keep_first(df, keys, *map(desc_nulls_last, order_by))


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must define a total order.

    Each task numbers one range partition, offset by the size of the preceding partitions. Range
    boundaries are sampled, so the partitions are materialized to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn(
        output_col,
        get(typed_literal(list(offsets), "array<bigint>"), partition_id) + row_index,
    )


def assign_ids(
    df: DataFrame, order_by: Order, prefix: str, width: int, after: int = 0
) -> DataFrame:
    """Add consecutive ids such as `tri00001` as `id`, starting at `after + 1`."""
    numbered = with_global_row_number(df, order_by, "id")
    return numbered.withColumn("id", prefix_pad(col("id") + after, prefix, width))


def find_large_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys estimated to exceed the session's row limit, with their sampled `_size`.

    Sampling keeps the shuffle small. The estimates only select how a group is processed and never
    affect the results.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_LIMIT / limit)
    sizes = (
        df.select(keys)
        .sample(fraction, seed=0)
        .groupBy(keys)
        .agg(count("*").alias("_size"))
    )
    return sizes.filter(col("_size") > limit * fraction)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups that may be too large for one task.

    A group with more rows than the session's `spark.trialtide.maxGroupRows` is range-partitioned
    into consecutive slices. Windows run within a slice, and values needed from other slices are
    carried over in a small broadcast table. All other groups use an ordinary window.
    """

    rows: DataFrame
    keys: list[str]
    order_by: list[ColumnOrName]

    @classmethod
    def of(cls, df: DataFrame, keys: Names, order_by: Order) -> OrderedGroups:
        """Detect large groups and slice them. `order_by` must be a total order within a group."""
        keys = as_names(keys)
        hot_keys = find_large_groups(df, keys).select(keys)
        if not hot_keys.isEmpty():
            hot_keys = materialize(hot_keys)
            hot_df, cold_df = (
                lookup_join(df, hot_keys, keys, how, True) for how in ("semi", "anti")
            )
            partitioned = hot_df.repartitionByRange(*keys, *order_by)
            slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
            df = slices.unionByName(cold_df, allowMissingColumns=True)
        return cls(df, keys, list(order_by))

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_SLICE)

    def running_total(self, value: ColumnOrName, output_col: str) -> OrderedGroups:
        """Add the per-group cumulative sum of a non-null value, including the current row."""
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.sum(value).over(window)
        if not self._is_sliced():
            return replace(self, rows=self.rows.withColumn(output_col, total))
        preceding_slices = self._slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._with_carry(
            self.rows, F.sum(value), F.sum("_carry").over(preceding_slices)
        )
        df = df.withColumn(output_col, total + fill_missing("_carry", 0))
        return replace(self, rows=df.drop("_carry"))

    def previous(self, value: ColumnOrName, output_col: str) -> OrderedGroups:
        """Add the previous row's value (lag), or null for the first row of a group."""
        return self._neighbour(value, output_col, lag, max_by)

    def following(self, value: ColumnOrName, output_col: str) -> OrderedGroups:
        """Add the next row's value (lead), or null for the last row of a group."""
        return self._neighbour(value, output_col, lead, min_by)

    def _neighbour(
        self,
        value: ColumnOrName,
        output_col: str,
        shift: Callable,
        boundary_agg: Callable,
    ) -> OrderedGroups:
        window = self._window()
        if not self._is_sliced():
            return replace(
                self, rows=self.rows.withColumn(output_col, shift(value).over(window))
            )
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(as_column(value).alias("value"))
        numbered = self.rows.withColumn("_place", row_number().over(window))
        df = self._with_carry(
            numbered,
            boundary_agg(wrapped, "_place"),
            shift("_carry").over(self._slice_window()),
        )
        df = df.withColumn(
            output_col, coalesce(shift(wrapped).over(window), "_carry")["value"]
        )
        return replace(self, rows=df.drop("_carry"))

    def _with_carry(
        self, source: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        slices = (
            source.dropna(subset=_SLICE)
            .groupBy(slice_keys)
            .agg(slice_agg.alias("_carry"))
        )
        carry_df = slices.withColumn("_carry", carry_expr).filter(
            col("_carry").isNotNull()
        )
        # Only one group can cross a slice boundary, so there are fewer carry rows than partitions.
        return lookup_join(
            self.rows, broadcast(carry_df), slice_keys, null_matches=True
        )

    def _is_sliced(self) -> bool:
        return _SLICE in self.rows.columns

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE] if self._is_sliced() else self.keys
        return Window.partitionBy(partition_cols).orderBy(*self.order_by)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(self.keys).orderBy(_SLICE)


def with_group_row_number(
    df: DataFrame, keys: Names, order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return (
        OrderedGroups.of(df, keys, order_by).running_total(lit(1), output_col).frame()
    )


def rank_by_preference(
    df: DataFrame, keys: Names, column: str, levels: Sequence, tiebreak: Names = ()
) -> DataFrame:
    """Add each row's `rank` in its group by the order of `levels`; unlisted values rank last."""
    priority = recode(column, {level: i for i, level in enumerate(levels)})
    return with_group_row_number(
        df, keys, [priority.asc_nulls_last(), *as_names(tiebreak)], "rank"
    )


def rows_at_group_max(
    df: DataFrame, keys: Names, column: str, skip_nulls: bool = False
) -> DataFrame:
    """Return the rows at their group's maximum, dropping groups with a null unless `skip_nulls`."""
    max_value = F.max(column)
    if not skip_nulls:
        max_value = when(count(column) == count("*"), max_value)
    maxima = (
        df.groupBy(as_names(keys)).agg(max_value.alias(column)).dropna(subset=column)
    )
    return lookup_join(df, maxima, maxima.columns, "semi", null_matches=True)
