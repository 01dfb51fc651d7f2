"""Aggregates, percentages and rate formatting. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    count_distinct,
    format_string,
    lit,
    struct,
    try_divide,
    when,
)

from trialtide.functions.logic import ColumnOrName, as_column


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: ColumnOrName, column: ColumnOrName) -> Column:
    """Sum the column over rows matching the condition, returning 0 if there are none."""
    return sum_or_zero(when(as_column(condition), as_column(column)))


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(struct(column))


def percentage(count: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return 100 * count / total as a decimal, using half-even rounding.

    Decimal arithmetic keeps ties exact: as a double, 0.35 is slightly below the midpoint.
    """
    ratio = try_divide(
        *(as_column(column).cast("decimal(19, 0)") for column in (count, total))
    )
    return bround(ratio * 100, scale)


def percent_label(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a rate for report text: one decimal place below 10% ('7.0%'), else none ('14%')."""
    no_decimals, one_decimal = (
        percentage(count, total, scale).cast("string") for scale in (0, 1)
    )
    at_least_ten_pct = as_column(count) * 10 >= as_column(total)
    return concat(when(at_least_ten_pct, no_decimals).otherwise(one_decimal), lit("%"))


def fraction_label(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a rate with its counts, such as '12.5% (5/40)'."""
    suffix = format_string("%% (%d/%d)", count, total)
    return concat(percentage(count, total, 1).cast("string"), suffix)
