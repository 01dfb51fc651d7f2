"""Data quality checks that return violating rows. Use `require_no_violations` to raise on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from trialtide.functions.logic import Names
from trialtide.operators.joins import add_group_stats

_EXAMPLES_SHOWN = 3


class DataQualityError(ValueError):
    """Raised when a check running in strict mode finds violations."""


def find_duplicates(
    df: DataFrame, keys: Names | None = None, *stats: Column
) -> DataFrame:
    """Return all rows with duplicate keys, adding `dupe_count` and any extra group aggregates.

    Keys are compared column by column with null-safe equality. Without keys, all columns are used.
    """
    with_counts = add_group_stats(
        df, keys or df.columns, count("*").alias("dupe_count"), *stats
    )
    return with_counts.filter("dupe_count > 1")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError`, with a few examples, if there are any violations."""
    if examples := violations.take(_EXAMPLES_SHOWN):
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
