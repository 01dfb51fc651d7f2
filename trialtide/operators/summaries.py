"""Rates, exact quartiles and the stratified summary table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from trialtide.functions.logic import ColumnOrName, Names, as_names
from trialtide.operators.categories import Category, lump_counts, with_level_order
from trialtide.operators.joins import fill_missing_groups, lookup_join
from trialtide.operators.ranking import OrderedGroups
from trialtide.operators.reshape import pivot_longer, stack
from trialtide.session import run_concurrently
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table

OVERALL = "Overall"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def rate_by_group(
    df: DataFrame, by: Names, flag: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's row count `n`, `n_flagged`, flagged `rate` and any extra aggregates."""
    counts = df.groupBy(as_names(by)).agg(
        count("*").alias("n"), count_if(flag).alias("n_flagged"), *extra_aggs
    )
    return counts.withColumn("rate", try_divide("n_flagged", "n"))


def quartile_summary(df: DataFrame, column: str, by: Names) -> DataFrame:
    """Compute the count `n` and exact quartiles of each group's non-null values.

    Quartiles are interpolated linearly at position 1 + p * (n - 1), which is definition 7 of
    Hyndman and Fan (1996). `percentile` would hold all of a group's distinct values in one task,
    so this uses cumulative counts instead.
    """
    by = as_names(by)
    value = col(column)
    counts = materialize(df.filter(value.isNotNull()).groupBy(*by, column).count())
    ranked = (
        OrderedGroups.of(counts, by, [column]).running_total("count", "_rank").frame()
    )
    sizes = counts.groupBy(by).agg(F.sum("count").alias("n"))

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_rank") >= rank, value)).cast("double")

    def quantile(p: float) -> Column:
        position = 1 + p * (col("n") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + position % 1 * (upper - lower)
        )

    quartiles = (quantile(p).alias(name) for name, p in QUARTILES.items())
    return (
        lookup_join(ranked, sizes, by, null_matches=True)
        .groupBy(*by, "n")
        .agg(*quartiles)
    )


def level_summary(
    df: DataFrame, by: str, strata: Sequence[str], categories: Sequence[Category]
) -> DataFrame:
    """Compute count `n` and column percentage `pct` per non-null level, by stratum and overall.

    The input is scanned once. Lumping and `level_order` are computed from the aggregated counts.
    """
    count_cols = {f"n_{i}": stratum for i, stratum in enumerate(strata)}
    levels = pivot_longer(
        df, by, [category.column for category in categories], "variable", "level"
    )
    counts = levels.groupBy("variable", "level").agg(
        count("*").alias("count"),
        *(
            count_if(col(by) == stratum).alias(name)
            for name, stratum in count_cols.items()
        ),
    )
    counts, count_cols = materialize(lump_counts(counts, categories)), count_cols | {
        "count": OVERALL
    }
    totals = counts.groupBy("variable").agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_cols)
    )
    cells = (
        {
            "stratum": stratum,
            "n": col(name),
            "pct": expr(f"try_divide({name} * 100, all_{name})"),
        }
        for name, stratum in count_cols.items()
    )
    ordered = lookup_join(with_level_order(counts, categories), totals, "variable")
    return stack(ordered, cells, keep=["variable", "level", "level_order"])


def numeric_summary(
    df: DataFrame, by: str, strata: Sequence[str], variables: Names
) -> DataFrame:
    """Compute the count `n` and quartiles of every numeric variable, by stratum and overall."""
    values = pivot_longer(df, by, variables, "variable", "value").select(
        explode(array(by, lit(OVERALL))).alias("stratum"), "variable", "value"
    )
    cells = (
        (stratum, name)
        for stratum in (*strata, OVERALL)
        for name in as_names(variables)
    )
    grid = literal_table(df.sparkSession, cells, "stratum string, variable string")
    return fill_missing_groups(
        quartile_summary(values, "value", grid.columns), grid, zero="n"
    )


def summary_table(
    df: DataFrame,
    by: str,
    strata: Sequence[str],
    numeric_cols: Names,
    categories: Sequence[Category],
) -> DataFrame:
    """Build a long-format "Table 1", including zero counts. Numeric variables have level 'all'."""
    categorical_df, numeric_df = run_concurrently(
        df.sparkSession,
        lambda: level_summary(df, by, strata, categories),
        lambda: numeric_summary(df, by, strata, numeric_cols),
    )
    numeric_df = numeric_df.selectExpr("*", "'all' AS level", "1 AS level_order")
    return categorical_df.unionByName(numeric_df, allowMissingColumns=True)
