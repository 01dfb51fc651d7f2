"""Sort manually collected results deterministically, regardless of storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from trialtide.operators.joins import add_group_stats
from trialtide.operators.ranking import with_global_row_number
from trialtide.sources.raw import RawTables
from trialtide.sources.store import Store

_DISPLAY_COLUMNS = ("pub_type", "doi", "date_publication")


def add_result_row_numbers(results: DataFrame) -> DataFrame:
    """Add global and per-trial row numbers, ordered by trial, then newest first, with nulls last.

    A trial's rows are contiguous in the global order, so the per-trial row number is derived from
    the offset to the trial's first position, without a window function.
    """
    sort_keys = [
        asc_nulls_last("trialid"),
        desc_nulls_last("date_publication"),
        "row_no",
    ]
    numbered = with_global_row_number(
        results.select("row_no", "trialid", *_DISPLAY_COLUMNS), sort_keys, "position"
    )
    return add_group_stats(
        numbered,
        "trialid",
        F.min("position").alias("start"),
        count("*").alias("n_results"),
    ).selectExpr(
        "row_no",
        "position",
        "trialid",
        "position - start + 1 AS n_result",
        "n_results",
        *_DISPLAY_COLUMNS
    )


def export_sorted_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest results as CSV, sorted by `position` when read in file name order."""
    store = Store(spark, out_dir)
    numbered = add_result_row_numbers(
        RawTables(spark, data_dir).latest("manual_results")
    )
    stored = store.save("sorted_results", numbered)
    store.export("sorted_results", stored.orderBy("position"))
    return stored
