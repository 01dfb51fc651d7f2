"""Time until registries post tabular results, estimated from interval-censored scrape data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    datediff,
    isnull,
    min_by,
    to_date,
    when,
)

from trialtide.operators.interval_censoring import turnbull
from trialtide.sources.raw import RawTables


def compute_posting_intervals(scrapes: DataFrame) -> DataFrame:
    """Return each record's last day observed without tabular results and first day with them.

    Days are relative to the completion date in the record's first valid scrape.
    """
    valid_scrapes = scrapes.filter(
        "trial_id IS NOT NULL AND scraped_at IS NOT NULL AND tabular_results IN (0, 1)"
    )
    scrape_date = to_date("scraped_at")
    # Collecting dates keeps the set small regardless of how often a page is scraped.
    records = valid_scrapes.groupBy("trial_id").agg(
        min_by("relevant_comp_date", "scrape_no").alias("origin"),
        F.min(when(col("tabular_results") == 1, scrape_date)).alias("posted"),
        collect_set(when(col("tabular_results") == 0, scrape_date)).alias(
            "days_without"
        ),
    )
    dates_before_posting = F.filter(
        "days_without", lambda day: isnull("posted") | (day < col("posted"))
    )
    return records.dropna(subset="origin").select(
        "trial_id",
        datediff(array_max(dates_before_posting), "origin").alias("after_day"),
        datediff("posted", "origin").alias("by_day"),
    )


def registry_posting_curve(
    spark: SparkSession, data_dir: str, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate the distribution of days from completion until a registry posts results.

    A lower `tolerance` brings the fit closer to the maximum likelihood but needs more aggregations.
    """
    scrapes = RawTables(spark, data_dir).read("registry_scrapes")
    return turnbull(compute_posting_intervals(scrapes), tolerance)
