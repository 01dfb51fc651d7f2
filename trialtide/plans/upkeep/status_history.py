"""Build an SCD Type 2 history of each registry record's status and completion date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from trialtide.operators.ranking import OrderedGroups
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store


def build_status_versions(scrapes: DataFrame) -> DataFrame:
    """Collapse a record's consecutive scrapes with the same status and date into one version."""
    sort_keys = ["scraped_at", "scrape_no"]
    states = scrapes.dropna(subset=["trial_id", "scraped_at"]).selectExpr(
        "trial_id", *sort_keys, "struct(trial_status, relevant_comp_date) AS state"
    )
    is_new_version = expr("NOT state <=> before")
    versions = (
        OrderedGroups.of(materialize(states.distinct()), "trial_id", sort_keys)
        .previous("state", "before")
        .following("scraped_at", "next_scraped_at")
        .running_total(is_new_version.cast("int"), "version")
        .frame()
        .groupBy(
            "trial_id", "version", "state.trial_status", "state.relevant_comp_date"
        )
    )
    is_superseded = count("next_scraped_at") == count("*")
    slip_days = expr(
        "bigint(datediff(state.relevant_comp_date, before.relevant_comp_date))"
    )
    return versions.agg(
        F.min("scraped_at").alias("valid_from"),
        when(is_superseded, F.max("next_scraped_at")).alias("valid_to"),
        count("*").alias("n_scrapes"),
        F.max(when(is_new_version, slip_days)).alias("slip_days"),
    )


def registry_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each registry record's version history, including completion date slippage in days."""
    history = build_status_versions(RawTables(spark, data_dir).read("registry_scrapes"))
    return Store(spark, out_dir).save("registry_status_history", history)
