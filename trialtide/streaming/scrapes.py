"""Streaming jobs over registry scrapes, which may include late-arriving and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from trialtide.functions.identifiers import with_eu_prefix
from trialtide.plans.database.registries import RegistryDirectory
from trialtide.plans.database.trials import shows_results
from trialtide.protocol import WITHDRAWN_STATUS
from trialtide.sources.increments import (
    KeyedTable,
    add_to_totals,
    append_deduplicated,
    read_totals,
)
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize, release
from trialtide.sources.store import Store
from trialtide.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    quarantine_flow,
)

_DAILY_SCHEMA = (
    "scrape_day date, registry string, n_scrapes bigint, n_records bigint, "
    "n_withdrawn bigint, n_with_results bigint"
)


def stream_registry_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each registry record's latest scrape and the time it first showed results."""
    scrapes = RawTables(spark, data_dir).stream("registry_scrapes", files_per_batch)
    is_valid = isnotnull("trial_id") & isnotnull("scraped_at")
    scrape_struct = struct(
        "scrape_no", "scraped_at", "trial_status", "relevant_comp_date"
    )
    registry_state = (
        scrapes.filter(is_valid)
        .groupBy("trial_id")
        .agg(
            max_by(scrape_struct, struct("scraped_at", "scrape_no")).alias("latest"),
            F.min(when(shows_results(), col("scraped_at"))).alias("first_results_at"),
        )
        .select("trial_id", "latest.*", "first_results_at")
    )
    store = Store(spark, out_dir)
    table = KeyedTable(store, "registry_state", registry_state.schema, ["trial_id"])
    quarantine = quarantine_flow(store, "registry_state", scrapes.filter(~is_valid))
    run_available_now(
        store, {"registry_state": (registry_state, table.upsert), **quarantine}
    )
    return table.read()


def stream_daily_scrapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count scrapes, records, withdrawals and posted results per day and registry.

    Each micro-batch deduplicates scrapes and daily records against stored tables. A redelivered row
    is therefore counted once however late it arrives, and executors hold no unbounded state.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    raw_scrapes = raw.stream("registry_scrapes", files_per_batch)
    scrapes = raw_scrapes.dropna(subset="scraped_at").select(
        col("scraped_at").cast("date").alias("scrape_day"),
        "scrape_no",
        "trial_id",
        (col("trial_status") == WITHDRAWN_STATUS).alias("is_withdrawn"),
        shows_results().alias("shows_results"),
    )
    registries = RegistryDirectory(raw.read("registry_prefixes"))
    group_cols = ["scrape_day", "registry"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified = materialize(
            registries.classify(batch_df, with_eu_prefix("trial_id"))
        )
        new_scrapes = append_deduplicated(
            store, "distinct_scrapes", classified, "scrape_day", "scrape_no", batch_id
        )
        records = new_scrapes.select(*group_cols, "trial_id").dropna(subset="trial_id")
        new_records = append_deduplicated(
            store, "daily_records", records, "scrape_day", "trial_id", batch_id
        )
        counts = new_scrapes.selectExpr(
            *group_cols,
            "1L AS n_scrapes",
            "bigint(is_withdrawn) AS n_withdrawn",
            "bigint(shows_results) AS n_with_results",
        ).unionByName(
            new_records.selectExpr(*group_cols, "1L AS n_records"),
            allowMissingColumns=True,
        )
        add_to_totals(store, "daily_scrapes", counts, group_cols, batch_id)
        release(classified)

    quarantine = quarantine_flow(
        store, "daily_scrapes", raw_scrapes.filter("scraped_at IS NULL")
    )
    run_available_now(store, {"daily_scrapes": (scrapes, process_batch), **quarantine})
    return read_totals(store, "daily_scrapes", _DAILY_SCHEMA)
