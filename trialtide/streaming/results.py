"""Streaming jobs over snapshots of the manually curated results sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, try_divide

from trialtide.functions.logic import fill_missing
from trialtide.operators.joins import lookup_join
from trialtide.operators.survival import first_event_dates
from trialtide.plans.analysis.study import Study, is_full_result_by
from trialtide.plans.database.results import is_bad_record, route_predicates
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.increments import (
    KeyedTable,
    add_to_totals,
    append_deduplicated,
    read_totals,
)
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize, release
from trialtide.sources.store import Store
from trialtide.streaming.runner import FILES_PER_BATCH, run_available_now

_RATES_SCHEMA = "snapshot_date date, n_rows bigint, n_results bigint, n_trials_with_results bigint, rate double"


def stream_new_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert one row per distinct result, with its first and last snapshot dates."""
    key_cols = ["trialid", "doi", "pmid", "url"]
    results = (
        RawTables(spark, data_dir)
        .stream("manual_results", files_per_batch)
        .groupBy(key_cols)
        .agg(
            expr(
                "min(struct(snapshot_date, row_no, pub_type, date_publication)) AS first"
            ),
            F.max("snapshot_date").alias("last_snapshot"),
        )
        .selectExpr(
            "first.row_no AS first_row_no",
            *key_cols,
            "first.pub_type",
            "first.date_publication",
            "first.snapshot_date AS first_snapshot",
            "last_snapshot",
            "bigint(datediff(first.snapshot_date, first.date_publication)) AS days_to_find",
        )
    )
    store = Store(spark, out_dir)
    table = KeyedTable(store, "findings", results.schema, key_cols)
    run_available_now(store, {"findings": (results, table.upsert)})
    return table.read()


def stream_first_publications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each trial's first publication date per route from its latest snapshot.

    Dates are aggregated per snapshot and the upsert keeps the latest snapshot, so a correction can
    move a date later while a late-arriving row from an older snapshot has no effect.
    """
    routes = {
        f"first_{route}": predicate for route, predicate in route_predicates().items()
    }
    first_publications = (
        RawTables(spark, data_dir)
        .stream("manual_results", files_per_batch)
        .dropna(subset="trialid")
        .groupBy("trialid", "snapshot_date")
        .agg(
            count("*").alias("n_results"),
            *first_event_dates("date_publication", routes),
        )
    )
    store = Store(spark, out_dir)
    table = KeyedTable(
        store,
        "first_publications",
        first_publications.schema,
        ["trialid"],
        ["snapshot_date"],
    )
    run_available_now(store, {"first_publications": (first_publications, table.upsert)})
    return table.read()


def _get_cohort_id_mapping(study: Study) -> DataFrame:
    """Map the `trialid` of each cohort trial and its linked duplicates to the cohort `id`."""
    cohort_ids = study.cohort.selectExpr("trialid", "id", "false AS is_dupe")
    duplicate_ids = study.database.links.selectExpr(
        "trialid", "dupe_primary AS id", "true AS is_dupe"
    )
    return cohort_ids.union(
        lookup_join(duplicate_ids, cohort_ids.select("id"), "id", "semi")
    )


def stream_reporting_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally compute the cohort's reporting rate for each snapshot of the results sheet.

    The cohort is stored on the first run and stays fixed, so that the rates are comparable. Each
    micro-batch adds its row and result counts to the totals, and counts a trial only if it had no
    earlier result in that snapshot.
    """
    store = Store(spark, out_dir)
    plans = {
        "cohort_numbers": lambda: _get_cohort_id_mapping(
            Study.for_totals(spark, data_dir, protocol)
        )
    }
    (id_mapping,) = store.stage_all(plans, "fixed").values()
    cohort_size = id_mapping.filter("NOT is_dupe").count()

    date_col = "snapshot_date"
    is_dropped = fill_missing(is_bad_record(protocol), protocol.drop_unknown)
    is_result = is_full_result_by(protocol.published_by) & ~is_dropped
    derived_cols = {"rate": try_divide("n_trials_with_results", lit(cohort_size))}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trial_counts = materialize(
            batch_df.groupBy(date_col, "trialid")
            .agg(count("*").alias("n_rows"), count_if("is_result").alias("n_results"))
            .join(id_mapping, "trialid", "left")
            .selectExpr(
                date_col, "id", "n_rows", "if(id IS NULL, 0, n_results) AS n_results"
            )
        )
        reporting_trials = trial_counts.filter("n_results > 0").select(date_col, "id")
        new_trials = append_deduplicated(
            store, "reporting_trials", reporting_trials, date_col, "id", batch_id
        )
        new_trial_counts = new_trials.selectExpr(
            date_col, "1L AS n_trials_with_results"
        )
        counts = trial_counts.drop("id").unionByName(
            new_trial_counts, allowMissingColumns=True
        )
        add_to_totals(
            store, "snapshot_rates", counts, [date_col], batch_id, derived_cols
        )
        release(trial_counts)

    raw_results = RawTables(spark, data_dir).stream("manual_results", files_per_batch)
    results = raw_results.select(date_col, "trialid", is_result.alias("is_result"))
    run_available_now(store, {"snapshot_rates": (results, process_batch)})
    return read_totals(store, "snapshot_rates", _RATES_SCHEMA)
