"""Streaming job that screens trial records from the ICTRP export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, min_by

from trialtide.functions.logic import first_match, is_true
from trialtide.operators.joins import flag_exists
from trialtide.plans.database.trials import is_intervention, is_withdrawn_in_export
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.increments import KeyedTable
from trialtide.sources.raw import RawTables
from trialtide.sources.store import Store
from trialtide.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    quarantine_flow,
)


def stream_trial_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert a screening decision per trial: its exclusion reason or manual review status.

    The decision uses the trial's first record in export order, regardless of arrival order. The
    reviewed trials are stored on the first run, so that all decisions use the same snapshot.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    records = raw.stream("ictrp_trials", files_per_batch)
    reviewed_trials = store.reuse(
        "reviewed_trials",
        "fixed",
        raw.latest("manual_trials").select("trialid").distinct,
    )
    exclusions = {
        "not_2020": ~is_true(col("date_registration") >= protocol.registered_from),
        "not_intervention": ~is_intervention(),
        "withdrawn": is_withdrawn_in_export(),
        "no_title": isnull("public_title"),
    }
    screened = (
        records.dropna(subset="trialid")
        .select(
            "trialid", "row_no", first_match(exclusions, "queued").alias("decision")
        )
        .groupBy("trialid")
        .agg(
            F.min("row_no").alias("row_no"),
            min_by("decision", "row_no").alias("decision"),
            count("*").alias("n_records"),
        )
    )
    table = KeyedTable(store, "screening_decisions", screened.schema, ["trialid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decision = expr("if(decision = 'queued' AND is_reviewed, 'reviewed', decision)")
        flagged = flag_exists(batch_df, reviewed_trials, "trialid", "is_reviewed")
        table.upsert(
            flagged.withColumn("decision", decision).drop("is_reviewed"), batch_id
        )

    quarantine = quarantine_flow(
        store, "screening_decisions", records.filter("trialid IS NULL")
    )
    run_available_now(
        store, {"screening_decisions": (screened, process_batch), **quarantine}
    )
    return table.read()
