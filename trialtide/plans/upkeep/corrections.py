"""Apply manually reviewed corrections to scraped completion dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialtide.functions.logic import first_match
from trialtide.operators.checks import require_no_violations
from trialtide.operators.joins import flag_exists, lookup_join, update_rows
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.sources.key_ranges import RangeTable
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

DATES_TABLE = "completion_dates"

_DATES_SCHEMA = "id string, trialid string, rcd date, scd date, outcome string"


def validate_corrections(corrections: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each correction, or null if the correction is valid."""
    key_counts = flag_exists(
        corrections.groupBy("trialid").count(), dates, "trialid", "is_known"
    )
    reasons = {
        "unknown_trialid": ~col("is_known"),
        "repeated_trialid": col("count") > 1,
    }
    rejected = key_counts.select(
        "trialid", first_match(reasons).alias("reason")
    ).dropna(subset="reason")
    return lookup_join(corrections, materialize(rejected), "trialid", null_matches=True)


def apply_corrections(dates: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply the valid corrections to the dates and record each trial's `outcome`."""
    updates = validated.filter("reason IS NULL").selectExpr(
        "trialid", "rcd", "scd", "'updated' AS outcome"
    )
    ambiguous = (
        validated.filter("reason = 'repeated_trialid'").select("trialid").distinct()
    )
    updated = update_rows(
        dates.withColumn("outcome", lit("untouched")), updates, "trialid"
    )
    return update_rows(
        updated, ambiguous.withColumn("outcome", lit("ambiguous")), "trialid"
    )


def apply_completion_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Update stored completion dates from the latest manual reviews, without inserting trials.

    The first run initializes the table from the scrapes. Corrections with an unknown or duplicate
    trial ID are quarantined; with `strict`, they fail the run before any correction is applied.
    Only files containing changed rows are rewritten.
    """
    database = DerivedDatabase(spark, data_dir)
    store = Store(spark, out_dir)
    table = RangeTable(store, DATES_TABLE, _DATES_SCHEMA, "trialid")
    if not store.versions(DATES_TABLE):
        initial_columns = "rcd_auto AS rcd", "scd_auto AS scd", "'untouched' AS outcome"
        table.upsert(
            database.cleaned_trials.selectExpr("id", "trialid", *initial_columns)
        )

    dates = table.read()
    corrections = database.raw.latest("manual_trials").dropna(subset="rcd")
    validated = materialize(
        validate_corrections(
            corrections.select("row_no", "trialid", "rcd", "scd"), dates
        )
    )
    rejected = validated.dropna(subset="reason")
    if strict:
        require_no_violations(rejected, "Some completion corrections cannot be applied")
    store.quarantine("completion_corrections", rejected)
    # Reprocess trials corrected by earlier runs, since their outcome may no longer apply.
    corrected_keys = dates.filter("outcome != 'untouched'").select("trialid")
    affected_keys = corrected_keys.union(validated.select("trialid")).distinct()
    table.merge(
        affected_keys, lambda existing, _: apply_corrections(existing, validated)
    )
    return table.read()
