"""Lookup table for finding a study by any of its registration numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trialtide.functions.logic import is_true
from trialtide.plans.analysis.study import is_in_cohort
from trialtide.plans.database.build import Build
from trialtide.plans.database.results import is_main_type
from trialtide.plans.database.stage_tables import BUILD_SUMMARY
from trialtide.plans.database.tables import BuiltDatabase
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.store import Store


def directory_entries(database: BuiltDatabase) -> DataFrame:
    """Join each registration to its trial and per-trial aggregates using bucketed joins."""
    trials = database.trials.select(
        "id",
        "trialid",
        "trial_status",
        "rcd_auto",
        is_true(is_in_cohort()).alias("in_cohort"),
    )
    trials = database.registrations_by_id.add_totals(trials, n_registrations=count("*"))
    trials = database.results_by_id.add_totals(
        trials,
        n_results=count("*"),
        first_full_result=F.min(when(is_main_type(), col("date_publication"))),
    )
    entries = database.registrations_by_id.with_parents(
        trials.fillna(0, subset="n_results")
    )
    return entries.select("trn", "registry", "n_trn", *trials.columns)


def registration_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Map each registration number to its primary trial, with that trial's status and results.

    Reads the completed build in `data_dir`. If it contains only raw tables, the database is first
    built in `out_dir`.
    """
    store = Store(spark, data_dir)
    if not store.versions(BUILD_SUMMARY):
        build = Build(data_dir, Store(spark, out_dir), protocol)
        build.clean()
        build.deduplicate()
        return directory_entries(BuiltDatabase(build.store, protocol, build.label))
    return directory_entries(BuiltDatabase(store, protocol))
