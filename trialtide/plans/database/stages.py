"""Standalone jobs for the cleaning and deduplication stages, each reading from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from trialtide.plans.database.duplicates import (
    rank_duplicates,
    find_shared_trial_numbers,
)
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.database.trials import quarantine_records
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

_IDENTITY_COLUMNS = ("id", "row_no", "trialid", "source_register")
_SCRAPE_COLUMNS = ("trial_status", "pcd", "scd_auto", "rcd_auto", "tabular_results")
_REVIEW_COLUMNS = ("clinical_trial", "covid", "withdrawn", "scd_manual", "rcd_manual")
_SCREENING_COLUMNS = (
    "rcd_auto",
    "scd_auto",
    "rcd_manual",
    "is_intervention",
    "is_reg_2020",
    "is_not_withdrawn",
    "is_eligible_study",
    "is_rcd_cutoff_1",
    "has_auto_reg_results_cutoff_1",
    "is_searched_cutoff_1",
    "is_clinical_trial_manual",
    "is_covid_manual",
    "is_not_withdrawn_manual",
    "is_rcd_cutoff_1_manual",
    "is_analysis_pop_cutoff_1",
)
TRIAL_FLAGS = (*_IDENTITY_COLUMNS, *_SCREENING_COLUMNS, "is_dupe", "dupe_primary")


def integrate_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Assign each exported trial a database id and join its registry scrape and manual review.

    Records with a missing or duplicate `trialid` are quarantined, or raise an error if `strict`.
    """
    database = DerivedDatabase(spark, data_dir)
    quarantine_records(database.raw.read("ictrp_trials"), Store(spark, out_dir), strict)
    return database.cleaned_trials.select(
        *_IDENTITY_COLUMNS,
        *_SCRAPE_COLUMNS,
        "potential_other_results",
        "registry_scraped",
        *_REVIEW_COLUMNS
    )


def clean_trials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Save every trial with all source columns and its eligibility flags; return the flags."""
    cleaned = DerivedDatabase(spark, data_dir, protocol).cleaned_trials
    return (
        Store(spark, out_dir)
        .save("clean_trials", cleaned)
        .select(*_IDENTITY_COLUMNS, *_SCREENING_COLUMNS)
    )


def clean_registrations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each trial's own, manual and export-listed registration numbers with their registries."""
    database = DerivedDatabase(spark, data_dir)
    registrations = database.registries.classify(database.numbers, "trn")
    return Store(spark, out_dir).save(
        "clean_registrations",
        registrations.select("id", "n_trn", "source", "trn", "registry"),
    )


def clean_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Save the manual and verified results as one table, joined to trial ids."""
    database = DerivedDatabase(spark, data_dir, protocol)
    return Store(spark, out_dir).save(
        "clean_results", database.results_of(database.ids)
    )


def duplicate_trial_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the trials that share each registration number and export the audit as CSV."""
    database = DerivedDatabase(spark, data_dir)
    audit = rank_duplicates(
        materialize(find_shared_trial_numbers(database.numbers)), database.registries
    )
    return Store(spark, out_dir).deliver("duplicate_trial_audit", audit)


def deduplicate_trials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Save all trials with duplicates flagged and linked to their primary; return the flags."""
    trials = DerivedDatabase(spark, data_dir, protocol).trials
    return Store(spark, out_dir).save("deduplicate_trials", trials).select(*TRIAL_FLAGS)


def deduplicate_registrations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save deduplicated registrations, assigned to primary trials and numbered by preference."""
    registrations = DerivedDatabase(spark, data_dir).numbered_registrations
    return Store(spark, out_dir).save("deduplicate_registrations", registrations)


def deduplicate_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Save all results, remapping those of duplicate trials to the primary trial."""
    results = DerivedDatabase(spark, data_dir, protocol).results
    return Store(spark, out_dir).save("deduplicate_results", results)
