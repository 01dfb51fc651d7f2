"""Audits of the results and trials excluded from the main analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from trialtide.functions.identifiers import without_eu_prefix
from trialtide.functions.logic import is_true
from trialtide.operators.funnel import (
    Criteria,
    Funnel,
    attrition_funnel,
    first_failure,
    write_funnel,
)
from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import keep_last
from trialtide.plans.analysis.study import Study, screening_criteria
from trialtide.plans.database.duplicates import precedence
from trialtide.plans.database.results import NO_TRN
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.raw import RawTables
from trialtide.sources.store import Store

_ALL_RESULTS = "all_results"


def _result_criteria(protocol: Protocol) -> Criteria:
    return {
        "is_pub_main": col("is_pub_main"),
        "not_in_pp_analysis": ~col("is_included"),
        "has_trn": col("trn") != NO_TRN,
        "has_cd": col("rcd_auto").isNotNull(),
        "has_cd_pp": col("rcd_auto") <= protocol.completed_by,
        "has_pub_date": col("date_publication").isNotNull(),
        "has_pub_date_pp": col("is_pub_date_cutoff_1"),
    }


def result_funnel(flagged_results: DataFrame, protocol: Protocol) -> Funnel:
    """Build the funnel of exclusion reasons for full results. Remaining rows are unexplained."""
    return attrition_funnel(flagged_results, _result_criteria(protocol), _ALL_RESULTS)


def late_registrations(study: Study) -> DataFrame:
    """Return registrations of eligible trials whose completion date is past the cutoff or null."""
    excluded = study.database.trials.filter("is_eligible_study AND NOT is_rcd_cutoff_1")
    registrations = study.database.numbered_registrations
    return lookup_join(
        registrations, excluded.select("id", "rcd_auto"), "id", "inner"
    ).selectExpr(*registrations.columns, "n_trn > 1 AS is_secondary", "rcd_auto")


def secondary_counts(registrations: DataFrame) -> DataFrame:
    """Count secondary registrations and the distinct trials they belong to."""
    return registrations.filter("is_secondary").agg(
        count("*").alias("n_registrations"), count_distinct("id").alias("n_trials")
    )


def screen_excluded_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Count excluded results by reason, and save the unexplained ones for manual review."""
    results = Study.open(spark, data_dir, protocol).flagged_results
    save = partial(Store(spark, out_dir).save, "unexplained_results")
    return write_funnel(results, _result_criteria(protocol), _ALL_RESULTS, save).counts


def completion_excluded_registrations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export the registrations of trials excluded by completion date, and count the secondary ones.

    Only the preferred registry's date was screened, so another registry's date might qualify.
    """
    store = Store(spark, out_dir)
    excluded = late_registrations(Study.open(spark, data_dir, protocol))
    stored = store.deliver("completion_excluded_registrations", excluded)
    store.report("secondary_registrations", secondary_counts(stored))
    return stored


def secondary_registry_completion(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Check whether a secondary registry's completion date, as of the cutoff, would have qualified.

    This reads `registry_scrapes`, so `data_dir` must contain the raw tables.
    """
    scrapes = RawTables(spark, data_dir).read("registry_scrapes")
    scrapes_to_cutoff = scrapes.filter(
        col("scraped_at").cast("date") <= protocol.completed_by
    )
    snapshot = keep_last(
        scrapes_to_cutoff, "trial_id", "scraped_at", "scrape_no"
    ).withColumnRenamed("relevant_comp_date", "rcd_secondary")
    secondary = late_registrations(Study.open(spark, data_dir, protocol)).filter(
        "is_secondary"
    )
    return lookup_join(
        secondary, snapshot, {"trial_id": without_eu_prefix("trn")}
    ).select(
        "trn",
        "id",
        "rcd_auto",
        "scraped_at",
        "rcd_secondary",
        expr(
            "rcd_secondary IS NOT NULL AND NOT rcd_secondary <=> rcd_auto AS is_discrepant"
        ),
        is_true(col("rcd_secondary") <= protocol.completed_by).alias("would_qualify"),
    )


def cohort_lost_to_duplicates(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Find studies excluded only because their primary record fails, and propose a replacement."""
    return find_studies_lost_to_deduplication(
        Study.open(spark, data_dir, protocol).database.trials
    )


def find_studies_lost_to_deduplication(trials: DataFrame) -> DataFrame:
    """Return primary records that fail screening but have a duplicate that passes.

    `proposed_id` is the passing duplicate with the highest precedence.
    """
    eligible_duplicates = (
        trials.filter("is_analysis_pop_cutoff_1 AND is_dupe")
        .groupBy("dupe_primary")
        .agg(count("*").alias("n_lost"), F.min(precedence())["id"].alias("proposed_id"))
    )
    screened = trials.select(
        col("id").alias("dupe_primary"),
        col("trialid").alias("primary_trialid"),
        first_failure(screening_criteria()).alias("failed_criterion"),
    )
    return screened.filter("failed_criterion IS NOT NULL").join(
        eligible_duplicates, "dupe_primary"
    )
