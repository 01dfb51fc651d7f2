"""Screening of trials and results against the inclusion criteria."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialtide.operators.funnel import (
    Criteria,
    Funnel,
    attrition_funnel,
    outcome_counts,
    write_funnel,
)
from trialtide.plans.analysis.study import Study, screening_criteria
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.store import Store

TRIAL_COUNT_NAMES = {"n_passed": "n_included", "n_failed": "n_excluded"}


def _evaluate_trial_criteria(
    study: Study, criteria: Criteria | None
) -> tuple[DataFrame, Criteria, str]:
    criteria = criteria or screening_criteria()
    flag_cols = (condition.alias(name) for name, condition in criteria.items())
    flagged_trials = study.database.trials.select("id", "trialid", *flag_cols)
    return flagged_trials, {name: col(name) for name in criteria}, "ictrp_all"


def trial_funnel(study: Study, criteria: Criteria | None = None) -> Funnel:
    """Build the trial attrition funnel from ordered criteria, defaulting to those of the study."""
    return attrition_funnel(*_evaluate_trial_criteria(study, criteria))


def screen_trials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    criteria: Criteria | None = None,
) -> DataFrame:
    """Count the trials included and excluded at each criterion, and save the remaining trials."""
    funnel_args = _evaluate_trial_criteria(
        Study.open(spark, data_dir, protocol), criteria
    )
    funnel = write_funnel(
        *funnel_args, partial(Store(spark, out_dir).save, "screened_trials")
    )
    return funnel.counts.withColumnsRenamed(TRIAL_COUNT_NAMES)


def screening_counts(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count trials by screening step and observed outcome, for the flow diagram."""
    return outcome_counts(
        trial_funnel(Study.for_totals(spark, data_dir, protocol)).counts
    )


def analysis_cohort(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the cohort of completed, eligible, manually confirmed and deduplicated trials."""
    return Study.open(spark, data_dir, protocol).cohort


def result_inclusion_flags(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the inclusion flags for each result.

    A result is included if it is a full result of a cohort trial, published by the cutoff.
    """
    return Study.open(spark, data_dir, protocol).flagged_results.select(
        "origin",
        "row_no",
        "id",
        "pub_type",
        "date_publication",
        "date_completion",
        "is_trial_included",
        "is_pub_date_cutoff_1",
        "is_pub_main",
        "is_included",
    )
