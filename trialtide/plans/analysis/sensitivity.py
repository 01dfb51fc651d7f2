"""Sensitivity analyses of the reporting rate under alternative protocol settings."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
)

from trialtide.functions.logic import first_match, is_true
from trialtide.functions.numbers import sum_if
from trialtide.operators.joins import fill_missing_groups
from trialtide.operators.reshape import summary_rows
from trialtide.plans.analysis.study import SCREENING_FLAGS, Study
from trialtide.plans.database.results import is_main_or_interim_type, is_main_type
from trialtide.plans.database.tables import open_database
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.small import literal_table

COMPLETION_CUTOFFS = tuple(
    date(2020, month, monthrange(2020, month)[1]) for month in range(3, 13)
)
PUBLICATION_CUTOFFS = tuple(
    date(2020 + month // 12, month % 12 + 1, 15) for month in range(3, 14)
)


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("rate", try_divide("n_trials_with_results", "n_trials"))


def completion_dates(study: Study) -> DataFrame:
    """Return the latest completion date and its source for each cohort or published trial.

    `is_listed` flags the rows used in the main analysis: cohort trials with a manually verified
    date, and other trials with a date from a publication.
    """
    publication_dates = study.measures.selectExpr(
        "id", "stated_completion AS publication", "n_results > 0 AS has_results"
    )
    registry_dates = study.cohort.selectExpr(
        "id", "rcd_auto AS auto", "rcd_manual AS manual", "true AS in_cohort"
    )
    sources = ("auto", "manual", "publication")
    latest_date = greatest(*sources)
    return registry_dates.join(publication_dates, "id", "full").select(
        "id",
        latest_date.alias("latest_date_completion"),
        first_match({source: col(source) == latest_date for source in sources}).alias(
            "source"
        ),
        is_true("in_cohort").alias("in_cohort"),
        expr("in_cohort AND has_results AS has_results"),
        expr("if(in_cohort, manual, publication) IS NOT NULL AS is_listed"),
    )


def latest_completion_rates(study: Study) -> DataFrame:
    """Compute the reporting rate for trials whose latest completion date meets the cutoff."""
    meets_cutoff = col("latest_date_completion") <= study.protocol.completed_by
    variants = {"as_reported": col("is_listed"), "cohort_only": col("in_cohort")}
    rows = (
        {
            "variant": variant,
            "n_from_manual": count_if(predicate & (col("source") == "manual")),
            "n_from_publication": count_if(
                predicate & (col("source") == "publication")
            ),
            "n_trials": count_if(predicate & meets_cutoff),
            "n_trials_with_results": count_if(
                predicate & meets_cutoff & col("has_results")
            ),
        }
        for variant, predicate in variants.items()
    )
    return _with_rate(summary_rows(completion_dates(study), rows))


def scenario_rates(study: Study) -> DataFrame:
    """Compute the per-protocol rate and three alternatives in a single pass over the results."""
    trials = study.cohort_with(
        is_main_or_interim_type(), "n_results", "n_interim", "n_followed_up"
    )
    all_trials, zero = lit(True), lit(0)
    # Scenario -> (trial predicate, full result count column, interim result count).
    scenarios = {
        "per_protocol": (all_trials, "n_results", zero),
        "study_completion": (
            col("scd_auto") <= study.protocol.completed_by,
            "n_results",
            zero,
        ),
        "interim": (all_trials, "n_results", col("n_interim")),
        "follow_up": (all_trials, "n_followed_up", zero),
    }
    rows = (
        {
            "scenario": scenario,
            "n_trials": count_if(predicate),
            "n_results": sum_if(predicate, col(n_full_col) + n_interim),
            "n_interim_results": sum_if(predicate, n_interim),
            "n_trials_with_results": count_if(
                predicate & (col(n_full_col) + n_interim > 0)
            ),
        }
        for scenario, (predicate, n_full_col, n_interim) in scenarios.items()
    )
    return _with_rate(summary_rows(trials, rows))


def _next_cutoff(date_col: Column, cutoffs: Sequence[date]) -> Column:
    return first_match({cutoff: date_col <= cutoff for cutoff in sorted(cutoffs)})


def latest_completion_dates(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return each trial's latest completion date across scraped, manual and publication sources."""
    dates = completion_dates(Study.open(spark, data_dir, protocol)).filter("is_listed")
    return dates.select("id", "latest_date_completion", "source", "in_cohort")


def sensitivity_latest_completion(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Recompute the reporting rate for trials whose latest completion date meets the cutoff."""
    return latest_completion_rates(Study.for_totals(spark, data_dir, protocol))


def sensitivity_reporting_rates(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compare reporting rates for full study completion, interim results and extended follow-up."""
    return scenario_rates(Study.for_totals(spark, data_dir, protocol))


def reporting_rate_cutoff_grid(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    completion_cutoffs: Sequence[date] = COMPLETION_CUTOFFS,
    publication_cutoffs: Sequence[date] = PUBLICATION_CUTOFFS,
) -> DataFrame:
    """Recompute cohort size and rate for each completion cutoff and each later publication cutoff.

    Trials are pre-aggregated by the earliest completion and publication cutoffs they meet, so only
    the small table of counts is exploded across the cutoff pairs.
    """
    database = open_database(spark, data_dir, protocol, with_ids=False)
    base_criteria = " AND ".join(
        flag for flag in SCREENING_FLAGS if flag != "is_rcd_cutoff_1"
    )
    eligible_trials = database.primary_trials(base_criteria, "rcd_auto")
    full_results = database.results_for(eligible_trials).filter(is_main_type())
    first_dates = full_results.groupBy("id").agg(
        F.min("date_publication").alias("first_result")
    )
    binned_counts = (
        eligible_trials.join(first_dates, "id", "left")
        .groupBy(
            _next_cutoff(col("rcd_auto"), completion_cutoffs).alias("completed"),
            _next_cutoff(col("first_result"), publication_cutoffs).alias("published"),
        )
        .count()
    )

    is_complete = expr("completed <= completion_cutoff")
    is_published = is_complete & expr("published <= publication_cutoff")
    counts = (
        binned_counts.withColumn(
            "completion_cutoff", explode(lit(list(completion_cutoffs)))
        )
        .withColumn("publication_cutoff", explode(lit(list(publication_cutoffs))))
        .groupBy("completion_cutoff", "publication_cutoff")
        .agg(
            sum_if(is_complete, "count").alias("n_trials"),
            sum_if(is_published, "count").alias("n_trials_with_results"),
        )
    )
    pairs = (
        pair
        for pair in product(completion_cutoffs, publication_cutoffs)
        if pair[0] < pair[1]
    )
    grid = literal_table(
        spark, pairs, "completion_cutoff date, publication_cutoff date"
    )
    return _with_rate(
        fill_missing_groups(counts, grid, zero=["n_trials", "n_trials_with_results"])
    )
