"""Timing, yield and inter-rater agreement of the manual results search. Reads the raw tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, try_divide

from trialtide.functions.logic import first_match
from trialtide.operators.joins import add_group_stats
from trialtide.operators.ranking import keep_last
from trialtide.operators.reshape import stack
from trialtide.plans.database.results import is_main_type
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.ingest.search_form import SearchForm
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize


def _read_finished_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fully completed search form responses."""
    form = SearchForm(RawTables(spark, data_dir).read("survey_csv_records"))
    return form.responses().filter("finished AND progress = 100")


def search_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of the completed searches."""
    return (
        _read_finished_searches(spark, data_dir)
        .agg(
            count("*").alias("n_responses"),
            F.min("start_date").alias("search_start"),
            F.max("end_date").alias("search_end"),
        )
        .selectExpr(
            "*", "date(search_start) AS first_day", "date(search_end) AS last_day"
        )
    )


def _read_latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Yes/No `results_found` answer for each searcher and trial."""
    answers = _read_finished_searches(spark, data_dir).filter(
        "searcher IS NOT NULL AND trial_id IS NOT NULL AND results_found IN ('Yes', 'No')"
    )
    latest = keep_last(
        answers, ["searcher", "trial_id"], "end_date", "file_name", "record_no"
    )
    return latest.selectExpr(
        "searcher", "trial_id", "results_found = 'Yes' AS said_yes"
    )


def reconcile_searches(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Assign each in-scope trial a status by comparing search answers with recorded results."""
    database = DerivedDatabase(spark, data_dir, protocol)
    trials = materialize(
        database.cleaned_trials.filter("is_searched_cutoff_1").select("id", "trialid")
    )
    answers = (
        _read_latest_answers(spark, data_dir)
        .groupBy(col("trial_id").alias("trialid"))
        .agg(count("*").alias("n_searchers"), count_if("said_yes").alias("n_yes"))
    )
    result_counts = (
        database.results_of(trials).groupBy("id").agg(count("*").alias("n_results"))
    )
    status_conditions = {
        "unsearched": expr("n_searchers = 0"),
        "conflict": expr("n_yes NOT IN (0, n_searchers)"),
        "not_entered": expr("n_yes > 0 AND n_results = 0"),
        "overlooked": expr("n_yes = 0 AND n_results > 0"),
    }
    counts = (
        trials.join(answers, "trialid", "left")
        .join(result_counts, "id", "left")
        .fillna(0)
    )
    return counts.withColumn("status", first_match(status_conditions, "settled"))


def searcher_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa between each searcher and the other searchers of the same trials.

    Pair counts are derived from each trial's Yes and total answer counts, which avoids a self-join
    to enumerate the pairs.
    """
    answers = add_group_stats(
        materialize(_read_latest_answers(spark, data_dir)),
        "trial_id",
        expr("count(*) - 1 AS n_others"),
        expr("count_if(said_yes) AS n_yes"),
    )
    pair_stats = (
        answers.filter("n_others > 0")
        .groupBy("searcher")
        .agg(
            expr("sum(n_others) AS n_pairs"),
            expr("sum(if(said_yes, n_yes - 1, n_others - n_yes)) AS n_agree"),
            expr("sum(if(said_yes, n_others, 0)) / sum(n_others) AS own_yes"),
            expr("sum(n_yes - int(said_yes)) / sum(n_others) AS other_yes"),
        )
    )
    expected_agreement = expr("own_yes * other_yes + (1 - own_yes) * (1 - other_yes)")
    kappa = try_divide(
        expr("n_agree / n_pairs") - expected_agreement, 1 - expected_agreement
    )
    return pair_stats.select("searcher", "n_pairs", "n_agree", kappa.alias("kappa"))


def search_strategy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results, trials and exclusively found trials per search strategy and engine."""
    manual_results = RawTables(spark, data_dir).latest("manual_results")
    grains = [
        {"grain": "engine", "search_engine": col("search_engine")},
        {"grain": "strategy", "search_engine": None},
    ]
    group_cols = ["grain", "search_type", "search_engine"]
    # Both windows run on aggregated data, so no window partition has more rows than the output.
    trial_window = Window.partitionBy("grain", "trialid")
    return (
        stack(
            manual_results.filter(is_main_type()),
            grains,
            keep=["trialid", "search_type"],
        )
        .filter("trialid IS NOT NULL")
        .groupBy(*group_cols, "trialid")
        .count()
        .withColumn(
            "is_first", row_number().over(trial_window.orderBy(group_cols)) == 1
        )
        .withColumn("is_sole", count("*").over(trial_window) == 1)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("n_results"),
            count("*").alias("n_trials"),
            count_if("is_sole").alias("n_sole_trials"),
            count_if("is_first").alias("n_first"),
        )
        .withColumn(
            "coverage", expr("n_trials / sum(n_first) OVER (PARTITION BY grain)")
        )
        .drop("n_first")
    )
