"""Plan the study's next search round using registry data as of a later cutoff."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr

from trialtide.functions.identifiers import scrape_key
from trialtide.functions.logic import fill_missing, first_match, is_true
from trialtide.operators.joins import fill_missing_groups, lookup_join
from trialtide.operators.ranking import keep_last
from trialtide.plans.database.results import is_main_type
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.database.trials import add_eligibility_flags
from trialtide.protocol import ARTICLE, DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

OPEN_ACTIONS = ("follow_up", "search_again", "first_search")
ACTIONS = ("drop", "done", *OPEN_ACTIONS)


def rescreen_trials(
    trials: DataFrame, scrapes: DataFrame, cutoff: date, protocol: Protocol
) -> DataFrame:
    """Rescreen trials using their latest scrape before the cutoff, adding two non-null flags.

    `was_searched` is the original screening result. `is_due` is true if the scrape passes the same
    screening with completion before the cutoff and no manual review excludes the trial.
    """
    before_cutoff = scrapes.filter(col("scraped_at").cast("date") < cutoff)
    latest_scrapes = keep_last(
        before_cutoff, "trial_id", "scraped_at", "scrape_no"
    ).selectExpr(
        "trial_id",
        "trial_status",
        "relevant_comp_date AS rcd_auto",
        "tabular_results",
        "potential_other_results",
    )
    original = trials.withColumn("was_searched", is_true("is_searched_cutoff_1"))
    current = lookup_join(
        original.drop(*latest_scrapes.columns),
        latest_scrapes,
        {"trial_id": scrape_key("trialid")},
    )
    flagged = add_eligibility_flags(
        current, replace(protocol, completed_by=cutoff - timedelta(days=1))
    )
    is_approved = expr(
        "is_clinical_trial_manual AND is_covid_manual AND is_not_withdrawn_manual"
    )
    return flagged.withColumn(
        "is_due", is_true("is_searched_cutoff_1") & fill_missing(is_approved, True)
    )


def search_actions(rescreened: DataFrame, results: DataFrame) -> DataFrame:
    """Assign an action to each due or previously searched trial, based on all its full results."""
    result_stats = (
        results.filter(is_main_type())
        .groupBy("id")
        .agg(
            count("*").alias("n_results"),
            bool_or(col("pub_type") == ARTICLE).alias("has_article"),
        )
    )
    conditions = (
        ~col("is_due"),
        col("has_article"),
        col("n_results") > 0,
        col("was_searched"),
    )
    return (
        rescreened.filter("is_due OR was_searched")
        .join(result_stats, "id", "left")
        .select(
            "id",
            "trialid",
            "trial_status",
            col("rcd_auto").alias("rcd"),
            fill_missing("n_results", 0).alias("n_results"),
            first_match(dict(zip(ACTIONS, conditions)), ACTIONS[-1]).alias("action"),
        )
    )


def plan_next_search_round(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2020, 10, 1),
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Rescreen all trials as of the day before `cutoff` and assign their search actions.

    The action is 'drop' if a trial is no longer due, 'done' if it has a journal article,
    'follow_up' if it has other full results, and otherwise 'search_again' or 'first_search'.
    Trials with the last three actions are exported with one row per registration number, and
    trial counts are reported for every action.
    """
    database = DerivedDatabase(spark, data_dir, protocol)
    store = Store(spark, out_dir)
    scrapes = database.raw.read("registry_scrapes")
    rescreened = rescreen_trials(
        database.trials.filter("NOT is_dupe"), scrapes, cutoff, protocol
    )
    plan, registrations = run_concurrently(
        spark,
        lambda: store.save("search_plan", search_actions(rescreened, database.results)),
        lambda: database.numbered_registrations.select(
            "id", "n_trn", "trn", "registry"
        ),
    )
    open_trials = plan.filter(col("action").isin(*OPEN_ACTIONS))
    # Join from the registrations side so Spark can split skewed trials with many registrations.
    matched = lookup_join(registrations, open_trials, "id", "inner")
    unmatched = open_trials.join(registrations.select("id").distinct(), "id", "anti")
    worklist = unmatched.unionByName(matched, allowMissingColumns=True)
    counts = plan.groupBy("action").agg(count("*").alias("n_trials"))
    actions = literal_table(spark, zip(ACTIONS), "action string")
    run_concurrently(
        spark,
        lambda: store.export(
            "search_worklist", worklist.orderBy("action", "id", "n_trn")
        ),
        lambda: store.report(
            "search_actions", fill_missing_groups(counts, actions, "n_trials")
        ),
    )
    return plan
