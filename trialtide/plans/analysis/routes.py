"""Results by publication route, and the overlap between routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    size,
    unix_date,
    when,
)

from trialtide.functions.logic import if_else, recode
from trialtide.operators.ranking import rank_by_preference, rows_at_group_max
from trialtide.operators.reshape import stack
from trialtide.operators.sets import set_combinations, venn_regions
from trialtide.plans.analysis.characteristics import country_group
from trialtide.plans.analysis.study import Study, is_full_result_by
from trialtide.plans.database.results import ROUTE_TYPES, is_main_type
from trialtide.plans.database.tables import open_database
from trialtide.protocol import (
    ARTICLE,
    DEFAULT_PROTOCOL,
    PREPRINT,
    REGISTRY_SUMMARY,
    Protocol,
)
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

# Route display labels for result counts (RESULT_LABELS) and for set diagrams (SET_LABELS).
RESULT_LABELS = {
    PREPRINT: "Full Preprint",
    ARTICLE: "Full Journal Article",
    REGISTRY_SUMMARY: "Registry Results",
}
SET_LABELS = {
    PREPRINT: "Preprint",
    ARTICLE: "Journal Article",
    REGISTRY_SUMMARY: "Registry Results",
}


def _trial_routes(study: Study, labels: dict[str, str]) -> DataFrame:
    """Return `n_results` per cohort trial and route used; other result types get a null `route`."""
    count_cols = {
        labels[pub_type]: f"n_{route}" for route, pub_type in ROUTE_TYPES.items()
    }
    is_included = is_full_result_by(study.protocol.published_by)
    trials = study.cohort_with(is_included, "n_results", *count_cols.values())
    rows = [
        {"route": label, "n_results": col(column)}
        for label, column in count_cols.items()
    ]
    n_other = col("n_results") - sum(map(col, count_cols.values()))
    rows.append({"route": None, "n_results": n_other})
    return stack(trials, rows, keep=study.cohort.columns).filter("n_results > 0")


def route_counts(study: Study) -> DataFrame:
    """Count included results per route: overall, by country group and by registration timing."""
    levels = {
        "route": "all",
        "country": country_group(),
        "registration": if_else(
            "retrospective_registration", "Retrospective", "Prospective"
        ),
    }
    rows = (
        {"breakdown": breakdown, "level": level} for breakdown, level in levels.items()
    )
    return (
        stack(_trial_routes(study, RESULT_LABELS), rows, keep=["route", "n_results"])
        .groupBy("breakdown", "route", "level")
        .agg(F.sum("n_results").alias("n_results"))
    )


def route_sets(study: Study) -> DataFrame:
    """Return the distinct pairs of trial `id` and `route` among the included results."""
    return _trial_routes(study, SET_LABELS).select("id", "route")


def combination_counts(sets: DataFrame) -> DataFrame:
    """Count trials per exact combination of routes, ranked by descending count."""
    n_routes = size("members")
    counts = set_combinations(sets, "id", "route", list(SET_LABELS.values())).select(
        when(n_routes > 0, array_join("members", " + "))
        .otherwise("None")
        .alias("combination"),
        n_routes.alias("n_routes"),
        col("n").alias("n_trials"),
    )
    # An unpartitioned window is safe here: three routes produce at most eight rows.
    display_window = Window.orderBy(desc("n_trials"), "combination")
    return counts.withColumn("display_order", row_number().over(display_window))


def region_counts(sets: DataFrame) -> DataFrame:
    """Count trials in each of the seven regions of the three-route Venn diagram."""
    flag_to_route = dict(
        zip(("in_preprint", "in_article", "in_registry"), SET_LABELS.values())
    )
    return venn_regions(sets, "id", "route", flag_to_route).withColumnRenamed(
        "n", "n_trials"
    )


def results_by_route(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count included results per route: overall, by country group and by registration timing."""
    return route_counts(Study.for_totals(spark, data_dir, protocol))


def trial_route_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Return the distinct trial-route pairs and export them as CSV."""
    trial_routes = route_sets(Study.open(spark, data_dir, protocol))
    return Store(spark, out_dir).deliver("trial_route_sets", trial_routes)


def route_combinations(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count trials by their exact combination of routes, for an UpSet plot."""
    return combination_counts(route_sets(Study.for_totals(spark, data_dir, protocol)))


def route_venn_regions(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the trial count and proportion for each region of the three-route Venn diagram."""
    return region_counts(route_sets(Study.for_totals(spark, data_dir, protocol)))


def latest_trial_results(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return each trial's most recent full results, ranked by route.

    No cutoff applies. If none of a trial's full results has a date, all of them are returned. Ties
    on date are ranked in the order article, preprint, registry summary.
    """
    results = open_database(spark, data_dir, protocol).results.filter("id IS NOT NULL")
    projected = results.select("id", "row_no", "pub_type", "doi", "date_publication")
    epoch_day = coalesce(unix_date("date_publication"), lit(float("-inf")))
    full_results = materialize(
        projected.filter(is_main_type()).withColumn("day", epoch_day)
    )
    latest = materialize(rows_at_group_max(full_results, "id", "day").drop("day"))
    return rank_by_preference(
        latest, "id", "pub_type", list(ROUTE_TYPES.values()), "row_no"
    )
