"""Analyses of the time from trial completion to publication, in days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    percentile,
    sort_array,
    when,
)

from trialtide.functions.numbers import percentage
from trialtide.functions.text import format_list
from trialtide.operators.categories import order_levels_by
from trialtide.operators.joins import fill_missing_groups, lookup_join
from trialtide.operators.reshape import stack
from trialtide.plans.analysis.study import (
    ROUTES,
    WITH_INTERIM,
    Study,
    unpivot_routes,
    fill_missing_routes,
)
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

_SEGMENTS = {
    "both": "publication_preprint AND publication_article",
    "preprint_only": "publication_preprint AND NOT publication_article",
    "article_only": "publication_article AND NOT publication_preprint",
}
_LAGS = {
    (
        "both",
        "preprint_to_article",
    ): "time_publication_article - time_publication_preprint",
    ("both", "time_to_preprint"): "time_publication_preprint",
    ("both", "time_to_article"): "time_publication_article",
    ("preprint_only", "time_to_preprint"): "time_publication_preprint",
    ("preprint_only", "follow_up"): "time_publication_article",
    ("article_only", "time_to_article"): "time_publication_article",
}


def _select_time_columns(times: DataFrame, routes: Sequence[str]) -> DataFrame:
    prefixes = ("date_publication", "publication", "time_publication")
    route_cols = (f"{prefix}_{route}" for route in routes for prefix in prefixes)
    return times.select("id", "date_completion", "date_cutoff", *route_cols)


def time_table(study: Study) -> DataFrame:
    """Return each trial's first publication date, event flag and days to publication per route.

    Covers the four main routes plus a fifth that includes interim results.
    """
    return _select_time_columns(study.times, [*ROUTES, WITH_INTERIM])


def follow_up_table(study: Study) -> DataFrame:
    """Return the `time_table` columns for the four main routes, using the follow-up cutoff."""
    return _select_time_columns(study.follow_up_times, ROUTES)


def negative_time_counts(times: DataFrame) -> DataFrame:
    """Count trials with a negative time to publication for each route."""
    counts = (
        unpivot_routes(times)
        .groupBy("route")
        .agg(
            expr("count_if(event) AS n_published"),
            expr("count_if(time < 0) AS n_negative"),
            expr("count_if(time < 0 AND event) AS n_negative_published"),
        )
    )
    pct = percentage("n_negative", "n_published", 1).cast("double")
    return fill_missing_routes(counts, zero=counts.columns[1:]).withColumn(
        "pct_negative", pct
    )


def lag_summary(times: DataFrame) -> DataFrame:
    """Compute each lag's count and quartiles for trials with a preprint, an article or both."""
    rows = (
        {
            "segment": segment,
            "measure": measure,
            "days": when(expr(_SEGMENTS[segment]), expr(days_expr)),
        }
        for (segment, measure), days_expr in _LAGS.items()
    )
    # Exact percentiles are cheap here: one counter per distinct value, and values are whole days.
    quartiles = (
        stack(times, rows)
        .groupBy("segment", "measure")
        .agg(count("days").alias("n"), percentile("days", [0.25, 0.5, 0.75]).alias("q"))
    )
    lag_groups = literal_table(
        times.sparkSession, _LAGS, "segment string, measure string"
    )
    return fill_missing_groups(quartiles, lag_groups, zero="n").selectExpr(
        "segment",
        "measure",
        "n",
        "bround(q[0], 1) AS q1",
        "q[1] AS median",
        "bround(q[2], 1) AS q3",
        "q[2] - q[0] AS iqr",
    )


def registry_sentence(study: Study) -> DataFrame:
    """Count trials with registry results and list their days to posting and registries as text."""
    trials = study.times.filter("publication_summary")
    posting_times = materialize(
        trials.selectExpr("id", "time_publication_summary AS days")
    )
    registrations = lookup_join(
        study.database.registrations, posting_times, "id", "semi"
    )
    # collect_set is safe here: cardinality is bounded by the date range or the registry directory.
    return posting_times.unionByName(registrations, allowMissingColumns=True).agg(
        count("days").alias("n_trials"),
        format_list(sort_array(collect_set("days"))).alias("days_text"),
        format_list(sort_array(collect_set("registry"))).alias("registries_text"),
    )


def time_to_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export each cohort trial's days to publication per route as CSV, censored at the cutoff."""
    times = time_table(Study.open(spark, data_dir, protocol))
    return Store(spark, out_dir).deliver("time_to_publication", times)


def time_to_publication_follow_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export days to publication as CSV, using extended follow-up to include late results."""
    times = follow_up_table(Study.open(spark, data_dir, protocol))
    return Store(spark, out_dir).deliver("time_to_publication_follow_up", times)


def early_publication_counts(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count trials with a negative time to publication, which are excluded from the main curves."""
    return negative_time_counts(Study.for_totals(spark, data_dir, protocol).times)


def route_lag_summary(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Summarise time to preprint, time to article and preprint-to-article lag, in days."""
    return lag_summary(Study.for_totals(spark, data_dir, protocol).times)


def registry_results_report(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Build a text summary of when trials posted registry results and where they are registered."""
    return registry_sentence(Study.for_totals(spark, data_dir, protocol))


def registry_speed_ranking(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Rank source registries by their published trials' mean days to publication, ascending.

    As in the main curves, the `n_negative` trials published before completion have no valid time
    to publication: they are counted in `n_published` but excluded from the mean.
    """
    times = Study.for_totals(spark, data_dir, protocol).times.filter("publication_any")
    days_expr = "if(time_publication_any >= 0, time_publication_any, NULL) AS days"
    published_trials = materialize(times.selectExpr("source_register", days_expr))
    counts = published_trials.groupBy("source_register").agg(
        count("*").alias("n_published"), count_if(isnull("days")).alias("n_negative")
    )
    ranking = order_levels_by(published_trials, "source_register", "days")
    ranking = ranking.toDF("source_register", "n", "mean_days", "display_order").drop(
        "n"
    )
    return lookup_join(counts, ranking, "source_register", null_matches=True)
