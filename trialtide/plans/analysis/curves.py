"""Kaplan-Meier analyses of time to publication. Negative times are excluded unless noted."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr

from trialtide.functions.logic import first_match
from trialtide.operators.joins import fill_missing_groups
from trialtide.operators.reshape import pivot_longer, stack
from trialtide.operators.survival import (
    competing_incidence,
    cumulative_incidence,
    curve_summary,
    daily_counts,
    daily_counts_with_entry,
    delayed_entry_curve,
    kaplan_meier,
    logrank_test,
    risk_table,
)
from trialtide.plans.analysis.characteristics import categories, with_categories
from trialtide.plans.analysis.study import (
    ROUTES,
    Study,
    with_any_route_event,
    unpivot_routes,
    fill_missing_routes,
)
from trialtide.plans.database.results import ROUTE_TYPES
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.small import literal_table

RISK_TABLE_DAYS = (0, 30, 60, 90, 120, 150, 180, 210)

_STRATUM_COLUMNS = ["variable", "level"]
_STEP_COLUMNS = ["time", "n_risk", "n_event", "n_censor"]
_ESTIMATE_COLUMNS = ["survival", "incidence", "incidence_lower", "incidence_upper"]


def route_curves(times: DataFrame) -> DataFrame:
    """Estimate each route's curve and confidence band with negative times dropped vs. set to 0."""
    negative_time_rules = [
        {"negative_rule": "drop", "time": col("time")},
        {"negative_rule": "clamp", "time": expr("greatest(time, 0)")},
    ]
    keys = ["negative_rule", "route"]
    estimate = kaplan_meier(
        stack(unpivot_routes(times), negative_time_rules, keep=["route", "event"]), keys
    )
    return cumulative_incidence(estimate, keys).select(
        *keys, *_STEP_COLUMNS, *_ESTIMATE_COLUMNS
    )


def route_risk_table(
    times: DataFrame, days: Sequence[int] = RISK_TABLE_DAYS
) -> DataFrame:
    """Count the trials at risk, published and censored per route on the given days."""
    return _build_risk_table(daily_counts(unpivot_routes(times), "route"), days)


def _build_risk_table(counts: DataFrame, days: Sequence[int]) -> DataFrame:
    table = risk_table(counts, "route", days)
    grid = literal_table(
        counts.sparkSession, product(ROUTES, days), "route string, time bigint"
    )
    return fill_missing_groups(table, grid, zero=table.drop(*grid.columns).columns)


def _with_entry_day(times: DataFrame) -> DataFrame:
    """Add `entry` (days from completion to registration); unpivot to a row per trial and route."""
    entry_day = datediff("date_registration", "date_completion").cast("bigint")
    return unpivot_routes(times.withColumn("entry", entry_day), "entry")


def stratum_curves(study: Study) -> DataFrame:
    """Estimate the any-route curve for each phase, registry and country group."""
    trials = with_categories(study, with_any_route_event(study.times), "time", "event")
    variables = [category.column for category in categories(study.protocol)]
    subjects = pivot_longer(
        trials, ["time", "event"], variables, *_STRATUM_COLUMNS, drop_nulls=False
    )
    return kaplan_meier(subjects, _STRATUM_COLUMNS)


def publication_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate the proportion of trials published by each day after completion, with 95% CIs."""
    return route_curves(Study.for_totals(spark, data_dir, protocol).times)


def publication_risk_table(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    days: Sequence[int] = RISK_TABLE_DAYS,
) -> DataFrame:
    """Return the at-risk, published and censored counts for the publication curves."""
    return route_risk_table(Study.for_totals(spark, data_dir, protocol).times, days)


def delayed_entry_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate left-truncated publication curves, with trials at risk only once registered.

    For a trial registered after completion, publication is not observable before registration. The
    main curves count it as unpublished during that period, which underestimates early publication.
    """
    subjects = _with_entry_day(Study.for_totals(spark, data_dir, protocol).times)
    curves = cumulative_incidence(
        delayed_entry_curve(subjects, "entry", "route"), "route"
    )
    return curves.select(
        "route", "time", "n_enter", *_STEP_COLUMNS[1:], *_ESTIMATE_COLUMNS
    )


def delayed_entry_risk_table(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    days: Sequence[int] = RISK_TABLE_DAYS,
) -> DataFrame:
    """Return the at-risk, published, censored and entry counts for the delayed-entry curves."""
    subjects = _with_entry_day(Study.for_totals(spark, data_dir, protocol).times)
    return _build_risk_table(daily_counts_with_entry(subjects, "entry", "route"), days)


def stratified_publication_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate publication curves stratified by phase, registry and country."""
    curves = stratum_curves(Study.for_totals(spark, data_dir, protocol))
    return curves.selectExpr(
        *_STRATUM_COLUMNS, *_STEP_COLUMNS, "1 - survival AS incidence"
    )


def median_time_to_publication(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    horizon: int = 120,
) -> DataFrame:
    """Compute the quartile, median and restricted mean time to publication for each stratum.

    The mean is restricted to `horizon` days.
    """
    curves = stratum_curves(Study.for_totals(spark, data_dir, protocol))
    return curve_summary(curves, _STRATUM_COLUMNS, horizon).withColumnRenamed(
        "n", "n_trials"
    )


def logrank_by_registration(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Run a log-rank test per route, comparing retrospective and prospective registrations."""
    times = Study.for_totals(spark, data_dir, protocol).times
    exposure_col = "retrospective_registration"
    test_stats = logrank_test(
        unpivot_routes(times, exposure_col), exposure_col, "route"
    )
    zero_fill_cols = ["n", "observed", "expected", "variance"]
    return fill_missing_routes(test_stats, zero=zero_fill_cols).withColumnRenamed(
        "n", "n_trials"
    )


def first_route_incidence(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate cumulative incidence of first publication, treating routes as competing risks."""
    first_route_conditions = {
        route: expr(f"date_publication_{route} = date_publication_any")
        for route in ROUTE_TYPES
    }
    first_route_conditions["unclassified"] = col("event")
    subjects = with_any_route_event(Study.for_totals(spark, data_dir, protocol).times)
    subjects = subjects.withColumn("route", first_match(first_route_conditions))
    return competing_incidence(subjects, "route", list(first_route_conditions))
