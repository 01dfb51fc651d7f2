"""Models of reporting odds and time to publication, with uncertainty estimates.

Like the analyses, these jobs read either the raw tables or a completed build.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trialtide.operators.life_table import bootstrap_incidence, fit_weibull_by_group
from trialtide.operators.regression import Fit, cox_regression, logistic_regression
from trialtide.plans.analysis.study import (
    Study,
    with_any_route_event,
    unpivot_routes,
    fill_missing_routes,
)
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.small import literal_table

COVARIATES = {
    "log_enrollment": "log1p(target_enrollment)",
    "retrospective": "retrospective_registration",
    "multinational": "contains(countries, ',')",
    "phase_3": "phase <=> 'Phase 3'",
}
MIN_EVENTS_TO_FORECAST = 10


def _with_covariates(trials: DataFrame) -> DataFrame:
    """Add the covariate columns, keeping only complete cases with non-negative enrollment."""
    columns = {name: F.expr(expr).cast("double") for name, expr in COVARIATES.items()}
    return (
        trials.filter("target_enrollment >= 0")
        .withColumns(columns)
        .dropna(subset=list(columns))
    )


def _build_ratio_table(
    spark: SparkSession, fit: Fit, terms: Iterable[str], ratio_col: str
) -> DataFrame:
    ratios = {
        term: (math.exp(coef), std_err)
        for term, (coef, std_err) in fit.estimates.items()
    }
    rows = (
        (term, *ratios.get(term, (None, None)), fit.n, fit.n_events) for term in terms
    )
    schema = f"term string, {ratio_col} double, std_error double, n_trials bigint, n_events bigint"
    return literal_table(spark, rows, schema)


def reporting_odds_model(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Fit a logistic regression on `COVARIATES` for whether a trial reported by the cutoff.

    Odds ratios and standard errors are null if they cannot be estimated from the data.
    """
    trials = _with_covariates(Study.for_totals(spark, data_dir, protocol).outcomes)
    terms = ["intercept", *COVARIATES]
    fit = logistic_regression(
        trials.withColumn("intercept", lit(1.0)), terms, "has_results"
    )
    return _build_ratio_table(spark, fit, terms, "odds_ratio").drop("n_events")


def publication_hazard_model(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Fit a Cox model on `COVARIATES` for the time to first publication.

    Hazard ratios and standard errors are null if they cannot be estimated from the data.
    """
    subjects = with_any_route_event(
        Study.for_totals(spark, data_dir, protocol).times
    ).filter("time >= 0")
    fit = cox_regression(_with_covariates(subjects), list(COVARIATES))
    return _build_ratio_table(spark, fit, COVARIATES, "hazard_ratio")


def forecast_reporting(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Forecast each route's median days to report and one-year reporting rate from a Weibull fit.

    Forecasts are null for routes with fewer than `MIN_EVENTS_TO_FORECAST` publications.
    """
    fits = fit_weibull_by_group(
        unpivot_routes(Study.for_totals(spark, data_dir, protocol).times), "route"
    )
    has_min_events = col("n_events") >= MIN_EVENTS_TO_FORECAST
    return (
        fill_missing_routes(fits, zero=["n", "n_events"])
        .withColumns(
            {name: when(has_min_events, col(name)) for name in ("shape", "scale")}
        )
        .withColumnRenamed("n", "n_trials")
        .selectExpr(
            "*",
            "scale * pow(ln(2), 1 / shape) AS median_days",
            "-expm1(-pow(365 / scale, shape)) AS share_by_365",
        )
    )


def bootstrap_incidence_band(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    days: Sequence[int] = (30, 60, 90, 120),
    n_resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap intervals for cumulative publication incidence at each of `days`."""
    subjects = with_any_route_event(Study.for_totals(spark, data_dir, protocol).times)
    return bootstrap_incidence(subjects, days, n_resamples, seed)
