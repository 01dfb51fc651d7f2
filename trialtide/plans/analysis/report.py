"""Restartable end-to-end pipeline for all of the report's tables, figure data and metrics."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trialtide.operators.reshape import union_labelled
from trialtide.plans.analysis import (
    curves,
    exclusions,
    rates,
    routes,
    sensitivity,
    timing,
)
from trialtide.plans.analysis.characteristics import characteristics_table
from trialtide.plans.analysis.screening import trial_funnel
from trialtide.plans.analysis.searches import search_period
from trialtide.plans.analysis.study import Study
from trialtide.plans.database.build import Build
from trialtide.plans.database.tables import BuiltDatabase, DerivedDatabase
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.raw import RawTables
from trialtide.sources.store import Plans, Store

CSV_TABLES = (
    "time_to_publication",
    "time_to_publication_follow_up",
    "trial_route_sets",
    "completion_excluded_registrations",
)

# Metric name -> (source table, optional row filter, column).
HEADLINE_METRICS = {
    "n_ictrp": ("trial_funnel", "step = 0", "n_passed"),
    "n_trials": ("reporting_rate", None, "n_trials"),
    "n_results": ("reporting_rate", None, "n_results"),
    "n_trials_with_results": ("reporting_rate", None, "n_trials_with_results"),
    "rate": ("reporting_rate", None, "rate"),
    "first_day": ("search_period", None, "first_day"),
    "last_day": ("search_period", None, "last_day"),
    "n_trials_pub_cd": ("published_completion_dates", None, "n_trials"),
    "n_any_pre": ("early_publications", "route = 'any'", "n_negative"),
    "median_preprint_article": (
        "route_lags",
        "measure = 'preprint_to_article'",
        "median",
    ),
    "rate_latest_completion": (
        "latest_completion_rates",
        "variant = 'as_reported'",
        "rate",
    ),
    "rate_study_completion": (
        "scenario_rates",
        "scenario = 'study_completion'",
        "rate",
    ),
    "rate_interim": ("scenario_rates", "scenario = 'interim'", "rate"),
    "rate_follow_up": ("scenario_rates", "scenario = 'follow_up'", "rate"),
    "n_unexplained_results": ("result_funnel", "name = 'has_pub_date_pp'", "n_passed"),
    "n_excluded_cross_registrations": (
        "secondary_registrations",
        None,
        "n_registrations",
    ),
    "n_excluded_cross_trials": ("secondary_registrations", None, "n_trials"),
}


def _build_analysis_plans(study: Study) -> Plans:
    """Return the plans for tables computed directly from the database."""
    results = study.flagged_results
    return {
        "trial_characteristics": partial(characteristics_table, study),
        "trial_funnel": lambda: trial_funnel(study).counts,
        "reporting_rate": partial(rates.overall_rate, study),
        "registry_rates": partial(rates.registry_rates, study),
        "results_by_route": partial(routes.route_counts, study),
        "trial_route_sets": partial(routes.route_sets, study),
        "time_to_publication": partial(timing.time_table, study),
        "time_to_publication_follow_up": partial(timing.follow_up_table, study),
        "published_completion_dates": lambda: study.outcomes.agg(
            count("published_completion").alias("n_trials")
        ),
        "publication_curves": lambda: curves.route_curves(study.times),
        "risk_table": lambda: curves.route_risk_table(study.times),
        "early_publications": lambda: timing.negative_time_counts(study.times),
        "route_lags": lambda: timing.lag_summary(study.times),
        "registry_results": partial(timing.registry_sentence, study),
        "latest_completion_rates": partial(sensitivity.latest_completion_rates, study),
        "scenario_rates": partial(sensitivity.scenario_rates, study),
        "result_funnel": lambda: exclusions.result_funnel(
            results, study.protocol
        ).counts,
        "completion_excluded_registrations": partial(
            exclusions.late_registrations, study
        ),
    }


def _build_summary_plans(tables: Mapping[str, DataFrame]) -> Plans:
    """Return the plans for tables derived from the saved analysis tables."""
    trial_routes = tables["trial_route_sets"]
    excluded = tables["completion_excluded_registrations"]
    return {
        "route_combinations": partial(routes.combination_counts, trial_routes),
        "route_venn_regions": partial(routes.region_counts, trial_routes),
        "secondary_registrations": partial(exclusions.secondary_counts, excluded),
    }


def _extract_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    metrics = {
        name: tables[table].filter(row_filter or "true").select(col(column).alias(name))
        for name, (table, row_filter, column) in HEADLINE_METRICS.items()
    }
    return union_labelled(metrics, "number").agg(
        *(F.max(name).alias(name) for name in metrics)
    )


def study_report_numbers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    survey_dir: str | None = None,
) -> DataFrame:
    """Save the data for every table and figure in the report, and return the headline metrics.

    With raw tables as input, the database in `out_dir` is updated first, and reruns reuse any
    up-to-date tables in `<out_dir>/report`. With a built database or the published CSV tables, all
    analyses are recomputed. Search form records are read from `survey_dir` (default: `data_dir`).
    """
    store = Store(spark, out_dir)
    survey_dir = survey_dir or data_dir
    study, version = Study.open(spark, data_dir, protocol), uuid4().hex
    if isinstance(study.database, DerivedDatabase):
        build = Build(data_dir, store, protocol)
        build.clean()
        build.deduplicate()
        study = Study(BuiltDatabase(store, protocol, build.label), protocol)
        version = RawTables(spark, survey_dir).fingerprint(
            "survey_csv_records", settings=build.label
        )

    report_store = Store(spark, f"{store.root}/report")
    plans = {
        **_build_analysis_plans(study),
        "search_period": partial(search_period, spark, survey_dir),
    }
    if not all(report_store.is_current(name, version) for name in plans):
        study.pin()
    tables = report_store.stage_all(plans, version)
    tables |= report_store.stage_all(_build_summary_plans(tables), version)
    report_store.export_all({name: tables[name] for name in CSV_TABLES}, version)
    return _extract_headline_metrics(tables)
