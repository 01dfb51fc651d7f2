"""Reproduce the study's results from the published tables, without the raw sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import NumericType

from trialtide.functions.csv_text import MISSING
from trialtide.functions.logic import fill_missing
from trialtide.functions.text import as_text
from trialtide.operators.reshape import stack, union_labelled
from trialtide.plans.analysis import (
    curves,
    exclusions,
    rates,
    routes,
    sensitivity,
    timing,
)
from trialtide.plans.analysis.characteristics import characteristics_table
from trialtide.plans.analysis.screening import TRIAL_COUNT_NAMES, trial_funnel
from trialtide.plans.analysis.study import Study
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.store import Store

# Analysis name -> (key columns, function that builds the table from a Study).
ANALYSES = {
    "screen_trials": (
        ["step"],
        lambda study: trial_funnel(study).counts.withColumnsRenamed(TRIAL_COUNT_NAMES),
    ),
    "reporting_rate": ([], rates.overall_rate),
    "reporting_rate_by_registry": (["registry"], rates.registry_rates),
    "trial_characteristics": (["stratum", "variable", "level"], characteristics_table),
    "route_venn_regions": (
        ["in_preprint", "in_article", "in_registry"],
        lambda study: routes.region_counts(routes.route_sets(study)),
    ),
    "publication_curves": (
        ["negative_rule", "route", "time"],
        lambda study: curves.route_curves(study.times),
    ),
    "route_lag_summary": (
        ["segment", "measure"],
        lambda study: timing.lag_summary(study.times),
    ),
    "sensitivity_latest_completion": (["variant"], sensitivity.latest_completion_rates),
    "sensitivity_reporting_rates": (["scenario"], sensitivity.scenario_rates),
    "screen_excluded_results": (
        ["step"],
        lambda study: exclusions.result_funnel(
            study.flagged_results, study.protocol
        ).counts,
    ),
}
CSV_TABLES = {
    "time_to_publication": timing.time_table,
    "time_to_publication_follow_up": timing.follow_up_table,
    "trial_route_sets": routes.route_sets,
}


def _unpivot_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    key_parts = [fill_missing(as_text(df.schema[name]), MISSING) for name in keys] or [
        lit("all")
    ]
    measures = (
        {"measure": field.name, "value": col(field.name).cast("double")}
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    )
    return stack(
        df.withColumn("item", concat_ws("|", *key_parts)), measures, keep="item"
    )


def report_from_tables(
    spark: SparkSession,
    reporting_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Run the main analyses on the published CSV tables or a built database, and save the output.

    Returns all numeric measures in long format, with columns `analysis`, `item` (the row key within
    that analysis), `measure` and `value`.
    """
    study = Study.open(spark, reporting_dir, protocol)
    store = Store(spark, out_dir)
    study.pin()

    def run_analysis(name: str) -> DataFrame:
        keys, builder = ANALYSES[name]
        return _unpivot_measures(store.save(name, builder(study)), keys)

    outputs = run_concurrently(
        spark,
        *(partial(run_analysis, name) for name in ANALYSES),
        *(
            partial(store.export, name, builder(study))
            for name, builder in CSV_TABLES.items()
        ),
    )
    return union_labelled(dict(zip(ANALYSES, outputs)), "analysis")
