"""Characteristics of the cohort trials, overall and by reporting status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, format_string, when

from trialtide.functions.logic import if_else
from trialtide.functions.text import collapse_multivalued
from trialtide.operators.categories import Category, lump_rare, order_levels
from trialtide.operators.joins import lookup_join
from trialtide.operators.reshape import pivot_wider
from trialtide.operators.summaries import OVERALL, summary_table
from trialtide.plans.analysis.study import Study
from trialtide.protocol import DEFAULT_PROTOCOL, NO_COUNTRY, Protocol
from trialtide.sources.scratch import materialize

CROSS_REGISTERED = "Cross-registered"
MULTINATIONAL = "Multinational"
STRATA = ("With Results", "Without Results")


def country_group() -> Column:
    """Return the trial's country, or 'Multinational' if it lists several."""
    return collapse_multivalued("countries", ",", MULTINATIONAL)


def categories(protocol: Protocol) -> list[Category]:
    """Define how phase, registry and country are grouped and ordered in tables and figures."""
    rare_registries_label = f"Registries with <{protocol.min_registry_trials} trials"
    rare_countries_label = f"Countries with <{protocol.min_country_trials} trials"
    return [
        Category("phase", by_frequency=False),
        Category(
            "registry",
            protocol.min_registry_trials,
            rare_registries_label,
            first=(CROSS_REGISTERED,),
            last=(rare_registries_label,),
        ),
        Category(
            "countries",
            protocol.min_country_trials,
            rare_countries_label,
            last=(MULTINATIONAL, rare_countries_label, NO_COUNTRY),
        ),
    ]


def with_categories(study: Study, trials: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `id`, phase, registry, country and `extra_cols`, grouping rare category levels.

    `trials` must have one row per cohort trial.
    """
    return lump_rare(
        _materialize_characteristics(study, trials, *extra_cols),
        categories(study.protocol),
    )


def _materialize_characteristics(
    study: Study, trials: DataFrame, *extra_cols: str
) -> DataFrame:
    registries = study.database.registrations.groupBy("id").agg(
        when(count("*") > 1, CROSS_REGISTERED)
        .otherwise(F.max("registry"))
        .alias("registry")
    )
    characteristics = trials.join(registries, "id", "left").select(
        "id", "phase", "registry", country_group().alias("countries"), *extra_cols
    )
    return materialize(characteristics)


def characteristics_table(study: Study) -> DataFrame:
    """Compute enrollment quartiles and category level counts for each stratum."""
    stratified = study.outcomes.withColumn("reported", if_else("has_results", *STRATA))
    trials = _materialize_characteristics(
        study, stratified, "reported", "target_enrollment"
    )
    variables = categories(study.protocol)
    return summary_table(
        trials, "reported", STRATA, "target_enrollment", variables
    ).selectExpr(
        "stratum", "variable", "level", "level_order", "n", "pct", "q1", "median", "q3"
    )


def trial_category_labels(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Label each cohort trial with its registry and country group, and their display order."""
    study = Study.open(spark, data_dir, protocol)
    trials = with_categories(study, study.cohort)
    ordered_levels = order_levels(trials, categories(protocol))
    for variable in ("registry", "countries"):
        order_lookup = ordered_levels.filter(col("variable") == variable)
        order_lookup = order_lookup.select(
            "level", col("level_order").alias(f"{variable}_order")
        )
        trials = lookup_join(trials, order_lookup, {"level": variable})
    return trials.selectExpr(
        "id",
        "registry AS registry_label",
        "registry_order",
        "countries AS country_label",
        "countries_order AS country_order",
    )


def trial_characteristics(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Summarise enrollment, phase, registry and country, overall and by reporting status."""
    return characteristics_table(Study.for_totals(spark, data_dir, protocol))


def trial_characteristics_sheet(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Pivot the summary table for display, formatting cells as 'n (%)' or 'median (q1, q3)'."""
    q1, median, q3, pct = (
        bround(name).try_cast("decimal(38, 0)")
        for name in ("q1", "median", "q3", "pct")
    )
    cell_text = coalesce(
        when(median.isNotNull(), format_string("%s (%s, %s)", median, q1, q3)),
        when(pct.isNotNull(), format_string("%d (%s%%)", "n", pct)),
    )
    formatted = trial_characteristics(spark, data_dir, protocol).withColumn(
        "cell", cell_text
    )
    key_cols = ["variable", "level", "level_order"]
    pivoted = pivot_wider(formatted, key_cols, "stratum", [OVERALL, *STRATA], "cell")
    renamed = pivoted.toDF(*key_cols, "overall", "with_results", "without_results")
    return renamed.orderBy("variable", "level_order")
