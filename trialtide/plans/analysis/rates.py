"""Reporting rates: the proportion of cohort trials with full results by the cutoff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    expr,
    lit,
    row_number,
    split,
    transform,
    trim,
)

from trialtide.functions.numbers import fraction_label, percent_label, sum_or_zero
from trialtide.operators.joins import lookup_join
from trialtide.operators.summaries import rate_by_group
from trialtide.plans.analysis.study import Study
from trialtide.protocol import DEFAULT_PROTOCOL, NO_COUNTRY, Protocol


def overall_rate(study: Study) -> DataFrame:
    """Return one row with the cohort size, result count, trials with results and reporting rate."""
    rate = rate_by_group(
        study.outcomes, [], "has_results", sum_or_zero("n_results").alias("total")
    )
    return rate.withColumn("rate_label", percent_label("n_flagged", "n")).selectExpr(
        "n AS n_trials",
        "total AS n_results",
        "n_flagged AS n_trials_with_results",
        "rate",
        "rate_label",
    )


def registry_rates(study: Study) -> DataFrame:
    """Compute the reporting rate per registry, counting registrations rather than trials."""
    outcomes = study.outcomes.select("id", "has_results")
    registrations = lookup_join(study.database.registrations, outcomes, "id", "inner")
    # An unpartitioned window is safe here: there is only one row per known registry.
    display_window = Window.orderBy("n", asc_nulls_last("registry"))
    return rate_by_group(registrations, "registry", "has_results").select(
        "registry",
        col("n").alias("n_reg"),
        col("n_flagged").alias("n_results"),
        col("rate").alias("prop_results"),
        fraction_label("n_flagged", "n").alias("label"),
        row_number().over(display_window).alias("display_order"),
    )


def reporting_rate(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute the overall proportion of cohort trials with a full result by the cutoff."""
    return overall_rate(Study.for_totals(spark, data_dir, protocol))


def reporting_rate_by_registry(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compare reporting rates across registries; a cross-registered trial counts in each one."""
    return registry_rates(Study.for_totals(spark, data_dir, protocol))


def reporting_rate_by_country(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute the reporting rate per country, counting a trial in every country it lists.

    `weighted_trials` splits each trial equally among its countries, so it sums to the cohort size.
    """
    countries = transform(split("countries", ","), lambda name: trim(name))
    trial_countries = (
        Study.for_totals(spark, data_dir, protocol)
        .outcomes.withColumn("names", array_except(countries, lit(["", NO_COUNTRY])))
        .selectExpr(
            "has_results",
            "greatest(size(names), 1) AS k",
            "explode_outer(names) AS country",
        )
    )
    return rate_by_group(
        trial_countries,
        "country",
        "has_results",
        expr("count_if(k > 1) AS n_multinational"),
        expr("sum(1 / k) AS weighted_trials"),
    ).selectExpr(
        "country",
        "n AS n_trials",
        "n_multinational",
        "n_flagged AS n_trials_with_results",
        "rate",
        "weighted_trials",
    )
