"""Sensitivity of result counts and the reporting rate to the null-handling rules in cleaning."""

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from trialtide.operators.joins import flag_exists
from trialtide.plans.analysis.study import Study, is_full_result_by
from trialtide.plans.database.results import NO_TRN, combine_results, is_main_type
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.scratch import materialize


def sensitivity_cleaning_rules(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute result counts and the rate for each `drop_unknown` and `null_matches` combination."""
    database = DerivedDatabase(spark, data_dir, protocol, with_ids=False)
    cohort = materialize(Study(database, protocol).cohort.select("id"))
    trial_lookup = materialize(database.owners)
    n_trials = cohort.count()
    manual, verified = (
        database.raw.latest(name) for name in ("manual_results", "verified_results")
    )
    is_included = col("in_cohort") & is_full_result_by(protocol.published_by)

    def evaluate_scenario(**overrides: bool) -> DataFrame:
        results = combine_results(
            manual, verified, trial_lookup, replace(protocol, **overrides)
        )
        n_reporting = count_distinct(when(is_included, col("id")))
        return flag_exists(results, cohort, "id", "in_cohort").agg(
            *(lit(value).alias(name) for name, value in overrides.items()),
            expr("count_if(origin = 'manual') AS n_manual"),
            expr("count_if(origin = 'verified') AS n_verified"),
            count_if(is_included).alias("n_results"),
            n_reporting.alias("n_trials_with_results"),
            try_divide(n_reporting, lit(n_trials)).alias("rate"),
            count_if(is_main_type() & (col("trn") == NO_TRN)).alias("n_no_trn"),
        )

    rows = (
        evaluate_scenario(drop_unknown=a, null_matches=b)
        for a, b in product((True, False), repeat=2)
    )
    return reduce(DataFrame.union, rows)
