"""Checks for duplicates left unresolved by single-hop deduplication on shared trial numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, min_by

from trialtide.functions.text import normalize_words
from trialtide.operators.checks import find_duplicates, require_no_violations
from trialtide.operators.joins import remap_keys
from trialtide.operators.reshape import union_labelled
from trialtide.plans.database.duplicates import find_shared_trial_numbers
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.sources.scratch import materialize


def check_deduplication(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    strict: bool = False,
) -> DataFrame:
    """List the trial numbers and trials that single-hop deduplication does not fully resolve.

    If `strict` is set, any violation raises an error.
    """
    database = DerivedDatabase(spark, data_dir, protocol)
    shared = materialize(
        find_shared_trial_numbers(database.numbers).selectExpr(
            "trn", "id", "winner.id AS winner"
        )
    )
    links = database.links

    def find_conflicts(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        return (
            df.groupBy(key_col)
            .agg(count_distinct(value_col).alias("n"))
            .filter("n > 1")
        )

    def count_refs_to_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("id").count().join(links.select("id"), "id", "semi")

    rules = {
        "split_number": find_conflicts(
            remap_keys(shared, links, "id", "dupe_primary"), "trn", "id"
        ),
        "several_primaries": find_conflicts(
            shared.filter("id != winner"), "id", "winner"
        ),
        "chained_primary": count_refs_to_duplicates(
            links.selectExpr("dupe_primary AS id")
        ),
        "result_on_duplicate": count_refs_to_duplicates(database.results),
    }
    violations = union_labelled(
        {rule: df.toDF("subject", "n") for rule, df in rules.items()}, "rule"
    )
    if strict:
        require_no_violations(violations, "Duplicates are not fully resolved")
    return violations


def find_duplicate_title_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicates: trials with the same normalized title but no shared trial number."""
    database = DerivedDatabase(spark, data_dir)
    keyed = database.reviewed.withColumn("title_key", normalize_words("public_title"))
    deduped = keyed.select("id", "trialid", "row_no", "title_key").join(
        database.links, "id", "anti"
    )
    first_id = min_by("id", "row_no").alias("first_id")
    duplicates = find_duplicates(
        materialize(deduped).dropna(subset="title_key"), "title_key", first_id
    )
    return duplicates.selectExpr(
        "id", "trialid", "title_key", "dupe_count AS n_trials", "first_id"
    )
