"""Merge each study's records from all registries into a single golden record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    isnotnull,
    min_by,
    struct,
    when,
)

from trialtide.functions.parsing import parse_number
from trialtide.functions.text import null_if_empty, split_on
from trialtide.operators.joins import lookup_join
from trialtide.operators.reshape import stack
from trialtide.plans.database.duplicates import precedence
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.linkage.trial_clusters import with_cluster_primary
from trialtide.sources.scratch import materialize, release
from trialtide.sources.store import Store

COMPARED_FIELDS = ("phase", "target_enrollment", "trial_status", "rcd_auto", "scd_auto")
# Title wording varies by registry, so differing titles are not treated as conflicts.
MERGED_FIELDS = ("public_title", *COMPARED_FIELDS)

_SEPARATOR = ", "


def _first_non_null_by_precedence(field: str, value_col: str) -> Column:
    return min_by(value_col, when(isnotnull(field), col("precedence")))


def merge_cluster_records(records: DataFrame) -> DataFrame:
    """Return each cluster's earliest registration date and first non-null values by `precedence`.

    Uses a single aggregation, so even a very large cluster is reduced before the shuffle.
    """
    conflicts = (when(F.min(field) != F.max(field), field) for field in COMPARED_FIELDS)
    return records.groupBy("cluster_primary").agg(
        count("*").alias("n_trials"),
        F.min("date_registration").alias("date_registration"),
        *(
            _first_non_null_by_precedence(field, field).alias(field)
            for field in MERGED_FIELDS
        ),
        _first_non_null_by_precedence("rcd_auto", "id").alias("rcd_from"),
        null_if_empty(concat_ws(_SEPARATOR, *conflicts)).alias("conflicts"),
    )


def find_field_conflicts(records: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each trial's value for every conflicting `field`, and whether the merge chose it."""
    conflicting_studies = studies.dropna(subset="conflicts").select(
        "cluster_primary", "conflicts", struct(*COMPARED_FIELDS).alias("taken")
    )
    values = (
        {
            "field": field,
            "value": col(field).cast("string"),
            "is_taken": col(field) == col("taken")[field],
        }
        for field in COMPARED_FIELDS
    )
    members = lookup_join(records, conflicting_studies, "cluster_primary", "inner")
    unpivoted = stack(
        members, values, keep=["cluster_primary", "id", "trialid", "conflicts"]
    )
    has_conflict = array_contains(split_on("conflicts", _SEPARATOR), col("field"))
    return unpivoted.filter(has_conflict).dropna(subset="value").drop("conflicts")


def merge_study_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one record per study, filling nulls in the preferred record from its other records.

    A study is a cluster of trials connected by shared trial numbers. `conflicts` lists the fields
    on which they differ, and the conflicting values are exported with their trials for review.
    """
    database = DerivedDatabase(spark, data_dir)
    store = Store(spark, out_dir)
    trials = database.cleaned_trials.select(
        "id",
        "trialid",
        precedence().alias("precedence"),
        "date_registration",
        *MERGED_FIELDS,
    ).withColumn("target_enrollment", parse_number("target_enrollment"))
    records = materialize(with_cluster_primary(trials, database.numbers))
    studies = store.save("studies", merge_cluster_records(records))
    store.deliver("study_conflicts", find_field_conflicts(records, studies))
    release(records)
    return studies
