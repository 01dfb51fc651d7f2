"""Duplicate checks, plausibility checks and column profiling for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, isnull, length, struct

from trialtide.functions.identifiers import doi_key
from trialtide.functions.numbers import count_distinct_with_null, sum_if
from trialtide.functions.text import as_text
from trialtide.operators.checks import find_duplicates, require_no_violations
from trialtide.operators.joins import fill_missing_groups, lookup_join
from trialtide.operators.reshape import pivot_longer, stack, union_labelled
from trialtide.plans.database.trials import deduplicate_by_trialid
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table


def check_repeated_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List export records that are full-row duplicates or have a duplicate trial key.

    If `strict` is set, any duplicate raises an error.
    """
    export = RawTables(spark, data_dir).read("ictrp_trials")
    first_row_no = F.min("row_no").alias("first_row_no")
    key_dupes = materialize(
        find_duplicates(export, ["trialid", "source_register"], first_row_no)
    )
    # Identical rows share a key, so only the few key duplicates are shuffled with all columns.
    row_dupes = find_duplicates(
        key_dupes.select(export.columns), export.drop("row_no").columns, first_row_no
    )
    duplicates = union_labelled(
        {"whole_row": row_dupes, "trial_key": key_dupes}, "rule"
    ).select("rule", "row_no", "trialid", "dupe_count", "first_row_no")
    if strict:
        require_no_violations(duplicates, "The trial export repeats records")
    return duplicates


def find_duplicate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate DOIs and flag those whose entries have conflicting values."""
    entries = RawTables(spark, data_dir).latest("manual_results")
    compared_fields = struct("pub_type", "date_publication", "date_completion")
    return find_duplicates(
        entries.withColumn("doi_key", doi_key("doi")).dropna(subset="doi_key"),
        "doi_key",
        count_distinct_with_null("trialid").alias("n_trials"),
        (F.min(compared_fields) != F.max(compared_fields)).alias("has_conflict"),
        F.min("row_no").alias("first_row_no"),
    ).selectExpr(
        "row_no",
        "doi_key",
        "trialid",
        "dupe_count",
        "n_trials",
        "has_conflict",
        "row_no = first_row_no AS is_first",
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scrapes and results with implausibly ordered dates, along with the gap in days."""
    raw = RawTables(spark, data_dir)
    scrapes = raw.read("registry_scrapes").selectExpr(
        "scrape_no AS source_row",
        "trial_id AS trial_key",
        "'primary_after_study' AS rule",
        "datediff(pcd, scd) AS gap_days",
    )
    date_col_by_rule = {
        "completed_after_published": "date_completion",
        "registered_after_published": "date_registration",
    }
    results = stack(
        lookup_join(
            raw.latest("manual_results"),
            deduplicate_by_trialid(raw.read("ictrp_trials")).select(
                "trialid", "date_registration"
            ),
            "trialid",
        ),
        (
            {"rule": rule, "gap_days": datediff(date_col, "date_publication")}
            for rule, date_col in date_col_by_rule.items()
        ),
        keep=["row_no", "trialid"],
    )
    violations = (
        scrapes.filter("gap_days > 0").distinct().union(results.filter("gap_days > 0"))
    )
    return violations.selectExpr(
        "rule", "source_row", "trial_key", "bigint(gap_days) AS gap_days"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null count, distinct count, mode and min/max length."""
    string_df = df.select(*(as_text(field).alias(field.name) for field in df.schema))
    long_df = pivot_longer(
        string_df, [], df.columns, "column_name", "value", drop_nulls=False
    )
    profiles = (
        long_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            sum_if(isnull("value"), "count").alias("n_missing"),
            count("*").alias("n_distinct"),
            expr(
                "min(if(value IS NULL, NULL, struct(-count, value))).value AS top_value"
            ),
            expr("max(if(value IS NULL, 0, count)) AS top_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )
    columns = literal_table(df.sparkSession, zip(df.columns), "column_name string")
    return fill_missing_groups(
        profiles, columns, zero=["n_missing", "n_distinct", "top_count"]
    )


def trial_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the trial export for the data set's codebook."""
    return profile_columns(
        RawTables(spark, data_dir).read("ictrp_trials").drop("row_no")
    )
