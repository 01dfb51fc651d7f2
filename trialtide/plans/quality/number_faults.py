"""Format validation and typo matching for trial registration numbers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    substr,
    when,
)

from trialtide.functions.logic import first_match
from trialtide.functions.text import ascii_upper
from trialtide.operators.edit_distance import find_nearest_spellings
from trialtide.operators.joins import add_group_stats, lookup_join
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.quality.trial_numbers import get_trial_number_variants
from trialtide.sources.scratch import materialize

# Maps each registry prefix to the format of the rest of the number. Keys and values are regexes.
NUMBER_PATTERNS = {
    "NCT": r"\d{8}",
    "EUCTR": r"20\d{2}\W*0\d{5}\W*\d{2}(-[A-Z]{2})?",
    "CTRI/": r"\d{4}/\d{2}/\d+",
    "SLCTR/": r"\d{4}/\d+",
    "IRCT": r"\d+N\d+",
    "PER-": r"\d+-\d{2}",
    "RBR-": r"[0-9a-z]+",
    "[Jj].*": r"-?[A-Za-z]{0,3}\d+",
    ".*": r"\d+",
}


def matches_registry_pattern(
    number: Column, prefix: Column, patterns: Mapping[str, str]
) -> Column:
    """Check whether the text after `prefix` fully matches the first pattern for that prefix."""
    suffix = substr(number, length(prefix) + 1)
    checks = (
        when(
            prefix.rlike(rf"(?s)\A(?:{prefix_re})\z"),
            suffix.rlike(rf"\A(?:{suffix_re})\z"),
        )
        for prefix_re, suffix_re in patterns.items()
    )
    return coalesce(*checks, lit(False))


def validate_trial_numbers(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate the trial numbers from all sources against their registry's full pattern.

    Values with a known prefix but an invalid format, such as `NCTjunk` or two numbers in one cell,
    are 'malformed' and have a null `registry`. Values without a known prefix are 'unknown'.
    `n_trials` counts the trials that have the number. `patterns` replaces `NUMBER_PATTERNS`.
    """
    database = DerivedDatabase(spark, data_dir, with_ids=False)
    occurrences = database.numbers.select("trn", "id").unionByName(
        get_trial_number_variants(database.raw).select("trn"), allowMissingColumns=True
    )
    numbers = occurrences.groupBy("trn").agg(count("id").alias("n_trials"))
    patterns = NUMBER_PATTERNS if patterns is None else patterns
    is_valid = matches_registry_pattern(col("trn"), col("trn_prefix"), patterns)
    status = first_match(
        {"unknown": isnull("trn_prefix"), "valid": is_valid}, "malformed"
    )
    return (
        database.registries.with_prefix(numbers, "trn")
        .withColumn("status", status)
        .selectExpr(
            "trn",
            "status",
            "if(status = 'valid', registry, NULL) AS registry",
            "registry AS prefix_registry",
            "n_trials",
        )
    )


def match_mistyped_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registrations within an edit distance of one for each unmatched trial number.

    Matching ignores ASCII case, and a number with a case-insensitive exact match gets no fuzzy
    candidates. A number is 'ambiguous' if its candidates belong to multiple trials. A number with
    no candidates has a single row with the status 'none'.
    """
    database = DerivedDatabase(spark, data_dir)
    registered = materialize(
        database.registrations.select("trn", "id", ascii_upper("trn").alias("spelling"))
    )
    counts = (
        get_trial_number_variants(database.raw)
        .groupBy("trn")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    unmatched = materialize(
        counts.join(registered, "trn", "anti").withColumn(
            "spelling", ascii_upper("trn")
        )
    )
    matches = find_nearest_spellings(unmatched, registered, "spelling")
    candidates = materialize(
        lookup_join(
            matches,
            registered.withColumnRenamed("trn", "matched_trn"),
            "spelling",
            "inner",
        )
    )
    candidate_stats = add_group_stats(
        candidates, "text", count_distinct("id").alias("n_trials")
    )
    statuses = {"none": col("n_trials") == 0, "unique": col("n_trials") == 1}
    return (
        lookup_join(unmatched, candidate_stats.drop("spelling"), {"text": "spelling"})
        .fillna(0, subset="n_trials")
        .select(
            col("trn").alias("unknown_number"),
            *("matched_trn", "id", "distance", "n_uses", "n_trials"),
            first_match(statuses, "ambiguous").alias("status"),
        )
    )
