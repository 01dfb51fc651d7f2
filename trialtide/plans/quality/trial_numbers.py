"""Spelling variants and referential integrity of trial numbers across the source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    isnull,
)

from trialtide.functions.identifiers import lenient_trn, normalize_trn, scrape_key
from trialtide.functions.logic import first_match
from trialtide.operators.joins import flag_exists, lookup_join
from trialtide.operators.ranking import keep_first
from trialtide.operators.reshape import (
    explode_delimited,
    union_labelled,
    unpivot_column_groups,
)
from trialtide.plans.database.registrations import LIST_SEPARATOR
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.protocol import DEFAULT_PROTOCOL, NO_CROSS_REGISTRATION, Protocol
from trialtide.sources.raw import RawTables
from trialtide.sources.schemas import CROSS_REGISTRATION_SLOTS

_NUMBER_COLUMNS = {
    "ictrp_trials": ["trialid"],
    "registry_scrapes": ["trial_id"],
    "manual_trials": [
        "trialid",
        *(f"cross_reg_{slot}" for slot in CROSS_REGISTRATION_SLOTS),
    ],
    "manual_results": ["trialid"],
    "verified_results": ["trn_1", "trn_2"],
}


def get_trial_number_variants(raw: RawTables) -> DataFrame:
    """Return each `raw_number` in any source with its `n_uses`, `n_tables` and normalized `trn`."""
    numbers_by_table_bit = {
        1 << bit: raw.read(table).select(explode(array(*columns)).alias("raw_number"))
        for bit, (table, columns) in enumerate(_NUMBER_COLUMNS.items())
    }
    return (
        union_labelled(numbers_by_table_bit, "table_bit")
        .dropna(subset="raw_number")
        .groupBy("raw_number")
        .agg(
            count("*").alias("n_uses"), bit_count(bit_or("table_bit")).alias("n_tables")
        )
        .withColumn("trn", normalize_trn("raw_number"))
    )


def trial_number_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trial number variant in any source with its normalized form and registry."""
    database = DerivedDatabase(spark, data_dir)
    # Variants of a number differ by little more than a country code, so partitions stay small.
    n_variants = count("*").over(Window.partitionBy("trn"))
    variants = get_trial_number_variants(database.raw).withColumn(
        "n_spellings", n_variants
    )
    return database.registries.classify(variants, "trn").select(
        "raw_number", "trn", "registry", "n_uses", "n_tables", "n_spellings"
    )


def unmatched_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scrapes, reviews and results with no matching trial; flag known alternate numbers."""
    database = DerivedDatabase(spark, data_dir, with_ids=False)
    raw, trials = database.raw, database.ids
    scrapes = raw.read("registry_scrapes").select("scrape_no", "trial_id").distinct()
    sources = {
        "registry_scrapes": (
            scrapes.withColumnRenamed("trial_id", "trialid"),
            scrape_key("trialid"),
        ),
        "manual_trials": (raw.latest("manual_trials"), col("trialid")),
        "manual_results": (raw.latest("manual_results"), col("trialid")),
    }
    unmatched = {
        name: df.groupBy(col("trialid").alias("trial_key"))
        .agg(count("*").alias("n_rows"))
        .join(
            trials.select(join_key.alias("trial_key")).distinct(), "trial_key", "anti"
        )
        for name, (df, join_key) in sources.items()
    }
    return flag_exists(
        union_labelled(unmatched, "source_table"),
        database.numbers,
        {"trn": normalize_trn("trial_key")},
        "is_known_number",
    )


def relink_orphan_results(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Link orphan results to trials by leniently matching any of a trial's registration numbers."""
    database = DerivedDatabase(spark, data_dir, protocol)
    orphans = database.results.filter(
        "origin = 'manual' AND id IS NULL AND trn IS NOT NULL"
    )
    numbers = keep_first(
        database.registrations.withColumn("key", lenient_trn("trn")), "key", "trn"
    )
    return lookup_join(
        orphans.selectExpr("row_no", "trn AS raw_number"),
        numbers.selectExpr("key", "trn AS matched_trn", "id"),
        {"key": lenient_trn("raw_number")},
    )


def check_cross_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cross-registration entries that are unusable as deduplication keys.

    Deduplication requires an exact trial number match, so each entry may hide a duplicate. `place`
    is the slot in a manual review, or the position in an export record's list.
    """
    database = DerivedDatabase(spark, data_dir)
    id_cols = ["row_no", "trialid"]
    manual_entries = unpivot_column_groups(
        database.raw.latest("manual_trials"), id_cols, "cross_reg_", "entry"
    )
    export = database.raw.read("ictrp_trials").selectExpr(
        *id_cols, "cross_registrations AS entry"
    )
    exploded = explode_delimited(export, "entry", LIST_SEPARATOR, NO_CROSS_REGISTRATION)
    entries = {
        "manual_trials": manual_entries.select(
            *id_cols,
            col("slot").alias("place"),
            "entry",
            normalize_trn("entry").alias("trn"),
        ),
        "ictrp_trials": exploded.selectExpr(
            *id_cols, "position AS place", "entry", "entry AS trn"
        ),
    }
    rules = {
        "no_number": expr("coalesce(trn, '') = ''"),
        "stray_characters": col("trn").rlike(r"[;,\s]"),
        "not_normalised": col("trn") != normalize_trn("entry"),
        "unknown_registry": isnull("registry"),
    }
    return (
        database.registries.classify(union_labelled(entries, "source_table"), "trn")
        .select(
            "source_table",
            *id_cols,
            "place",
            "entry",
            first_match(rules).alias("problem"),
        )
        .dropna(subset="problem")
    )
