"""Build the registrations table, with one row per trial registration number (TRN)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from trialtide.functions.identifiers import normalize_trn
from trialtide.functions.text import split_on
from trialtide.operators.joins import remap_keys
from trialtide.operators.ranking import keep_first, with_group_row_number
from trialtide.plans.database.registries import RegistryDirectory
from trialtide.protocol import NO_CROSS_REGISTRATION
from trialtide.sources.schemas import CROSS_REGISTRATION_SLOTS

EXPORT_SOURCE = "ictrp"
LIST_SEPARATOR = "; "

# Trial columns needed for deduplication, denormalized onto each TRN row to avoid a join.
_TRIAL_COLUMNS = ("id", "row_no", "trialid", "trialid_preference")
_ENTRY_ORDER = ("is_listed", "row_no", "n_trn")


def collect_trial_numbers(trials: DataFrame) -> DataFrame:
    """Return one row per trial and distinct TRN.

    The trial's own TRN comes first, then manual cross-registrations, then those listed in the
    export. The first two kinds are normalized; listed TRNs are kept as is. All of a trial's TRNs
    are in one input row, so array functions deduplicate and number them without a shuffle.
    """
    slots = CROSS_REGISTRATION_SLOTS
    normalized_trns = array(
        *map(normalize_trn, ["trialid", *(f"cross_reg_{slot}" for slot in slots)])
    )
    sources = array(lit(EXPORT_SOURCE), *(f"cross_reg_source_{slot}" for slot in slots))
    listed_trns = split_on(
        nullif("cross_registrations", lit(NO_CROSS_REGISTRATION)), LIST_SEPARATOR
    )
    all_trns = concat("_entered", coalesce(listed_trns, array()))
    distinct_trns = array_except(all_trns, array(lit(None), lit("")))

    return (
        trials.withColumn("_entered", normalized_trns)
        .select("*", posexplode(distinct_trns).alias("_index", "trn"))
        .withColumn("_slot", array_position("_entered", col("trn")).cast("int"))
        .select(
            *_TRIAL_COLUMNS,
            expr("_index + 1L AS n_trn"),
            expr("_slot = 0 AS is_listed"),
            when(col("_slot") == 0, EXPORT_SOURCE)
            .otherwise(get(sources, col("_slot") - 1))
            .alias("source"),
            "trn",
        )
    )


def merge_registrations(
    trial_numbers: DataFrame, links: DataFrame, registries: RegistryDirectory
) -> DataFrame:
    """Deduplicate by TRN, keeping the first entry, and remap its `id` to the primary trial."""
    first_entries = keep_first(
        trial_numbers.selectExpr("trn", "id", "source", *_ENTRY_ORDER),
        "trn",
        *_ENTRY_ORDER,
    )
    return registries.classify_ranked(
        remap_keys(first_entries, links, "id", "dupe_primary"), "trn"
    )


def pool_registrations(
    trial_numbers: DataFrame, links: DataFrame, registries: RegistryDirectory
) -> DataFrame:
    """Remap all TRNs to their primary trials, then deduplicate within each primary trial.

    Unlike in `merge_registrations`, a TRN shared by two distinct primary trials is kept for both.
    """
    entries = trial_numbers.selectExpr("trn", "id", "source", *_ENTRY_ORDER)
    remapped = remap_keys(entries, links, "id", "dupe_primary")
    return registries.classify_ranked(
        keep_first(remapped, ["id", "trn"], *_ENTRY_ORDER), "trn"
    )


def number_by_preference(registrations: DataFrame) -> DataFrame:
    """Number each trial's merged registrations from 1, ordered by registry preference."""
    numbered = with_group_row_number(
        registrations, "id", [asc_nulls_last("preference"), *_ENTRY_ORDER], "_place"
    )
    return numbered.selectExpr("trn", "id", "_place AS n_trn", "source", "registry")
