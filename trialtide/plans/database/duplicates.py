"""Detect duplicate trials by shared registration number and select a primary trial per study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trialtide.operators.checks import find_duplicates
from trialtide.operators.ranking import with_group_row_number
from trialtide.plans.database.registries import RegistryDirectory


def precedence() -> Column:
    """Return the ascending sort key for duplicates: registry preference, then input row order.

    The struct ends with the trial's `id`, so its minimum identifies the primary trial.
    """
    return expr(
        "struct(trialid_preference IS NULL AS unranked, trialid_preference, row_no, id)"
    )


def find_shared_trial_numbers(trial_numbers: DataFrame) -> DataFrame:
    """Return registrations whose number is shared by multiple trials.

    The `winner` column holds the precedence of the primary trial for that number.
    """
    candidates = trial_numbers.select(
        "trn", "id", "trialid", precedence().alias("precedence")
    )
    return find_duplicates(candidates, "trn", F.min("precedence").alias("winner")).drop(
        "dupe_count"
    )


def rank_duplicates(
    shared_numbers: DataFrame, registries: RegistryDirectory
) -> DataFrame:
    """Rank the trials sharing each registration number by precedence.

    `shared_numbers` is the materialized output of `find_shared_trial_numbers`.
    """
    ranked = with_group_row_number(shared_numbers, "trn", ["precedence"], "rank")
    return registries.classify_ranked(ranked, "trialid").selectExpr(
        "trn",
        "id",
        "trialid",
        "registry AS trialid_registry",
        "rank",
        "rank > 1 AS is_dupe",
        "if(rank > 1, winner.id, NULL) AS dupe_primary",
    )


def build_primary_links(shared_numbers: DataFrame) -> DataFrame:
    """Return one `id, trialid, dupe_primary` row per duplicate trial in `shared_numbers`.

    If a duplicate has several candidate primaries, the first in precedence order is used.
    """
    duplicates = shared_numbers.filter("id != winner.id")
    return duplicates.groupBy("id", "trialid").agg(
        F.min("winner")["id"].alias("dupe_primary")
    )


def flag_duplicates(trials: DataFrame, primary_links: DataFrame) -> DataFrame:
    """Add `is_dupe` and `dupe_primary` columns without dropping or duplicating rows."""
    return trials.join(
        primary_links.select("id", "dupe_primary"), "id", "left"
    ).selectExpr(*trials.columns, "dupe_primary IS NOT NULL AS is_dupe", "dupe_primary")
