"""Deduplicate trials subject to reviewers' manual overrides (rulings).

A shared trial number does not always imply the same study: a sub-study may cite its parent. Nor is
the preferred registry's record always the best. A rulings table lists such cases by database id:

    ruling      id          other_id
    primary     tri00012                use this trial as its group's primary record
    apart       tri00007    tri00345    cannot-link: never group these two, even transitively
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from trialtide.functions.logic import first_match, is_in, is_true
from trialtide.operators.checks import require_no_violations
from trialtide.operators.constrained_groups import constrained_groups
from trialtide.operators.joins import add_group_stats, flag_exists, lookup_join
from trialtide.operators.ranking import with_global_row_number
from trialtide.plans.database.duplicates import precedence, find_shared_trial_numbers
from trialtide.plans.database.registrations import (
    number_by_preference,
    pool_registrations,
)
from trialtide.plans.database.stage_tables import StageTables
from trialtide.plans.database.tables import (
    BuiltDatabase,
    DerivedDatabase,
    build_published_trials,
)
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.csv_files import scan_csv
from trialtide.sources.files import escape_glob
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

PRIMARY, APART = "primary", "apart"
RULINGS_SCHEMA = "ruling string, id string, other_id string"


def build_ordered_links(trial_numbers: DataFrame) -> DataFrame:
    """Link each trial number's highest-precedence trial, `one`, to every `other` trial sharing it.

    `turn` is the processing order: by the precedence of `one`, then by that of `other`.
    """
    duplicates = (
        find_shared_trial_numbers(trial_numbers)
        .filter("id != winner.id")
        .select("winner", "precedence")
    )
    numbered = with_global_row_number(
        duplicates.distinct(), ["winner", "precedence"], "turn"
    )
    return numbered.selectExpr("winner.id AS one", "precedence.id AS other", "turn")


def group_trials_with_rulings(
    trials: DataFrame, links: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Return each trial's `id`, `trialid`, `is_forced`, `group_primary` and group size `n_trials`.

    If a group has several forced primaries, or none, the primary is chosen by precedence.
    """
    cannot_link = rulings.filter(col("ruling") == APART).selectExpr(
        "id AS one", "other_id AS other"
    )
    grouped = trials.join(constrained_groups(links, cannot_link, "id"), "id", "left")
    members = flag_exists(
        grouped, rulings.filter(col("ruling") == PRIMARY), "id", "is_forced"
    )
    sort_key = struct(
        (~col("is_forced")).alias("unforced"), precedence().alias("place")
    )
    members = members.select(
        "id",
        "trialid",
        "is_forced",
        coalesce("root", "id").alias("root"),
        sort_key.alias("claim"),
    )
    return add_group_stats(
        materialize(members),
        "root",
        F.min("claim")["place"]["id"].alias("group_primary"),
        count("*").alias("n_trials"),
    ).drop("root", "claim")


def _add_group_primaries(
    pairs: DataFrame, groups: DataFrame, **id_cols: str
) -> DataFrame:
    """For each `alias=id_col`, add the group primary of the trial in `id_col` as `alias`."""
    for alias, id_col in id_cols.items():
        pairs = lookup_join(
            pairs, groups.selectExpr("id", f"group_primary AS {alias}"), {"id": id_col}
        )
    return pairs


def overruled_rulings(rulings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return rulings that could not be applied, with a `reason` and the trial's `group_primary`."""
    joined = _add_group_primaries(
        rulings, groups, group_primary="id", other_primary="other_id"
    )
    is_apart = col("ruling") == APART
    reasons = {
        "unknown_ruling": ~is_in("ruling", [PRIMARY, APART]),
        "unknown_trial": isnull("group_primary") | (is_apart & isnull("other_primary")),
        "apart_from_itself": is_apart & (col("id") == col("other_id")),
        "rival_primary": ~is_apart & (col("id") != col("group_primary")),
    }
    checked = joined.select(
        *rulings.columns, first_match(reasons).alias("reason"), "group_primary"
    )
    return checked.dropna(subset="reason")


def refused_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return pairs that share a trial number but were not merged, with both group primaries."""
    pairs = links.selectExpr("one AS dupe_primary", "other AS id")
    joined = _add_group_primaries(
        pairs, groups, winner_group="dupe_primary", group_primary="id"
    )
    return joined.filter("winner_group != group_primary")


def _store_database(database: DerivedDatabase, groups: DataFrame, store: Store) -> None:
    """Store trials, registrations and results as a finished build in which groups are studies."""
    links = groups.filter("id != group_primary").selectExpr(
        "id", "group_primary AS dupe_primary"
    )
    primary_ids = groups.selectExpr("trialid", "group_primary AS id")
    pooled = pool_registrations(database.numbers, links, database.registries)
    plans = {
        "deduplicate_trials": lambda: build_published_trials(
            database.cleaned_trials, links
        ),
        "deduplicate_registrations": lambda: number_by_preference(materialize(pooled)),
        "deduplicate_results": lambda: database.results_of(primary_ids),
    }
    stages, build_id = StageTables(store), uuid4().hex
    run_concurrently(
        store.spark,
        *(partial(stages.ensure, name, build_id, plans[name]) for name in plans),
    )
    stages.finish(dict.fromkeys(plans, build_id), build_id)


def apply_duplicate_rulings(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    rulings: DataFrame | None = None,
    rulings_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    strict: bool = False,
) -> DataFrame:
    """Group duplicate trials subject to manual rulings, and store the resulting database.

    Rulings can be a DataFrame, CSV files in `rulings_dir`, or both. Trials sharing a trial number
    are linked transitively in precedence order, skipping any link that would violate an `apart`
    ruling. Afterwards, `out_dir` is a valid input for every analysis.

    Rejected links and unapplied rulings are reported; with `strict`, unapplied rulings fail the run
    before anything is stored. Groups of two or more trials are exported for the next review.
    """
    database = DerivedDatabase(spark, raw_dir, protocol)
    store = Store(spark, out_dir)
    all_rulings = literal_table(spark, [], RULINGS_SCHEMA)
    if rulings is not None:
        all_rulings = all_rulings.union(rulings.select(all_rulings.columns))
    if rulings_dir:
        all_rulings = all_rulings.union(
            scan_csv(spark, escape_glob(rulings_dir)).select(all_rulings.columns)
        )
    all_rulings, links = run_concurrently(
        spark,
        partial(materialize, all_rulings.distinct()),
        lambda: build_ordered_links(database.numbers),
    )
    groups = materialize(
        group_trials_with_rulings(database.reviewed, links, all_rulings)
    )
    overruled = overruled_rulings(all_rulings, groups)
    if strict:
        require_no_violations(overruled, "Some rulings cannot be followed")
    duplicate_groups = groups.filter("n_trials > 1").orderBy("group_primary", "id")
    run_concurrently(
        spark,
        lambda: _store_database(database, groups, store),
        lambda: store.report("overruled_rulings", overruled),
        lambda: store.report("refused_links", refused_links(links, groups)),
        lambda: store.export("duplicate_groups", duplicate_groups),
    )

    built_database = BuiltDatabase(store, protocol)
    studies = built_database.results_by_id.add_totals(
        built_database.trials.select("id", "is_analysis_pop_cutoff_1"),
        n_results=count("*"),
    )
    is_primary = col("id") == col("group_primary")
    return lookup_join(groups, studies.fillna(0), {"id": "group_primary"}).select(
        "id",
        "group_primary",
        "n_trials",
        "n_results",
        (col("is_forced") & ~is_primary).alias("is_overruled"),
        (is_true("is_analysis_pop_cutoff_1") & is_primary).alias("in_cohort"),
    )
