"""Incrementally apply a new manual review snapshot to a stored database, without full deduplication.

Reviews change a trial's verdicts and its manual cross-registrations. A stored index of trials and
their registration numbers (TRNs) determines which rows are affected:

1. TRNs are collected again only for trials whose manual cross-registrations changed.
2. A trial's primary depends only on the top-ranked trial for each of its TRNs, so it is recomputed
   only if those TRNs changed or one has a new top-ranked trial. Adding a widely shared TRN to a
   trial does not affect the other trials with that TRN unless the updated trial ranks first.
3. Registrations are renumbered only for trials that gain or lose one.

Stored tables are only scanned and filtered by these key sets, and the scrapes are never read.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from trialtide.operators.joins import (
    full_join_all,
    lookup_join,
    bloom_prefilter,
    update_rows,
)
from trialtide.operators.reshape import union_labelled
from trialtide.plans.database.duplicates import (
    flag_duplicates,
    precedence,
    build_primary_links,
)
from trialtide.plans.database.registrations import (
    merge_registrations,
    number_by_preference,
    collect_trial_numbers,
)
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.database.trials import (
    add_eligibility_flags,
    deduplicate_by_trialid,
    get_review_verdicts,
    with_preference,
)
from trialtide.protocol import Protocol
from trialtide.sources.schemas import CROSS_REGISTRATION_SLOTS
from trialtide.sources.scratch import materialize


class ResolvedDatabase(NamedTuple):
    """A stored database's source reviews, TRN index, trials and registrations."""

    reviews: DataFrame
    numbers: DataFrame
    trials: DataFrame
    registrations: DataFrame


def _cited_trial_numbers(review_col: str) -> Column:
    fields = (
        f"cross_reg_{kind}{slot}"
        for slot in CROSS_REGISTRATION_SLOTS
        for kind in ("", "source_")
    )
    return array(*(col(review_col)[field] for field in fields))


def find_changed_reviews(old_reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Return the new review for each changed `trialid`, with null fields for deleted reviews.

    `has_other_numbers` is true if the manual cross-registrations or their sources changed.
    """
    old, new = (
        get_review_verdicts(reviews).selectExpr(
            "trialid", f"struct(* EXCEPT (trialid)) AS {alias}"
        )
        for reviews, alias in ((old_reviews, "old"), (new_reviews, "new"))
    )
    changed = full_join_all([old, new], "trialid").filter("NOT old <=> new")
    trns_changed = ~_cited_trial_numbers("old").eqNullSafe(_cited_trial_numbers("new"))
    return changed.select("trialid", "new.*", trns_changed.alias("has_other_numbers"))


def _semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        bloom_prefilter(left, right, key), right.select(key).distinct(), key, "semi"
    )


def _anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    false_positives = lookup_join(
        bloom_prefilter(left, right, key), right.select(key).distinct(), key, "anti"
    )
    return bloom_prefilter(left, right, key, "anti").union(false_positives)


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Neither input may contain duplicate rows."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _get_winning_precedence(trn_index: DataFrame, trns: DataFrame) -> DataFrame:
    return (
        _semi_join(trn_index, trns, "trn")
        .groupBy("trn")
        .agg(F.min(precedence()).alias("winner"))
    )


class ReviewUpdate:
    """Incrementally derives the tables of `sources` from a stored database where only reviews differ."""

    def __init__(
        self, stored: ResolvedDatabase, sources: DerivedDatabase, protocol: Protocol
    ) -> None:
        self._stored = stored
        self._sources = sources
        self._protocol = protocol
        self._stored_links = stored.trials.filter("is_dupe").select(
            "id", "trialid", "dupe_primary"
        )

    @cached_property
    def numbers(self) -> DataFrame:
        """The updated TRN index: registrations before deduplication."""
        unchanged = _anti_join(self._stored.numbers, self._citing, "trialid")
        return unchanged.unionByName(self._gathered)

    @cached_property
    def trials(self) -> DataFrame:
        """All trials, with duplicates flagged."""
        stored = self._stored.trials.drop("is_dupe", "dupe_primary")
        verdicts = self._reviews.withColumnsRenamed(
            {"scd": "scd_manual", "rcd": "rcd_manual"}
        )
        shared_columns = [
            name for name in verdicts.drop("trialid").columns if name in stored.columns
        ]
        updated = update_rows(
            stored, verdicts.select(shared_columns), "id", unique=True
        )
        return flag_duplicates(
            add_eligibility_flags(updated, self._protocol), self._links
        )

    @cached_property
    def numbered_registrations(self) -> DataFrame:
        """One row per TRN, assigned to its primary trial and numbered by registry preference."""
        stored = self._stored.registrations
        affected_trns = (
            _semi_join(stored, self._owners, "id")
            .select("trn")
            .union(self._moving_numbers)
        )
        renumbered = number_by_preference(
            materialize(self._merged(materialize(affected_trns)))
        )
        return _anti_join(stored, self._owners, "id").unionByName(renumbered)

    def reach(self) -> DataFrame:
        """Return the number of trials processed by each `step` of the update."""
        steps = {
            "review_changed": self._reviews,
            "primary_chosen": self._unsettled,
            "renumbered": self._owners,
        }
        counts = {
            step: trials.agg(count("*").alias("n_trials"))
            for step, trials in steps.items()
        }
        return union_labelled(counts, "step")

    @cached_property
    def _reviews(self) -> DataFrame:
        """The changed reviews with their trial `id`, which is null if no trial matches."""
        latest_reviews = self._sources.raw.latest("manual_trials")
        changed = materialize(
            find_changed_reviews(self._stored.reviews, latest_reviews)
        )
        ids = bloom_prefilter(
            self._stored.trials.select("trialid", "id"), changed, "trialid"
        )
        return materialize(changed.join(ids, "trialid", "left"))

    @cached_property
    def _citing(self) -> DataFrame:
        return self._reviews.filter("has_other_numbers")

    @cached_property
    def _gathered(self) -> DataFrame:
        """Recomputed index rows for trials whose manual cross-registrations changed."""
        export = bloom_prefilter(
            self._sources.raw.read("ictrp_trials"), self._citing, "trialid"
        )
        trials = deduplicate_by_trialid(export).join(self._citing, "trialid")
        return materialize(
            collect_trial_numbers(with_preference(trials, self._sources.registries))
        )

    @cached_property
    def _edits(self) -> DataFrame:
        """The `id` and `trn` of inserted, deleted or updated index rows."""
        old_entries = _semi_join(self._stored.numbers, self._citing, "trialid")
        return materialize(
            _symmetric_difference(old_entries, self._gathered).select("id", "trn")
        )

    @cached_property
    def _unsettled(self) -> DataFrame:
        """The `id` of each trial whose primary may have changed."""
        old, new = (
            _get_winning_precedence(index, self._edits)
            for index in (self._stored.numbers, self.numbers)
        )
        affected_entries = _semi_join(
            self.numbers, materialize(_symmetric_difference(old, new)), "trn"
        )
        return materialize(
            affected_entries.select("id").union(self._edits.select("id")).distinct()
        )

    @cached_property
    def _unsettled_numbers(self) -> DataFrame:
        return materialize(_semi_join(self.numbers, self._unsettled, "id"))

    @cached_property
    def _chosen_links(self) -> DataFrame:
        entries = self._unsettled_numbers
        return materialize(
            build_primary_links(
                lookup_join(
                    entries, _get_winning_precedence(self.numbers, entries), "trn"
                )
            )
        )

    @cached_property
    def _links(self) -> DataFrame:
        return lookup_join(self._stored_links, self._unsettled, "id", "anti").union(
            self._chosen_links
        )

    @cached_property
    def _moving_numbers(self) -> DataFrame:
        """Each `trn` whose first entry, or the primary of that entry's trial, may have changed."""
        old_links = lookup_join(self._stored_links, self._unsettled, "id", "semi")
        changed_links = _symmetric_difference(old_links, self._chosen_links)
        remapped_trns = lookup_join(
            self._unsettled_numbers, changed_links, "id", "semi"
        ).select("trn")
        return materialize(remapped_trns.union(self._edits.select("trn")).distinct())

    @cached_property
    def _owners(self) -> DataFrame:
        """The `id` of each trial with a TRN in `_moving_numbers` before or after the update."""
        old_ids = _semi_join(
            self._stored.registrations, self._moving_numbers, "trn"
        ).select("id")
        new_ids = self._merged(self._moving_numbers).select("id")
        return materialize(old_ids.union(new_ids).distinct())

    def _merged(self, trns: DataFrame) -> DataFrame:
        entries = _semi_join(self.numbers, trns, "trn")
        return merge_registrations(entries, self._links, self._sources.registries)
