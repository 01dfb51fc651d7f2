"""Incremental refresh of the stored database from new snapshots, with a per-snapshot change log."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from trialtide.functions.logic import is_true
from trialtide.plans.analysis.study import is_full_result_by, is_in_cohort
from trialtide.plans.database.build import INPUTS
from trialtide.plans.database.review_changes import ResolvedDatabase, ReviewUpdate
from trialtide.plans.database.stage_tables import STAGE_LAYOUT, StageTables
from trialtide.plans.database.tables import (
    RESULTS_LABEL_MARK,
    BuiltDatabase,
    DerivedDatabase,
)
from trialtide.plans.database.trials import trial_ids
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.raw import SNAPSHOT_TABLES, RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store, Version, fingerprint_sources

CHANGE_LOG = "change_log"
NUMBER_INDEX = "number_index"

_TRIAL_STAGES = ("deduplicate_trials", "deduplicate_registrations")
_LOG_SCHEMA = (
    "id string, round_date date, dupe_primary string, in_cohort boolean, "
    "n_registrations bigint, n_results bigint, first_publication date"
)


def trial_states(database: BuiltDatabase, protocol: Protocol) -> DataFrame:
    """Summarise duplicate status, cohort flag, registrations and included results per trial."""
    included_date = when(
        is_full_result_by(protocol.published_by), col("date_publication")
    )
    trials = database.trials.select(
        "id", "dupe_primary", is_true(is_in_cohort()).alias("in_cohort")
    )
    trials = database.registrations_by_id.add_totals(trials, n_registrations=count("*"))
    agg_exprs = {
        "n_results": count(included_date),
        "first_publication": F.min(included_date),
    }
    trials = database.results_by_id.add_totals(trials, **agg_exprs)
    cohort_only_cols = {name: when(col("in_cohort"), col(name)) for name in agg_exprs}
    return trials.withColumns(cohort_only_cols).fillna(0)


class History:
    """Point-in-time versions of the database, one per snapshot date.

    Each stored table is labelled with a fingerprint of its inputs and is built only if no completed
    version has that label. New results therefore do not rebuild the trials, and a late-arriving
    file for an old snapshot reprocesses only the dates on which that snapshot was the latest.
    Full deduplication runs only once; later reviews are applied incrementally to the affected
    records of the most recent prior version.
    """

    def __init__(self, data_dir: str, store: Store, protocol: Protocol) -> None:
        self._raw = RawTables(store.spark, data_dir)
        self._store = store
        self._protocol = protocol
        self._stages = StageTables(store)
        self._raw.check_schemas(*INPUTS)
        static_inputs = [name for name in INPUTS if name not in SNAPSHOT_TABLES]
        self._undated = self._raw.fingerprint(
            *static_inputs, settings=(protocol, STAGE_LAYOUT)
        )
        self._snapshots = {
            name: self._raw.snapshot_digests(name) for name in SNAPSHOT_TABLES
        }
        self.days = sorted(set().union(*self._snapshots.values()))

    def _newest(self, table: str, as_of: date) -> tuple | None:
        return max(
            (item for item in self._snapshots[table].items() if item[0] <= as_of),
            default=None,
        )

    def _trials_label(self, as_of: date) -> str:
        return fingerprint_sources(self._undated, self._newest("manual_trials", as_of))

    def label(self, as_of: date) -> str:
        """Return the fingerprint of all database inputs as of the given date."""
        digest = fingerprint_sources(
            *(self._newest(table, as_of) for table in SNAPSHOT_TABLES)
        )
        return f"{self._trials_label(as_of)}{RESULTS_LABEL_MARK}{digest}"

    @cached_property
    def _ids(self) -> DataFrame:
        return materialize(trial_ids(self._raw.read("ictrp_trials")))

    def _is_resolved(self, as_of: date) -> bool:
        label = self._trials_label(as_of)
        return all(
            self._store.has(name, label) for name in (NUMBER_INDEX, *_TRIAL_STAGES)
        )

    def _sources(self, as_of: date) -> DerivedDatabase:
        sources = DerivedDatabase(self._store.spark, self._raw.folder, self._protocol)
        sources.raw = self._raw.as_of(as_of)
        return sources

    def resolve(self, as_of: date) -> None:
        """Write the trials, registrations and number index for the given date, if missing."""
        if self._is_resolved(as_of):
            return
        sources = self._sources(as_of)
        prior_dates = (
            candidate for candidate in reversed(self.days) if candidate < as_of
        )
        if base_date := next(filter(self._is_resolved, prior_dates), None):
            label = self._trials_label(base_date)
            base_database = ResolvedDatabase(
                self._raw.as_of(base_date).latest("manual_trials"),
                self._store.read(self._store.current(NUMBER_INDEX, label)),
                *(self._stages.rows(stage, label) for stage in _TRIAL_STAGES),
            )
            database = ReviewUpdate(base_database, sources, self._protocol)
        else:
            database, sources.ids = sources, self._ids
        label, ensure_stage = self._trials_label(as_of), self._stages.ensure
        database.numbers = self._store.reuse(
            NUMBER_INDEX, label, lambda: database.numbers
        )
        if base_date:
            self._store.report(f"review_changes/{as_of}", database.reach())
        trials = database.trials
        run_concurrently(
            self._store.spark,
            lambda: ensure_stage(_TRIAL_STAGES[0], label, lambda: trials),
            lambda: ensure_stage(
                _TRIAL_STAGES[1], label, lambda: database.numbered_registrations
            ),
        )

    def database(self, as_of: date) -> BuiltDatabase:
        """Return the database as of the given date, building any missing tables."""
        self.resolve(as_of)
        if not self._store.has("deduplicate_results", self.label(as_of)):
            trials = self._stages.rows("deduplicate_trials", self._trials_label(as_of))
            remapped_trials = trials.withColumn("id", coalesce("dupe_primary", "id"))
            results = self._sources(as_of).results_of(remapped_trials)
            self._stages.save("deduplicate_results", self.label(as_of), results)
        return BuiltDatabase(self._store, self._protocol, self.label(as_of))

    def publish(self, as_of: date) -> None:
        """Publish the given date's database as the current version for downstream analyses."""
        labels = dict.fromkeys(_TRIAL_STAGES, self._trials_label(as_of))
        self._stages.finish(
            labels | {"deduplicate_results": self.label(as_of)}, self.label(as_of)
        )

    def _states(self, as_of: date) -> DataFrame:
        return self._store.reuse(
            "trial_states",
            self.label(as_of),
            lambda: trial_states(self.database(as_of), self._protocol),
        )

    def log_changes(self, prev_date: date | None, as_of: date) -> Version:
        """Write the change log for `as_of`: trials whose state has changed since `prev_date`."""
        name = f"{CHANGE_LOG}/{as_of}"
        label = fingerprint_sources(
            prev_date and self.label(prev_date), self.label(as_of)
        )
        if not self._store.is_current(name, label):
            states = self._states(as_of)
            changes = states.subtract(self._states(prev_date)) if prev_date else states
            self._store.save(name, changes.withColumn("round_date", lit(as_of)), label)
        return self._store.current(name)


def refresh_study_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Apply snapshots to the stored database in date order and return the trial change log.

    Analyses of `out_dir` continue to read the previous version until the latest one is complete.
    """
    store = Store(spark, out_dir)
    history = History(data_dir, store, protocol)
    dates, log_versions = history.days, []
    if not dates:
        return literal_table(spark, [], _LOG_SCHEMA)
    history.resolve(dates[0])
    # Resolve the next snapshot's trials concurrently with this snapshot's results and change log.
    for prev_date, as_of, next_date in zip(
        [None, *dates], dates, [*dates[1:], dates[-1]]
    ):
        tasks = partial(history.log_changes, prev_date, as_of), partial(
            history.resolve, next_date
        )
        log_versions.append(run_concurrently(spark, *tasks)[0])
    history.publish(dates[-1])
    return store.read(*log_versions, schema=_LOG_SCHEMA)
