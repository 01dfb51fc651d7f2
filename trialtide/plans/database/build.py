"""Resumable end-to-end build of the study database."""

from collections.abc import Callable
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from trialtide.plans.database.duplicates import (
    build_primary_links,
    rank_duplicates,
    find_shared_trial_numbers,
)
from trialtide.plans.database.registrations import (
    merge_registrations,
    number_by_preference,
    collect_trial_numbers,
)
from trialtide.plans.database.stage_tables import STAGE_LAYOUT, StageTables
from trialtide.plans.database.tables import (
    HELPER_COLUMNS,
    DerivedDatabase,
    build_published_trials,
)
from trialtide.plans.database.trials import quarantine_records
from trialtide.plans.database.wide_sheet import wide_sheet
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

INPUTS = (
    "ictrp_trials",
    "registry_scrapes",
    "manual_trials",
    "manual_results",
    "verified_results",
    "registry_prefixes",
)
REPORTING_TABLES = ("trials", "registrations", "results")
CSV_EXPORTS = {
    **{name: f"deduplicate_{name}" for name in REPORTING_TABLES},
    "duplicate_trial_audit": "duplicate_trial_audit",
    "trials_with_results_wide": "trials_with_results_wide",
}


class Build:
    """A staged database build in which each stage reads the persisted output of earlier stages.

    All output is labelled with a fingerprint of the input files and the protocol. Stages already
    completed under that label are skipped, so a restart resumes where the last run stopped, while
    changed inputs or cutoffs trigger a full rebuild.
    """

    def __init__(self, data_dir: str, store: Store, protocol: Protocol) -> None:
        self.store = store
        self._stages = StageTables(store)
        self.sources = DerivedDatabase(store.spark, data_dir, protocol)
        self.sources.raw.check_schemas(*INPUTS)
        self.label = self.sources.raw.fingerprint(
            *INPUTS, settings=(protocol, STAGE_LAYOUT)
        )
        self.tables: dict[str, DataFrame] = {}
        self._shared: DataFrame | None = None
        self._finding_shared = Lock()

    def check_records(self, strict: bool) -> None:
        """Quarantine rejected records from the ICTRP export, or fail on them if `strict`."""
        if strict or not self.store.is_current("quarantine/ictrp_trials", self.label):
            quarantine_records(
                self.sources.raw.read("ictrp_trials"), self.store, strict, self.label
            )

    def clean(self) -> None:
        """Write the cleaned trials, then their registrations and results."""
        registries = self.sources.registries
        (clean_trials,) = self._run(
            clean_trials=lambda: self.sources.clean_trials(whole=True)
        )
        self._run(
            clean_registrations=lambda: registries.classify(
                collect_trial_numbers(clean_trials), "trn"
            ),
            clean_results=lambda: self.sources.results_of(clean_trials),
        )

    def audit(self) -> None:
        """Write the audit table that ranks the trials sharing each registration number."""
        registries = self.sources.registries
        self._run(
            duplicate_trial_audit=lambda: rank_duplicates(
                self._shared_numbers(), registries
            )
        )

    def deduplicate(self) -> None:
        """Flag duplicate trials and reassign their registrations and results to primary trials."""
        clean_trials = self.tables["clean_trials"]
        trial_numbers = self.tables["clean_registrations"]
        (trials,) = self._run(
            deduplicate_trials=lambda: build_published_trials(
                clean_trials, build_primary_links(self._shared_numbers())
            )
        )
        primary_links = trials.filter("is_dupe")
        registrations = merge_registrations(
            trial_numbers, primary_links, self.sources.registries
        )
        self._run(
            deduplicate_registrations=lambda: number_by_preference(
                materialize(registrations)
            ),
            deduplicate_results=lambda: self._moved_results(primary_links),
        )

    def widen(self) -> None:
        """Write the wide table of all trials with at least one result."""
        trials, registrations, results = (
            self._stages.by_id(f"deduplicate_{name}", self.label)
            for name in REPORTING_TABLES
        )
        # Process skewed trials separately so the remaining results keep their bucketing.
        to_wide = partial(wide_sheet, trials.keyed_rows, registrations.keyed_rows)
        parts = results.keyed_parts
        self._run(
            trials_with_results_wide=lambda: reduce(
                DataFrame.union, map(to_wide, parts)
            )
        )

    def export(self) -> None:
        """Write any CSV exports that are not yet complete."""
        tables = {
            name: self.tables[stage].drop(*HELPER_COLUMNS)
            for name, stage in CSV_EXPORTS.items()
        }
        self.store.export_all(tables, self.label)

    def finish(self) -> DataFrame:
        """Write per-stage counts and publish this build to analyses that read the directory."""
        return self._stages.finish(dict.fromkeys(self.tables, self.label), self.label)

    def _moved_results(self, primary_links: DataFrame) -> DataFrame:
        results = self._stages.by_id("clean_results", self.label)
        joined = results.with_parents(
            primary_links.select("id", "dupe_primary"), "left"
        )
        reassigned = joined.withColumn("id", coalesce("dupe_primary", "id"))
        return reassigned.select(results.buckets.columns)

    def _shared_numbers(self) -> DataFrame:
        """Compute shared trial numbers once; `audit` and `deduplicate` may call concurrently."""
        with self._finding_shared:
            if self._shared is None:
                self._shared = materialize(
                    find_shared_trial_numbers(self.tables["clean_registrations"])
                )
            return self._shared

    def _run(self, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run independent stages concurrently, reusing any output that is up to date."""

        def run_stage(stage: str) -> DataFrame:
            if not self.store.is_current(stage, self.label):
                self._stages.save(stage, self.label, builders[stage]())
            self.tables[stage] = self._stages.rows(stage, self.label)
            return self.tables[stage]

        return run_concurrently(
            self.store.spark, *(partial(run_stage, stage) for stage in builders)
        )


def build_study_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    strict: bool = False,
) -> DataFrame:
    """Build and write the full database and its CSV exports, and return per-stage counts.

    Input schemas are validated before anything is written. Rejected trial records are quarantined,
    or fail the run if `strict` is set. A rerun with the same `out_dir` skips completed stages.
    """
    build = Build(data_dir, Store(spark, out_dir), protocol)
    build.check_records(strict)
    build.clean()
    run_concurrently(spark, build.audit, build.deduplicate)
    build.widen()
    build.export()
    return build.finish()
