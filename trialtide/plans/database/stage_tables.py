"""Read and write the database's stage tables. Row counts are collected during each write."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from trialtide.sources.buckets import BucketedTable, save_bucketed
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

STAGES = (
    "clean_trials",
    "clean_registrations",
    "clean_results",
    "duplicate_trial_audit",
    "deduplicate_trials",
    "deduplicate_registrations",
    "deduplicate_results",
    "trials_with_results_wide",
)
# The last table a build writes. Its label identifies the table versions that belong to the build.
BUILD_SUMMARY = "stage_counts"
# Included in every stage label so that tables with a different storage layout are rebuilt.
STAGE_LAYOUT = "buckets by id"

# Unbucketed stages, each with a predicate that matches exactly one row per trial.
_ONE_ROW_PER_TRIAL_FILTERS = {
    "clean_trials": "true",
    "clean_registrations": "n_trn = 1",
    "trials_with_results_wide": "sheet_row = 1",
}


class StageTables:
    """The stage tables in a store, versioned by label. Most are bucketed by `id`."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._open = cache(partial(BucketedTable.open, store))

    def ensure(
        self, stage: str, label: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the stage version with this label, building and saving it first if it is missing."""
        if not self._store.has(stage, label):
            self.save(stage, label, build_df())
        return self.rows(stage, label)

    def save(self, stage: str, label: str, df: DataFrame) -> None:
        """Replace a stage table. The published trials must have one row per `id`."""
        if stage in _ONE_ROW_PER_TRIAL_FILTERS:
            counts = {
                "n_rows": count("*"),
                "n_keys": count_if(expr(_ONE_ROW_PER_TRIAL_FILTERS[stage])),
            }
            self._store.save(stage, df, label, counts)
        else:
            save_bucketed(
                self._store, stage, df, "id", label, stage == "deduplicate_trials"
            )

    def rows(self, stage: str, label: str) -> DataFrame:
        """Return all rows of a stage table."""
        if stage in _ONE_ROW_PER_TRIAL_FILTERS:
            return self._store.read(self._store.current(stage, label))
        return self.by_id(stage, label).rows

    def by_id(self, stage: str, label: str) -> BucketedTable:
        """Open a stage table that is bucketed by `id`."""
        return self._open(self._store.current(stage, label))

    def finish(self, stage_labels: Mapping[str, str], build_label: str) -> DataFrame:
        """Save each stage's row and trial counts, using recorded metadata to avoid a scan.

        This commits the build: later analyses of the directory read the `build_label` database.
        """
        if not self._store.is_current(BUILD_SUMMARY, build_label):
            rows = sorted(self._counts(*stage) for stage in stage_labels.items())
            schema = "stage_no int, stage string, n_rows bigint, n_trials bigint"
            counts = literal_table(self._store.spark, rows, schema)
            return self._store.save(BUILD_SUMMARY, counts.coalesce(1), build_label)
        return self._store.load(BUILD_SUMMARY)

    def _counts(self, stage: str, label: str) -> tuple[int, str, int, int]:
        metadata = self._store.facts(self._store.current(stage, label))
        return STAGES.index(stage) + 1, stage, metadata["n_rows"], metadata["n_keys"]
