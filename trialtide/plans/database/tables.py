"""The study's tables, derived from the raw sources, or read from a build or from CSV files."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from trialtide.functions.parsing import parsers_for
from trialtide.operators.columns import columns_starting_with
from trialtide.plans.database.duplicates import (
    flag_duplicates,
    build_primary_links,
    find_shared_trial_numbers,
)
from trialtide.plans.database.registrations import (
    merge_registrations,
    number_by_preference,
    collect_trial_numbers,
)
from trialtide.plans.database.registries import RegistryDirectory
from trialtide.plans.database.results import RESULT_COLUMNS, combine_results
from trialtide.plans.database.stage_tables import BUILD_SUMMARY, StageTables
from trialtide.plans.database.trials import (
    attach_scrapes,
    add_eligibility_flags,
    reviewed_trials,
    trial_ids,
    with_preference,
)
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources import files
from trialtide.sources.csv_files import CsvRecords, refuse_faults
from trialtide.sources.csv_records import find_records
from trialtide.sources.raw import RawTables
from trialtide.sources.schemas import RAW_SCHEMAS
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

# Separator in a build label. The suffix after it applies only to the results.
RESULTS_LABEL_MARK = "."
# Internal columns kept in the stored trials table and excluded from CSV exports.
HELPER_COLUMNS = ("withdrawn_in_export", "trialid_preference")

TRIAL_COLUMNS = {
    "id": "string",
    **{
        k: v
        for k, v in RAW_SCHEMAS["ictrp_trials"].items()
        if k != "cross_registrations"
    },
    "withdrawn_in_export": "boolean",
    "trial_status": "string",
    "pcd": "date",
    "scd_auto": "date",
    "rcd_auto": "date",
    "tabular_results": "int",
    "potential_other_results": "int",
    "clinical_trial": "boolean",
    "covid": "boolean",
    "withdrawn": "boolean",
    "scd_manual": "date",
    "rcd_manual": "date",
    "trialid_preference": "int",
    "is_dupe": "boolean",
    "dupe_primary": "string",
}
REGISTRATION_COLUMNS = {
    "trn": "string",
    "id": "string",
    "n_trn": "bigint",
    "source": "string",
    "registry": "string",
}


def build_published_trials(trials: DataFrame, links: DataFrame) -> DataFrame:
    """Flag duplicates and drop the cross-registration columns, which the registrations table covers."""
    return flag_duplicates(
        trials.drop(*columns_starting_with(trials, "cross_reg")), links
    )


class DerivedDatabase:
    """Lazily derives the tables a job needs from the raw sources.

    Narrow, frequently reused tables, such as the trial registration numbers (TRNs) and duplicate
    links, are materialized once in the shared directory. Wide tables stay lazy so that each job
    benefits from predicate pushdown and column pruning.

    Assigning database ids requires a global sort. Jobs that do not output ids can set
    `with_ids=False`, in which case `id` is valid only as a join key.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        protocol: Protocol = DEFAULT_PROTOCOL,
        with_ids: bool = True,
    ) -> None:
        self.raw = RawTables(spark, data_dir)
        self._protocol = protocol
        self._with_ids = with_ids

    @cached_property
    def registries(self) -> RegistryDirectory:
        """The registry lookup, keyed by TRN prefix."""
        return RegistryDirectory(self.raw.read("registry_prefixes"))

    @cached_property
    def ids(self) -> DataFrame:
        """The mapping from `trialid` to `id` for all trials."""
        export = self.raw.read("ictrp_trials")
        if self._with_ids:
            return trial_ids(export)
        return (
            export.select("trialid")
            .dropna()
            .distinct()
            .withColumn("id", col("trialid"))
        )

    @cached_property
    def reviewed(self) -> DataFrame:
        """The exported trials joined with their manual reviews."""
        export = self.raw.read("ictrp_trials")
        ids, reviews, registries = run_concurrently(
            self.raw.spark,
            lambda: self.ids if self._with_ids else None,
            lambda: self.raw.latest("manual_trials"),
            lambda: self.registries,
        )
        return with_preference(reviewed_trials(export, ids, reviews), registries)

    @cached_property
    def cleaned_trials(self) -> DataFrame:
        """The trials with all source columns and eligibility flags, before deduplication."""
        return self.clean_trials()

    def clean_trials(self, whole: bool = False) -> DataFrame:
        """Build the `cleaned_trials` plan. Set `whole` to optimize for jobs that keep all columns."""
        scrapes = self.raw.read("registry_scrapes")
        integrated = attach_scrapes(self.reviewed, scrapes, self.ids if whole else None)
        return add_eligibility_flags(integrated, self._protocol)

    @cached_property
    def numbers(self) -> DataFrame:
        """The registrations before deduplication."""
        return materialize(collect_trial_numbers(self.reviewed))

    @cached_property
    def links(self) -> DataFrame:
        """The mapping from each duplicate trial to its `dupe_primary`."""
        return materialize(build_primary_links(find_shared_trial_numbers(self.numbers)))

    @cached_property
    def trials(self) -> DataFrame:
        """All trials, with duplicates flagged."""
        return build_published_trials(self.cleaned_trials, self.links)

    @cached_property
    def registrations(self) -> DataFrame:
        """One row per TRN, assigned to its primary trial. Omits `n_trn` to avoid a sort."""
        return self._merged_registrations.select("trn", "id", "registry")

    @cached_property
    def numbered_registrations(self) -> DataFrame:
        """The registrations with their `source` and their rank `n_trn` within the trial."""
        return number_by_preference(materialize(self._merged_registrations))

    @property
    def _merged_registrations(self) -> DataFrame:
        return merge_registrations(self.numbers, self.links, self.registries)

    @cached_property
    def owners(self) -> DataFrame:
        """The mapping from each `trialid` to the primary trial `id` its results are attributed to."""
        linked = self.ids.join(self.links.drop("id"), "trialid", "left")
        return linked.select("trialid", coalesce("dupe_primary", "id").alias("id"))

    @cached_property
    def results(self) -> DataFrame:
        """All results, linked directly to the primary trial in one join instead of two."""
        return self.results_of(self.owners)

    def results_of(self, id_mapping: DataFrame) -> DataFrame:
        """Return all results, using `id_mapping` to look up the `id` for each `trialid`."""
        manual = self.raw.latest("manual_results")
        verified = self.raw.latest("verified_results")
        return combine_results(manual, verified, id_mapping, self._protocol)

    def primary_trials(self, condition: str, *columns: str) -> DataFrame:
        """Select `id`, `trialid` and `columns` from non-duplicate trials matching a SQL condition.

        Screening does not depend on the duplicate links, so the two are computed concurrently.
        """
        filtered = self.cleaned_trials.filter(condition).selectExpr(
            "id", "trialid", *columns
        )
        materialized, links = run_concurrently(
            self.raw.spark, lambda: materialize(filtered), lambda: self.links
        )
        return materialized.join(links, "id", "anti")

    def results_for(self, primary_trials: DataFrame) -> DataFrame:
        """Return a superset of the given trials' results, avoiding a lookup against all trials."""
        remapped_ids = self.links.selectExpr("trialid", "dupe_primary")
        id_mapping = primary_trials.select("trialid", "id").union(remapped_ids)
        return self.results_of(id_mapping).filter("id IS NOT NULL")


class StoredDatabase:
    """Precomputed trials, registrations and results tables."""

    def __init__(
        self, trials: DataFrame, registrations: DataFrame, results: DataFrame
    ) -> None:
        self.trials, self.results = trials, results
        self.links = trials.filter("is_dupe").select("id", "trialid", "dupe_primary")
        self.registrations = self.numbered_registrations = registrations

    def primary_trials(self, condition: str, *columns: str) -> DataFrame:
        """Select `id`, `trialid` and `columns` from non-duplicate trials matching a SQL condition."""
        filtered = self.trials.filter("NOT is_dupe").filter(condition)
        return filtered.selectExpr("id", "trialid", *columns)

    def results_for(self, primary_trials: DataFrame) -> DataFrame:
        """Return a superset of the given trials' results. Stored results need no id lookup."""
        return self.results.filter("id IS NOT NULL")


class BuiltDatabase(StoredDatabase):
    """The tables of a build (by default the latest completed one), screened under the protocol.

    All three share the same bucketing on `id`, so joining or grouping by it needs no shuffle.
    """

    def __init__(
        self, store: Store, protocol: Protocol, label: str | None = None
    ) -> None:
        stages = StageTables(store)
        label = label or store.current(BUILD_SUMMARY).label
        trials_label = label.partition(RESULTS_LABEL_MARK)[0]
        trials = stages.by_id("deduplicate_trials", trials_label).buckets.select(
            *TRIAL_COLUMNS
        )
        self.registrations_by_id = stages.by_id(
            "deduplicate_registrations", trials_label
        )
        self.results_by_id = stages.by_id("deduplicate_results", label)
        screened = add_eligibility_flags(trials, protocol)
        super().__init__(
            screened, self.registrations_by_id.rows, self.results_by_id.rows
        )

    def results_for(self, primary_trials: DataFrame) -> DataFrame:
        """Return a superset of the given trials' results, preserving the bucketing."""
        return self.results_by_id.keyed_rows


Database = DerivedDatabase | StoredDatabase


def _published_paths(store: Store, table_name: str) -> list[str]:
    """Locate a table's latest CSV export, falling back to an unversioned `<table_name>.csv`."""
    export_paths = [
        version.path for version in store.versions(f"csv/{table_name}")[-1:]
    ]
    return export_paths or files.glob(store.spark, store.root, f"{table_name}.csv")


def read_published_database(store: Store, protocol: Protocol) -> StoredDatabase:
    """Read the three published CSV tables, failing on missing columns or malformed records.

    Cutoff-dependent flags are recomputed from the protocol. Flags derived from free text keep
    their published values.
    """
    text_flags = dict.fromkeys(["is_intervention", "is_not_withdrawn"], "boolean")
    source_columns = {
        name: dtype
        for name, dtype in TRIAL_COLUMNS.items()
        if name not in HELPER_COLUMNS
    }

    def read_table(table_name: str, columns: dict[str, str]) -> DataFrame:
        if not (paths := _published_paths(store, table_name)):
            raise FileNotFoundError(
                f"{store.root} holds no published table {table_name}"
            )
        records = CsvRecords(
            find_records(store.spark, [*map(files.escape_glob, paths)])
        )
        records.require(list(columns))
        return records.parse(parsers_for(columns), refuse_faults).select("values.*")

    trials, registrations, results = run_concurrently(
        store.spark,
        partial(read_table, "trials", source_columns | text_flags),
        partial(read_table, "registrations", REGISTRATION_COLUMNS),
        partial(read_table, "results", RESULT_COLUMNS),
    )
    return StoredDatabase(
        add_eligibility_flags(trials, protocol, text_flags), registrations, results
    )


def open_database(
    spark: SparkSession, data_dir: str, protocol: Protocol, with_ids: bool = True
) -> Database:
    """The database in `data_dir`: a finished build, else published CSV tables, else raw tables."""
    store = Store(spark, data_dir)
    if store.versions(BUILD_SUMMARY):
        return BuiltDatabase(store, protocol)
    if _published_paths(store, "trials"):
        return read_published_database(store, protocol)
    if not RawTables(spark, data_dir).has("ictrp_trials"):
        raise FileNotFoundError(
            f"{data_dir} holds no raw tables, published tables or finished build"
        )
    return DerivedDatabase(spark, data_dir, protocol, with_ids)
