"""CSV exports of the database for consumers that do not use Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, length

from trialtide.functions.numbers import sum_or_zero
from trialtide.operators.reshape import summary_rows, union_labelled
from trialtide.plans.database.stages import TRIAL_FLAGS
from trialtide.plans.database.tables import HELPER_COLUMNS, DerivedDatabase
from trialtide.plans.database.wide_sheet import wide_sheet
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import run_concurrently
from trialtide.sources.csv_files import read_written_csv
from trialtide.sources.schemas import to_ddl
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store


def _profile_text_table(df: DataFrame) -> DataFrame:
    """Compute row, null and character counts for each column of an all-string DataFrame."""
    column_stats = (
        {
            "column_name": name,
            "n_rows": count("*"),
            "n_missing": count_if(isnull(name)),
            "n_chars": sum_or_zero(length(name)),
        }
        for name in df.columns
    )
    return summary_rows(df, column_stats)


def publish_reporting_tables(
    database: DerivedDatabase, out_dir: str | None
) -> dict[str, DataFrame]:
    """Write trials, registrations and results as CSV and read them back with string columns."""
    store = Store(database.raw.spark, out_dir)

    def export_and_read(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = store.export(name, df).path
        return name, read_written_csv(
            store.spark, path, to_ddl(dict.fromkeys(df.columns, "string"))
        )

    exports = run_concurrently(
        store.spark,
        partial(export_and_read, "trials", database.trials.drop(*HELPER_COLUMNS)),
        lambda: export_and_read("registrations", database.numbered_registrations),
        lambda: export_and_read("results", database.results),
    )
    return dict(exports)


def export_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export trials, registrations and results as CSV, then read back and profile the files.

    Matching row and character counts confirm that no quote or line break has split a record.
    """
    exports = publish_reporting_tables(
        DerivedDatabase(spark, data_dir, protocol), out_dir
    )
    exports["trials"] = exports["trials"].select(*TRIAL_FLAGS)
    return union_labelled(
        {name: _profile_text_table(df) for name, df in exports.items()}, "table_name"
    )


def trials_with_results_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export a wide table of all trials with at least one result, regardless of screening.

    The file includes all trial columns; the returned DataFrame keeps only the identifying ones.
    """
    database = DerivedDatabase(spark, data_dir, protocol)
    store = Store(spark, out_dir)
    trials = database.trials.drop(*HELPER_COLUMNS)
    registrations, results = run_concurrently(
        spark,
        lambda: database.numbered_registrations,
        lambda: materialize(database.results.filter("id IS NOT NULL")),
    )
    wide_df = store.deliver(
        "trials_with_results_wide", wide_sheet(trials, registrations, results)
    )
    pivot_cols = [name for name in wide_df.columns[2:] if name not in trials.columns]
    return wide_df.select(
        "id", "sheet_row", "trialid", "is_dupe", "is_analysis_pop_cutoff_1", *pivot_cols
    )
