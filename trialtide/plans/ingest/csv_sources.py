"""Ingest a study's CSV files into the raw tables that all jobs read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    regexp_extract,
)

from trialtide.functions.numbers import sum_or_zero
from trialtide.functions.parsing import parse_date, parse_digits, parsers_for
from trialtide.operators.columns import clean_names, infer_types
from trialtide.operators.joins import fill_missing_groups
from trialtide.operators.ranking import with_global_row_number
from trialtide.operators.reshape import pivot_longer, summary_rows, union_labelled
from trialtide.plans.ingest.search_form import HEADER_RECORDS, LABEL_RECORD, SearchForm
from trialtide.session import run_concurrently
from trialtide.sources import files
from trialtide.sources.csv_files import (
    PARSE_ERROR_SCHEMA,
    ParseErrorHandler,
    CsvRecords,
    refuse_faults,
)
from trialtide.sources.csv_records import find_records, scan_records
from trialtide.sources.increments import AppendTable
from trialtide.sources.raw import RawTables
from trialtide.sources.schemas import RAW_SCHEMAS, to_ddl
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.snapshots import add_batch, next_batch_no
from trialtide.sources.store import Store

SOURCE_TABLES = (
    "ictrp_trials",
    "registry_scrapes",
    "manual_trials",
    "manual_results",
    "verified_results",
)

# Optional columns: unused cross-registration slots, comments, and a one-off scrape's timestamp.
_OPTIONAL_PREFIXES = ("cross_reg_", "comments", "scraped_at")
_DATE_IN_PATH = r".*/(\d{4}-\d{2}-\d{2})_"
_DATED_NAME = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]_"


def _parse_dated_records(
    records: DataFrame, parsers: Mapping, on_errors: ParseErrorHandler
) -> DataFrame:
    """Parse CSV records, deriving `snapshot_date` from the file or directory name prefix."""
    parsers = {
        name: parse for name, parse in parsers.items() if name != "snapshot_date"
    }
    csv_records = CsvRecords(records)
    csv_records.require(
        [name for name in parsers if not name.startswith(_OPTIONAL_PREFIXES)]
    )
    df = csv_records.parse(parsers, on_errors).select("path", "line_no", "values.*")
    return df.withColumn(
        "snapshot_date", parse_date(regexp_extract("path", _DATE_IN_PATH, 1))
    )


def scan_source(
    spark: SparkSession,
    path: str,
    table: str,
    on_errors: ParseErrorHandler = refuse_faults,
    crlf: bool = False,
) -> DataFrame:
    """Read manually maintained CSV files as a raw table, numbering rows in file and record order.

    Columns are resolved by name. See `CsvRecords.parse` for how invalid records are handled.
    """
    schema = RAW_SCHEMAS[table]
    if "csv_text" in schema:
        return scan_records(spark, path, crlf).select(*schema)
    row_number_col, *_ = schema
    parsers = {
        name: parse_digits if name == "pmid" else parse
        for name, parse in parsers_for(schema).items()
        if name != row_number_col
    }
    df = _parse_dated_records(find_records(spark, path, crlf), parsers, on_errors)
    return with_global_row_number(df, ["path", "line_no"], row_number_col).select(
        *schema
    )


def import_sources(
    spark: SparkSession, paths: Mapping[str, str], data_dir: str, crlf: bool = False
) -> None:
    """Write each named raw table from its CSV path or glob, quarantining invalid records.

    Intended for files without row numbers. Existing tables are never overwritten.
    """
    for table, path in paths.items():
        quarantine = partial(Store(spark, data_dir).quarantine, table)
        if RawTables(spark, data_dir).has(table):
            raise FileExistsError(f"{data_dir} already holds {table}")
        add_batch(data_dir, table, scan_source(spark, path, table, quarantine, crlf), 0)


def import_source_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Append newly landed CSV files to the raw tables in `out_dir` and profile those tables.

    Each file name contains its table name and, for manually maintained sheets, starts with the
    snapshot date: `2020-12-14_manual-results.csv`. Malformed records are dropped and unparseable
    values become null; in both cases the record is quarantined with its file, line and raw text.
    Each snapshot is stored as a partition, and line endings are detected from each file's header.
    """
    store = Store(spark, out_dir)
    tasks = (
        partial(_import_table, store, landing_dir, table, crlf)
        for table in SOURCE_TABLES
    )
    return union_labelled(
        dict(zip(SOURCE_TABLES, run_concurrently(spark, *tasks))), "table_name"
    )


def _import_table(store: Store, landing_dir: str, table: str, crlf: bool) -> DataFrame:
    """Load new files as one batch, which is committed when its directory is moved into place."""
    spark, schema = store.spark, RAW_SCHEMAS[table]
    batch_no = next_batch_no(spark, store.root, table)
    loaded_files = AppendTable(store, f"loaded_files/{table}", "name string")
    errors = AppendTable(store, f"quarantine/{table}", PARSE_ERROR_SCHEMA)

    prefix = _DATED_NAME if "snapshot_date" in schema else "*"
    paths = files.glob(spark, landing_dir, f"{prefix}{table.replace('_', '?')}*.csv")
    loaded_names = {row.name for row in loaded_files.read(before=batch_no).collect()}
    new_files = {
        name: path
        for path in paths
        if (name := path.rpartition("/")[2]) not in loaded_names
    }
    if new_files or not batch_no:
        df = literal_table(spark, [], to_ddl(schema))
        if new_files:
            records = find_records(
                spark, [*map(files.escape_glob, new_files.values())], crlf
            )
            quarantine = partial(errors.append, batch_no=batch_no)
            df = _parse_dated_records(records, parsers_for(schema), quarantine).select(
                *schema
            )
        loaded_files.append(
            literal_table(spark, zip(new_files), "name string"), batch_no
        )
        add_batch(store.root, table, df, batch_no)
    return _profile_table(RawTables(spark, store.root).read(table), errors.read())


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Compute `n_distinct` for each column with non-null values, in one pass per data type."""
    counts = {}
    for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes):
        names = [name for name, column_type in df.dtypes if column_type == dtype]
        values = pivot_longer(df, [], names, "column_name", "value").distinct()
        counts[dtype] = values.groupBy("column_name").agg(
            count("*").alias("n_distinct")
        )
    return union_labelled(counts, "kind").drop("kind")


def _profile_table(df: DataFrame, errors: DataFrame) -> DataFrame:
    column_metrics = (
        {
            "column_name": name,
            "n_rows": count("*"),
            "n_missing": count_if(isnull(name)),
            "n_chars": sum_or_zero(length(name) if dtype == "string" else lit(0)),
        }
        for name, dtype in df.dtypes
    )
    error_metrics = (
        {
            "column_name": name,
            "n_malformed": count_if(col("status") == "malformed"),
            "n_bad": count_if(array_contains("bad_columns", name)),
        }
        for name in df.columns
    )
    column_names = literal_table(df.sparkSession, zip(df.columns), "column_name string")
    return (
        fill_missing_groups(_distinct_counts(df), column_names, "n_distinct")
        .join(summary_rows(df, column_metrics), "column_name")
        .join(summary_rows(errors, error_metrics), "column_name")
        .select(
            "column_name",
            "n_rows",
            "n_malformed",
            "n_bad",
            "n_missing",
            "n_distinct",
            "n_chars",
        )
    )


def import_survey_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Load a directory of search form exports, accounting for every line after the headers.

    Valid responses are stored, and rejected records are quarantined with their raw text.
    """
    records = materialize(scan_records(spark, files.escape_glob(landing_dir), crlf))
    form = SearchForm(records.drop("folder", "path"))
    store = Store(spark, out_dir)
    responses, rejected = run_concurrently(
        spark,
        lambda: store.save(
            "search_responses", form.responses(keep=["line_no", "n_lines"])
        ),
        lambda: store.quarantine("search_responses", form.rejected()),
    )
    location_cols = responses.columns[:3]
    value_cols = responses.columns[3:]
    df = union_labelled(
        {"ok": responses, "malformed": rejected.select(location_cols)}, "status"
    )
    return df.select(*location_cols, "status", *value_cols)


def scan_form_export(
    spark: SparkSession, path: str, on_errors: ParseErrorHandler = refuse_faults
) -> DataFrame:
    """Read search form exports that share a layout, cleaning column names and inferring types."""
    csv_records = CsvRecords(
        find_records(spark, path, crlf=True), LABEL_RECORD, HEADER_RECORDS
    )
    return infer_types(clean_names(csv_records.table({}, on_errors)))
