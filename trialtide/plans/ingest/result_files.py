"""Parse result sheets from the search teams' drop folders, landed as one row per CSV record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    when,
)

from trialtide.functions.csv_text import field_value, split_record
from trialtide.functions.logic import any_of, first_match
from trialtide.functions.parsing import parse_date, parse_digits
from trialtide.operators.joins import lookup_join
from trialtide.session import run_concurrently
from trialtide.sources.csv_files import snapshot_pattern
from trialtide.sources.raw import RawTables
from trialtide.sources.schemas import FINDING_FIELDS
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

SHEET_NAME = "manual-results.csv"

_RECORD_KEY = ("folder", "file_name", "record_no")
_TYPED_FIELDS = {
    "pmid": parse_digits,
    "date_publication": parse_date,
    "date_completion": parse_date,
}


def parse_findings(records: DataFrame) -> DataFrame:
    """Parse every record after the header into typed fields and a `status`.

    The status is 'malformed' if the quoting or field count is wrong, and 'bad_value' if a number
    or date cannot be parsed. `csv_text` is retained only for those two statuses.
    """
    fields = col("_fields")
    is_well_formed = array_size(fields).eqNullSafe(len(FINDING_FIELDS))
    parsed = (
        records.filter("record_no > 1")
        .withColumn("_fields", split_record("csv_text"))
        .withColumns(
            {
                name: when(is_well_formed, field_value(fields[index]))
                for index, name in enumerate(FINDING_FIELDS)
            }
        )
        .withColumns({f"_{name}": parse(name) for name, parse in _TYPED_FIELDS.items()})
    )
    has_bad_value = any_of(
        *(isnotnull(name) & isnull(f"_{name}") for name in _TYPED_FIELDS)
    )
    status = first_match(
        {"malformed": ~is_well_formed, "bad_value": has_bad_value}, "ok"
    )
    return parsed.select(
        *_RECORD_KEY,
        status.alias("status"),
        *(
            col(f"_{name}").alias(name) if name in _TYPED_FIELDS else name
            for name in FINDING_FIELDS
        ),
        when(status != "ok", col("csv_text")).alias("csv_text"),
    )


def _filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status != 'malformed'").drop("csv_text")


def read_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all result sheets, storing well-formed records and quarantining any with errors."""
    parsed = materialize(
        parse_findings(RawTables(spark, data_dir).read("result_csv_records"))
    )
    invalid = parsed.filter("status != 'ok'").select(*_RECORD_KEY, "status", "csv_text")
    store = Store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store.save("result_records", _filter_well_formed(parsed)),
        lambda: store.quarantine("result_records", invalid),
    )
    return parsed.drop("csv_text")


def read_latest_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the latest dated sheet in each drop folder and summarise its contents.

    Drafts and undated files are ignored. Folders without a dated sheet are reported.
    """
    records = RawTables(spark, data_dir).read("result_csv_records")
    snapshot = when(
        col("file_name").rlike(snapshot_pattern(SHEET_NAME)), col("file_name")
    )
    folders = materialize(
        records.select("folder", "file_name")
        .distinct()
        .groupBy("folder")
        .agg(F.max(snapshot).alias("file_name"), count(snapshot).alias("n_snapshots"))
    )
    parsed = materialize(
        parse_findings(lookup_join(records, folders, ["folder", "file_name"], "semi"))
    )
    folders_without_snapshot = folders.filter("n_snapshots = 0").select("folder")
    store = Store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store.save("latest_result_records", _filter_well_formed(parsed)),
        lambda: store.report("folders_without_snapshot", folders_without_snapshot),
    )
    folder_stats = parsed.groupBy("folder").agg(
        count("*").alias("n_records"),
        expr("count_if(status = 'malformed') AS n_malformed"),
        count_distinct("trialid").alias("n_trials"),
        F.max("date_publication").alias("last_publication"),
    )
    return folders.join(folder_stats, "folder", "left").fillna(0)
