"""Consolidate the search teams' sheets into one snapshot of manually found results."""

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialtide.operators.ranking import with_global_row_number
from trialtide.plans.ingest.result_files import SHEET_NAME, parse_findings
from trialtide.session import run_concurrently
from trialtide.sources import files
from trialtide.sources.csv_files import snapshot_pattern
from trialtide.sources.csv_records import find_records, path_part
from trialtide.sources.schemas import FINDING_FIELDS, RAW_SCHEMAS, to_ddl
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.snapshots import replace_snapshots
from trialtide.sources.store import Store

_SOURCE_LOCATION_COLUMNS = ["folder", "file_name", "line_no"]


def _find_latest_sheets(spark: SparkSession, landing_dir: str) -> dict[str, str | None]:
    """Map each team's folder to the path of its latest dated sheet, or None if it has none."""
    folders = files.list_subfolders(spark, landing_dir)
    sheets: dict[str, str | None] = dict.fromkeys(
        path.rpartition("/")[2] for path in folders
    )
    for path in files.glob(spark, landing_dir, "*/20*"):
        *_, folder, name = path.split("/")
        if re.match(snapshot_pattern(SHEET_NAME), name):
            sheets[folder] = path
    return sheets


def _get_latest_date(paths: Iterable[str]) -> date | None:
    dates = []
    for path in paths:
        if date_match := re.match(
            "[0-9]{4}-[0-9]{2}-[0-9]{2}", path.rpartition("/")[2]
        ):
            with suppress(ValueError):
                dates.append(date.fromisoformat(date_match[0]))
    return max(dates, default=None)


def _parse_sheets(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return parse_findings(
            literal_table(spark, [], to_ddl(RAW_SCHEMAS["result_csv_records"]))
        )
    records = find_records(spark, [*map(files.escape_glob, paths)], crlf=True)
    key_cols = {
        "folder": path_part(-2),
        "file_name": path_part(-1),
        "record_no": col("line_no"),
    }
    return materialize(parse_findings(records.withColumns(key_cols)))


def consolidate_team_sheets(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest sheet from every team's folder as one snapshot of `manual_results`.

    Only those sheets are read. They may have CRLF, LF or mixed line endings, and a byte order
    mark. Rows are numbered by folder and line, and the snapshot uses the date of the latest sheet.
    A rerun overwrites the snapshot for that date. Malformed records are dropped; they and records
    with unparseable values are quarantined. Folders without a dated sheet are reported.
    """
    store = Store(spark, out_dir)
    sheets = _find_latest_sheets(spark, landing_dir)
    paths = [path for path in sheets.values() if path]
    parsed = _parse_sheets(spark, paths).withColumnRenamed("record_no", "line_no")
    snapshot_date = _get_latest_date(paths)
    well_formed = parsed.filter("status != 'malformed'").drop("csv_text")
    snapshot = with_global_row_number(
        well_formed, ["folder", "line_no"], "row_no"
    ).select(
        "row_no",
        lit(snapshot_date).cast("date").alias("snapshot_date"),
        *_SOURCE_LOCATION_COLUMNS,
        "status",
        *FINDING_FIELDS,
    )
    invalid = parsed.filter("status != 'ok'").select(
        *_SOURCE_LOCATION_COLUMNS, "status", "csv_text"
    )
    folders_without_snapshot = literal_table(
        spark, [(name,) for name in sheets if not sheets[name]], "folder string"
    )
    run_concurrently(
        spark,
        lambda: replace_snapshots(
            store.root, "manual_results", snapshot, [snapshot_date]
        ),
        lambda: store.quarantine("team_sheets", invalid),
        lambda: store.report("folders_without_snapshot", folders_without_snapshot),
    )
    return snapshot
