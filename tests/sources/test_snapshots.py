"""Tests for snapshot-partitioned tables. Older files are corrupted to verify partition pruning."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import add_file, assert_matches_sql, assert_rows
from trialtide.plans.database.build import INPUTS
from trialtide.plans.database.stages import clean_results
from trialtide.plans.ingest.csv_sources import import_sources
from trialtide.plans.ingest.partitions import partition_raw_tables
from trialtide.sources.raw import SNAPSHOT_TABLES, RawTables
from trialtide.sources.schemas import FINDING_FIELDS, RAW_SCHEMAS, SchemaError

MAY, JUNE, JULY = (date(2020, month, 1) for month in (5, 6, 7))
SHEET = "manual_results"


def corrupt_older_snapshots(raw_dir, table_name):
    *older_partitions, _ = sorted(
        Path(raw_dir, f"{table_name}.parquet").rglob("snapshot_date=*"),
        key=lambda p: p.name,
    )
    older_files = [
        file for partition in older_partitions for file in partition.glob("*.parquet")
    ]
    assert older_files
    for file in older_files:
        file.write_text("made up for the test, and no Parquet")


def test_import_is_partitioned_and_only_latest_snapshot_is_scanned(spark, tmp_path):
    for day in (MAY, JUNE):
        (tmp_path / f"{day}_results.csv").write_text(
            f"{','.join(FINDING_FIELDS)}\n{day}{',' * 10}"
        )
    raw_dir = str(tmp_path / "raw [1]")
    import_sources(spark, {SHEET: f"{tmp_path}/*.csv"}, raw_dir)
    raw = RawTables(spark, raw_dir)
    assert raw.read(SHEET).columns == list(RAW_SCHEMAS[SHEET])
    assert_rows(
        raw.as_of(date(2020, 5, 31)).latest(SHEET)["snapshot_date", "row_no"],
        [(MAY, 1)],
    )
    assert raw.as_of(date(2020, 4, 30)).latest(SHEET).isEmpty()
    assert_rows(
        raw.read_files(SHEET, raw.files(SHEET)).select("snapshot_date"),
        [(MAY,), (JUNE,)],
    )

    fingerprint = raw.fingerprint(SHEET)
    corrupt_older_snapshots(raw_dir, SHEET)
    raw = RawTables(spark, raw_dir)
    assert raw.fingerprint(SHEET) == fingerprint
    raw.check_schemas(SHEET)
    assert (
        raw.snapshot_days(SHEET) == sorted(raw.snapshot_digests(SHEET)) == [MAY, JUNE]
    )
    assert_rows(raw.latest(SHEET)["snapshot_date", "trialid"], [(JUNE, str(JUNE))])


def test_jobs_return_same_rows_from_partitioned_copy(spark, awkward_dir, store):
    partition_raw_tables(spark, awkward_dir, store.root)
    for table_name in SNAPSHOT_TABLES:
        corrupt_older_snapshots(store.root, table_name)
    RawTables(spark, store.root).check_schemas(*INPUTS)
    assert_matches_sql(clean_results(spark, store.root), awkward_dir, "clean_results")


def test_rerun_copies_only_new_and_appended_snapshots(
    spark, tmp_path, store, stop_before
):
    def append_row(row_no, day):
        add_file(tmp_path, SHEET, [{"row_no": row_no, "snapshot_date": day}])

    append_row(1, MAY), append_row(2, JUNE)
    partition_raw_tables(spark, str(tmp_path), store.root)
    may_files = RawTables(spark, store.root).as_of(MAY).latest(SHEET).inputFiles()
    append_row(3, JUNE), append_row(4, JULY)
    with stop_before(f"copied/{SHEET}"):
        partition_raw_tables(spark, str(tmp_path), store.root)
    assert_rows(
        partition_raw_tables(spark, str(tmp_path), store.root),
        [(SHEET, 3, JULY, 1, 4, 4)],
    )

    copy = RawTables(spark, store.root)
    expected = [(1, MAY), (2, JUNE), (3, JUNE), (4, JULY)]
    assert copy.as_of(MAY).latest(SHEET).inputFiles() == may_files
    assert_rows(copy.read(SHEET)["row_no", "snapshot_date"], expected)
    sink_dir = str(tmp_path / "streamed")
    writer = copy.stream(SHEET, 2).writeStream.trigger(availableNow=True)
    writer.start(
        sink_dir, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows(spark.read.parquet(sink_dir)["row_no", "snapshot_date"], expected)
    with pytest.raises(ValueError, match="of its own"):
        partition_raw_tables(spark, store.root, store.root)


def test_reads_plain_partitioned_table_and_rejects_unpartitioned_file(
    spark, table, tmp_path
):
    df = table([(1, MAY), (2, JUNE), (3, None)], "row_no bigint, snapshot_date date")
    df.write.parquet(f"{tmp_path}/{SHEET}.parquet", partitionBy="snapshot_date")
    assert_rows(RawTables(spark, str(tmp_path)).latest(SHEET).select("row_no"), [(2,)])
    add_file(tmp_path, SHEET, [{"row_no": 4, "snapshot_date": JULY}])
    with pytest.raises(SchemaError, match="also holds part-"):
        RawTables(spark, str(tmp_path)).latest(SHEET)
