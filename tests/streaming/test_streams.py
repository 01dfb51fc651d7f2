"""Tests that streaming output matches batch output regardless of arrival order or restarts."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import add_file, assert_matches_sql, assert_rows, raw_rows, write_raw
from trialtide.catalog import discover_jobs
from trialtide.operators.joins import TILE_ROWS_SETTING
from trialtide.sources.increments import AppendTable
from trialtide.sources.schemas import RAW_SCHEMAS, to_ddl
from trialtide.streaming.matches import find_new_matches

# Job name -> (source tables, output table, required columns where a null quarantines the row).
STREAMS = {
    "stream_new_results": (["manual_results"], "findings", []),
    "stream_first_publications": (["manual_results"], "first_publications", []),
    "stream_reporting_rate": (["manual_results"], "snapshot_rates", []),
    "stream_registry_state": (
        ["registry_scrapes"],
        "registry_state",
        ["trial_id", "scraped_at"],
    ),
    "stream_daily_scrapes": (["registry_scrapes"], "daily_scrapes", ["scraped_at"]),
    "stream_trial_screening": (["ictrp_trials"], "screening_decisions", ["trialid"]),
    "stream_verified_matches": (
        ["manual_results", "verified_results"],
        "verified_matches",
        [],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_sql_after_restart(
    spark, awkward_dir, store, tmp_path, stop_before, name
):
    sources, sink, required = STREAMS[name]
    tables = {table: raw_rows(awkward_dir, table) for table in RAW_SCHEMAS}
    for table in sources:
        random.Random(0).shuffle(tables[table])
    data_dir = write_raw(
        tmp_path, **tables | {table: tables[table][0::3] for table in sources}
    )
    for table in sources:
        add_file(tmp_path, table, tables[table][1::3])

    def run_job():
        return discover_jobs()[name](spark, data_dir, store.root, files_per_batch=1)

    with stop_before(f"out/{sink}", n_th=2):
        run_job()
    assert not spark.streams.active
    for table in sources:
        # Backdate the last file's modification time to simulate a copy from an archive.
        os.utime(add_file(tmp_path, table, tables[table][2::3]), (10**9, 10**9))
    for _ in range(2):
        assert_matches_sql(run_job(), awkward_dir, name)

    if required:
        (table,) = sources
        rejected = AppendTable(
            store, f"quarantine/{sink}", to_ddl(RAW_SCHEMAS[table])
        ).read()
        assert (
            rejected.count()
            == sum(None in map(row.get, required) for row in tables[table])
            > 0
        )


def test_skewed_doi_is_spread_across_partitions_without_losing_pairs(spark, configure):
    configure({TILE_ROWS_SETTING: "10"})
    df = spark.range(0, 200, 1, 1).selectExpr(
        "if(id % 2 = 0, 'verified', 'manual') AS origin",
        "id AS row_no",
        "date '2020-11-01' AS snapshot_date",
        "'hot' AS doi",
        "1L AS pmid",
        "'A' AS number",
    )
    pairs_df = find_new_matches(df.filter("row_no < 40"), df.filter("row_no >= 40"), 90)
    rows = pairs_df.select(
        "verified_row_no", "manual_row_no", spark_partition_id()
    ).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 100 * 100 - 20 * 20
    partition_ids = [row[2] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


def test_scrapes_are_deduplicated_across_batches(spark, store, tmp_path):
    data_dir = write_raw(tmp_path)
    scrapes = [
        {"scrape_no": i, "trial_id": "A", "scraped_at": datetime(2020, 6, 1 + i // 2)}
        for i in range(4)
    ]
    for n_delivered in range(1, 5):
        add_file(tmp_path, "registry_scrapes", scrapes[:n_delivered])
    counts = discover_jobs()["stream_daily_scrapes"](
        spark, data_dir, store.root, files_per_batch=1
    )
    assert_rows(counts, [(date(2020, 6, day), None, 2, 1, 0, 0) for day in (1, 2)])
    assert store.read(*store.versions("distinct_scrapes")).count() == len(scrapes)


def test_screening_pins_review_snapshot_from_first_run(spark, store, tmp_path):
    for month, (incoming_id, reviewed_id) in enumerate([("A", "B"), ("B", "A")], 1):
        add_file(
            tmp_path,
            "manual_trials",
            [
                {
                    "row_no": month,
                    "snapshot_date": date(2021, month, 1),
                    "trialid": reviewed_id,
                }
            ],
        )
        record = {"row_no": month, "trialid": incoming_id, "public_title": "A trial"}
        record |= {
            "study_type": "Interventional",
            "date_registration": date(2020, 3, 1),
        }
        add_file(tmp_path, "ictrp_trials", [record])
        decisions = discover_jobs()["stream_trial_screening"](
            spark, str(tmp_path), store.root
        )
    assert_rows(
        decisions.select("trialid", "decision"), [("A", "queued"), ("B", "reviewed")]
    )
