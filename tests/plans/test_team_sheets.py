"""Tests for team sheet consolidation, using synthetic records, some deliberately malformed."""

from datetime import date

from tests.support import assert_rows
from trialtide.plans.ingest.team_sheets import consolidate_team_sheets
from trialtide.sources.raw import RawTables
from trialtide.sources.schemas import FINDING_FIELDS

DAY = date(2021, 2, 1)


def write_csv_file(folder, file_name, records, line_ending="\n", encoding="utf-8"):
    folder.mkdir(parents=True, exist_ok=True)
    text = "".join(f"{line}\n" for line in [",".join(FINDING_FIELDS), *records])
    (folder / file_name).write_text(text, encoding, newline=line_ending)


def test_latest_sheets_merge_into_one_snapshot_overwritten_on_rerun(
    spark, tmp_path, store
):
    landing_dir = tmp_path / "landing"
    file_name = "2021-01-05_manual-results.csv"
    records = ['A,,,,,7,,,,,"two\nlines"', "B,too,few", "C,,,,,seven,,,,,NA"]
    write_csv_file(landing_dir / "team a", file_name, records, "\r\n", "utf-8-sig")
    write_csv_file(
        landing_dir / "team a", "2020-12-01_manual-results.csv", ["OLD,,,,,,,,,,"]
    )
    write_csv_file(
        landing_dir / "Zed",
        f"{DAY}_manual-results.csv",
        ['D,,,,,,,,,,"mixed\r\nends"\r'],
    )
    write_csv_file(
        landing_dir / "undated", "2021-13-45_manual-results.csv", ["E,,,,,,,,,,last"]
    )
    write_csv_file(landing_dir / "drafts", "manual-results.csv", ["DRAFT,,,,,,,,,,"])
    (landing_dir / "empty").mkdir()

    df = consolidate_team_sheets(spark, str(landing_dir), store.root)
    assert_rows(
        df[
            "row_no", "snapshot_date", "folder", "line_no", "status", "pmid", "comments"
        ],
        [
            (1, DAY, "Zed", 2, "ok", None, "mixed\nends"),
            (2, DAY, "team a", 2, "ok", 7, "two\nlines"),
            (3, DAY, "team a", 5, "bad_value", None, None),
            (4, DAY, "undated", 2, "ok", None, "last"),
        ],
    )
    assert_rows(
        store.load("quarantine/team_sheets"),
        [
            ("team a", file_name, 4, "malformed", records[1]),
            ("team a", file_name, 5, "bad_value", records[2]),
        ],
    )
    assert_rows(
        store.load("reports/folders_without_snapshot"), [("drafts",), ("empty",)]
    )

    write_csv_file(landing_dir / "team a", file_name, records[:1])
    consolidate_team_sheets(spark, str(landing_dir), store.root)
    raw = RawTables(spark, store.root)
    raw.check_schemas("manual_results")
    assert_rows(raw.read("manual_results")["row_no", "trialid"], enumerate("DAE", 1))


def test_empty_landing_directory_returns_no_rows(spark, tmp_path):
    assert consolidate_team_sheets(spark, str(tmp_path)).collect() == []
