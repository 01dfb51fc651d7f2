"""Tests for reading, writing and importing CSV files. All file contents are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows
from trialtide.operators.checks import DataQualityError
from trialtide.plans.ingest.csv_sources import (
    import_source_files,
    import_sources,
    import_survey_files,
    scan_form_export,
    scan_source,
)
from trialtide.sources import csv_files
from trialtide.sources.raw import RawTables, SchemaError
from trialtide.sources.schemas import FINDING_FIELDS


def test_csv_output_format(table, tmp_path):
    schema = "flag boolean, day date, n bigint, gap int, text string"
    df = table([(True, date(2020, 5, 1), 10**12, None, ' a,"b" ')], schema)
    csv_files.write_csv(df, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert (
        file.read_text()
        == 'flag,day,n,gap,text\nTRUE,2020-05-01,1000000000000,NA," a,""b"" "\n'
    )


def test_round_trip_preserves_text(spark, table, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        '"',
        '",',
        "\\",
        'a\\"b',
        "#x",
        "\x00",
        "😀",
        None,
        "x" * 10**5,
    ]
    df = table(zip(texts, texts), "first string, last string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_rows(
        csv_files.read_written_csv(spark, str(tmp_path / "out"), df.schema),
        df.collect(),
    )


def test_only_latest_snapshot_is_read(spark, tmp_path):
    for name in (
        "2020-11-09_a.csv",
        "2021-02-01_a.csv",
        "2022-01-01_b.csv",
        "draft_2023_a.csv",
    ):
        (tmp_path / name).write_text(
            f'name,note,gap\n {name} ,"two ""quoted""\nlines",NA\n'
        )
    latest_df = csv_files.scan_latest_snapshot(spark, str(tmp_path), "a.csv")
    assert_rows(latest_df, [("2021-02-01_a.csv", 'two "quoted"\nlines', None)])
    with pytest.raises(FileNotFoundError):
        csv_files.scan_latest_snapshot(spark, str(tmp_path), "c.csv")


def test_sheets_are_imported_in_file_order(spark, tmp_path):
    landing_dir = tmp_path / "team a+b"
    landing_dir.mkdir()
    for snapshot_date, trials in (("2021-02-01", "CA"), ("2020-11-09", "B")):
        lines = [
            ",".join(FINDING_FIELDS),
            *(f"{trial},,,,,12,,,soon,," for trial in trials),
        ]
        (landing_dir / f"{snapshot_date}_results.csv").write_text("\n".join(lines))
    paths = dict.fromkeys(
        ["manual_results", "result_csv_records"], f"{landing_dir}/*_results.csv"
    )
    import_sources(spark, paths, str(tmp_path))

    raw = RawTables(spark, str(tmp_path))
    raw.check_schemas(*paths)
    assert_rows(
        raw.latest("manual_results").select(
            "row_no", "trialid", "pmid", "date_publication"
        ),
        [(2, "C", 12, None), (3, "A", 12, None)],
    )
    assert_rows(
        raw.read("result_csv_records").filter("record_no = 3"),
        [("team a+b", "2021-02-01_results.csv", 3, "A,,,,,12,,,soon,,")],
    )


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "trials.csv").write_text("trialid\nA\n")
    with pytest.raises(SchemaError, match="study_type"):
        scan_source(spark, str(tmp_path / "trials.csv"), "ictrp_trials")


def test_form_export_reads_column_names_from_second_header_row(spark, tmp_path):
    lines = [
        "Q1,Q2,Q3",
        "Start Date,Finished,Progress",
        "{},{},{}",
        "2020-10-06 09:00:13,True,100",
    ]
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text("\r\n".join(lines))
    response, duplicate = scan_form_export(spark, str(tmp_path)).collect()
    assert response == duplicate
    started_at = datetime(2020, 10, 6, 9, 0, 13)
    assert response.asDict() == {
        "start_date": started_at,
        "finished": True,
        "progress": 100,
    }


def test_invalid_records_are_quarantined_or_raise(spark, tmp_path):
    lines = [
        ",".join(FINDING_FIELDS),
        'A,,,,,,,,,,"open',
        "B,,,,,7,,,2020-05-01,,",
        "C,,,,,,,,,,,surplus",
        "D,short",
        "E,,,,,-12,,,2020,2020-05-01 junk,",
    ]
    (tmp_path / "2020-11-09_results.csv").write_text("\n".join(lines))
    quarantined_dfs = []
    df = scan_source(spark, str(tmp_path), "manual_results", quarantined_dfs.append)
    assert_rows(
        df.select("trialid", "pmid", "date_publication", "date_completion"),
        [("B", 7, date(2020, 5, 1), None), ("E", None, None, None)],
    )
    assert_rows(
        quarantined_dfs[0].drop("path"),
        [(line_no, "malformed", None, lines[line_no - 1]) for line_no in (2, 4, 5)]
        + [(6, "bad_value", ["pmid", "date_publication", "date_completion"], lines[5])],
    )
    with pytest.raises(DataQualityError):
        csv_files.scan_csv(spark, str(tmp_path))


def test_files_are_loaded_exactly_once_after_interrupted_run(
    spark, tmp_path, store, stop_before
):
    def write_source_file(name, *records):
        (tmp_path / name).write_text(
            "\n".join([",".join(["row_no", *FINDING_FIELDS]), *records])
        )

    write_source_file("2020-11-09_manual-results.csv", "1,A,,,,,,,,2020,,", "2,short")
    import_source_files(spark, str(tmp_path), store.root)
    write_source_file(
        "2021-02-01_manual_results.csv",
        '3,BB,,,,,,,,2020-05-01,,"two\nlines"',
        "4,short",
    )
    with stop_before("loaded_files/manual_results"):
        import_source_files(spark, str(tmp_path), store.root)
    profile = import_source_files(spark, str(tmp_path), store.root)

    counts = {
        row[1]: row[2:]
        for row in profile.filter("table_name = 'manual_results'").collect()
    }
    assert counts["trialid"] == (2, 2, 0, 0, 2, 3)
    assert counts["date_publication"] == (2, 2, 1, 1, 1, 0)
    raw = RawTables(spark, store.root)
    raw.check_schemas("manual_results", "ictrp_trials")
    assert_rows(
        raw.latest("manual_results").select("row_no", "comments"), [(3, "two\nlines")]
    )


def test_every_form_export_line_is_parsed_or_quarantined(spark, tmp_path, store):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        'Q1,Q2\nSearcher,"Trial\nID"\n{},{}\nx,"open\n"y\nz",T1\n'
    )
    (landing_dir / "b.csv").write_text("Q1\nTrial ID\n{}\nT2\nT3,surplus\n")
    df = import_survey_files(spark, str(landing_dir), store.root)
    assert_rows(
        df.select("file_name", "line_no", "n_lines", "status", "searcher", "trial_id"),
        [
            ("a.csv", 5, 1, "malformed", None, None),
            ("a.csv", 6, 2, "ok", "y\nz", "T1"),
            ("b.csv", 4, 1, "ok", None, "T2"),
            ("b.csv", 5, 1, "malformed", None, None),
        ],
    )
    quarantined_df = store.load("quarantine/search_responses").select(
        "line_no", "csv_text"
    )
    assert_rows(quarantined_df, [(5, 'x,"open'), (5, "T3,surplus")])
