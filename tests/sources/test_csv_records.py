"""Tests for CSV record parsing, using synthetic file contents, many deliberately malformed."""

import csv
import random
import re

from pyspark.sql.functions import transform

from tests.support import assert_rows
from trialtide.functions import csv_text
from trialtide.sources.csv_files import scan_csv
from trialtide.sources.csv_records import find_records, scan_records

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'


def brute_force_records(lines):
    """Return (record_no, line_no, n_lines, text) per record by brute-force line range matching."""
    records, start = [], 0
    while start < len(lines):
        spans = (
            "\n".join(lines[start:stop]) for stop in range(start + 1, len(lines) + 1)
        )
        text = next(
            (
                span
                for span in spans
                if re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", span)
            ),
            lines[start],
        )
        records.append((len(records) + 1, start + 1, text.count("\n") + 1, text))
        start += records[-1][2]
    return records


def test_records_are_parsed_across_input_splits(spark, tmp_path, configure, tiny_tasks):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ',"', '",', "é"]
    contents = {
        "a b+c.csv": [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(200)
        ],
        "long.csv": ['a,"b', "c,d", '"e', *["inside"] * 60, 'f",g', *['"'] * 5],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    assert spark.read.text(str(tmp_path / "long.csv")).rdd.getNumPartitions() > 3
    records = scan_records(spark, str(tmp_path))
    assert_rows(
        records.select("file_name", "record_no", "line_no", "n_lines", "csv_text"),
        [
            (name, *record)
            for name, lines in contents.items()
            for record in brute_force_records(lines)
        ],
    )


def test_parses_stdlib_csv_writer_output(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('aNA,"\n\r\\ \té', k=rng.randrange(7)))
            for _ in range(2 + n % 4)
        ]
        for n in range(500)
    ]
    with (tmp_path / "rows.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(rows)
    values = transform(csv_text.split_record("csv_text"), csv_text.field_value)
    trimmed = [
        [value.replace("\r\n", "\n").strip(" \t") for value in row] for row in rows
    ]
    expected = [
        [None if value in ("", "NA") else value for value in row] for row in trimmed
    ]
    records = scan_records(spark, str(tmp_path))
    assert_rows(records.select("record_no", values), enumerate(expected, 1))


def test_line_endings_are_detected_per_file(spark, tmp_path):
    text = 'a,b\n1,NA\n2,"x\ny"\n3,last'
    rows = [(1, None), (2, "x\ny"), (3, "last")]
    (tmp_path / "unix.csv").write_text(f'{text}\n4,"kept\r\nreturn"\n', newline="\n")
    (tmp_path / "windows.csv").write_text(text, "utf-8-sig", newline="\r\n")
    df = scan_csv(spark, str(tmp_path), {"a": "int"})
    assert df.columns == ["a", "b"]
    assert_rows(df, [*rows, *rows, (4, "kept\r\nreturn")])


def test_crlf_line_endings_are_detected_with_multiline_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(b'"two\nlines",b\r\n1,2\r\n')
    records = scan_records(spark, str(tmp_path)).select("csv_text")
    assert_rows(records, [('"two\nlines",b',), ("1,2",)])


def test_single_line_records_are_written_once_and_not_shuffled(
    spark, tmp_path, traffic
):
    rng = random.Random(0)
    path = tmp_path / "sheet.csv"
    lines = [
        "no,text",
        '0,"two',
        'lines"',
        *(f"1,{rng.randbytes(999).hex()}" for _ in range(500)),
    ]
    path.write_text("\n".join(lines))
    expected = [(i, 1, line) for i, line in enumerate(lines, 1) if i not in (2, 3)]
    with traffic() as metrics:
        records = find_records(spark, str(path)).drop("path")
        assert_rows(records, [*expected, (2, 2, '0,"two\nlines"')])
    assert metrics["shuffled_bytes"] < 0.1 * path.stat().st_size
    assert metrics["written_bytes"] < 1.5 * path.stat().st_size
