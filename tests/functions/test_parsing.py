from datetime import date, datetime

import pytest
from pyspark.sql.functions import transform

from tests.support import evaluate
from trialtide.functions import csv_text, parsing

# Each case holds a parser, valid inputs with their expected values, and synthetic invalid inputs
# that a plain cast might accept.
CASES = [
    (
        parsing.parse_boolean,
        {"TRUE": True, "false": False},
        ["1", "t", "yes", "true\n"],
    ),
    (parsing.parse_digits, {"007": 7}, ["-1", "1" * 19, "٣", "1.0"]),
    (parsing.parse_integer, {"-7": -7}, ["+7", " 7", ""]),
    (parsing.parse_decimal, {"-1.5": -1.5, "3": 3.0}, ["1e3", ".5", "5.", "NaN"]),
    (
        parsing.parse_number,
        {" +1e3\t": 1000.0, ".5": 0.5},
        ["1,200", "Infinity", "1d", "0x1"],
    ),
    (
        parsing.parse_date,
        {"2020-02-29": date(2020, 2, 29)},
        ["2021-02-29", "2020", "2020-2-9", "0000-01-01", "2020-02-29 10:00:00"],
    ),
    (parsing.parse_partial_date, {"2020-05": date(2020, 5, 1)}, ["2020", "2020-13"]),
    (
        parsing.parse_timestamp,
        {"2020-03-29 02:30:00": datetime(2020, 3, 29, 2, 30)},
        [
            "2020-03-29",
            "2020-03-29T02:30:00",
            "2020-03-29 24:00:00",
            "2020-03-29 10:00:60",
        ],
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("parse", "accepted", "refused"), CASES)
def test_parsers_are_strict(spark, configure, ansi, parse, accepted, refused):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Europe/Berlin"}
    )
    expected = accepted | dict.fromkeys([*refused, None])
    assert evaluate(spark, parse("x"), expected, "x string") == list(expected.values())


def parse_record_values(spark, records):
    values = transform(csv_text.split_record("x"), csv_text.field_value)
    return evaluate(spark, values, records, "x string")


def test_malformed_quoting_returns_null(spark):
    assert (
        parse_record_values(spark, ['a,"open', 'a"b,c', '"a" ,b', '"a"b"'])
        == [None] * 4
    )


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    long_field = '"' + 'x""' * 200_000 + '"'
    long_record = "x," * 50_000 + "x"
    assert parse_record_values(spark, [long_field, long_record]) == [
        ['x"' * 200_000],
        ["x"] * 50_001,
    ]


def test_header_names_are_normalized_and_duplicates_suffixed(spark):
    names = csv_text.suffix_duplicate_names(
        csv_text.header_names(csv_text.split_record("x"))
    )
    assert evaluate(
        spark, names, ['StartDate," Trial,  ID?",ÄÖ,,Notes,notes:'], "x string"
    ) == [["start_date", "trial_id", "x", "x_2", "notes", "notes_2"]]
    assert evaluate(spark, names, ["a,a,a_2"], "x string") == [["a", "a_2", "a_2_2"]]
