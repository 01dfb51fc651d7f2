from pyspark.sql.functions import col

from tests.support import evaluate
from trialtide.functions.logic import first_match, if_else, is_in, recode
from trialtide.functions.numbers import (
    count_distinct_with_null,
    fraction_label,
    percent_label,
    sum_if,
)

COUNTS_SCHEMA = "part bigint, whole bigint"


def test_if_else_takes_neither_branch_for_null_condition(spark):
    flags = [True, False, None]
    assert evaluate(spark, if_else("x", "y", "n"), flags, "x boolean") == [
        "y",
        "n",
        None,
    ]
    assert evaluate(spark, if_else("x", "y", "n", "?"), flags, "x boolean") == [
        "y",
        "n",
        "?",
    ]


def test_negated_is_in_returns_true_for_null(spark):
    assert evaluate(spark, ~is_in("x", ["a"]), ["a", "b", None], "x string") == [
        False,
        True,
        True,
    ]


def test_recode_returns_null_for_unmapped_values(spark):
    assert evaluate(spark, recode("x", {"a": 1}), ["a", "b", None], "x string") == [
        1,
        None,
        None,
    ]


def test_first_match_uses_first_true_condition(spark):
    label = first_match({"big": col("x") > 9, "positive": col("x") > 0}, "rest")
    assert evaluate(spark, label, [10, 1, 0, None], "x int") == [
        "big",
        "positive",
        "rest",
        "rest",
    ]


def test_percent_label_rounds_half_to_even(spark):
    cases = {
        (7, 100): "7.0%",
        (7, 2000): "0.4%",
        (9, 2000): "0.4%",
        (29, 200): "14%",
        (31, 200): "16%",
        (1, 10): "10%",
        (9999, 100000): "10.0%",
        (0, 5): "0.0%",
        (5, 5): "100%",
        (0, 0): None,
    }
    assert evaluate(
        spark, percent_label("part", "whole"), cases, COUNTS_SCHEMA
    ) == list(cases.values())


def test_fraction_label(spark):
    labels = evaluate(
        spark,
        fraction_label("part", "whole"),
        [(5, 40), (1, 16), (0, 0)],
        COUNTS_SCHEMA,
    )
    assert labels == ["12.5% (5/40)", "6.2% (1/16)", None]


def test_distinct_count_includes_null_and_sum_if_defaults_to_zero(table):
    df = table([(1,), (1,), (None,)], "x int")
    assert df.agg(count_distinct_with_null("x"), sum_if(col("x") > 5, "x")).first() == (
        2,
        0,
    )
