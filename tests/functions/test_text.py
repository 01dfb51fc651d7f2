import pytest
from pyspark.sql.functions import col, struct

from tests.support import evaluate
from trialtide.functions import identifiers, text


def assert_expression_results(spark, expression, cases, schema="x string"):
    assert evaluate(spark, expression, cases, schema) == list(cases.values())


def test_only_the_first_match_is_replaced(spark):
    cases = {"a-1-2": "a$\\-2", "line\n-1": "line\n$\\", "none": "none", None: None}
    assert_expression_results(spark, text.replace_first("x", r"-(\d)", "$\\"), cases)


def test_prefix_pad_does_not_truncate_long_numbers(spark):
    cases = {7: "tri00007", 1234567: "tri1234567", None: None}
    assert_expression_results(spark, text.prefix_pad("x", "tri", 5), cases, "x bigint")


def test_separate_left_pads_missing_fields_with_null(spark):
    fields = struct(*text.separate("x", {"kind": "string", "slot": "int"}, "_"))
    assert_expression_results(
        spark, fields, {"source_2": ("source", 2), "3": (None, 3), "a_b": ("a", None)}
    )


def test_collapse_multivalued_replaces_lists_with_label(spark):
    assert_expression_results(
        spark,
        text.collapse_multivalued("x", ",", "many"),
        {"a": "a", "a,b": "many", None: None},
    )


def test_normalize_words_preserves_accents(spark):
    cases = {
        " The ÉLAN  trial—no. 2! ": "the Élan trial no 2",
        "?!": None,
        "临床": "临床",
    }
    assert_expression_results(spark, text.normalize_words("x"), cases)


def test_format_list_joins_items_with_commas_and_conjunction(spark):
    lists = [[], [9], [9, 12], [-3, 9, 12], None]
    formatted = evaluate(spark, text.format_list(col("x")), lists, "x array<int>")
    assert formatted == [None, "9", "9 and 12", "-3, 9 and 12", None]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            identifiers.normalize_trn,
            {
                "EUCTR2020-012345-67-DE": "EUCTR2020-012345-67",
                "EUCTR2020-012345-67-DE-FR": "EUCTR2020-012345-67-FR",
                "2020-012345-67": "EUCTR2020-012345-67",
                "2020-012345-67-DE": "EUCTR2020-012345-67-DE",
                "JPRN-UMIN000012345": "JPRN-UMIN000012345",
                None: None,
            },
        ),
        (
            identifiers.scrape_key,
            {
                "EUCTR2020-012345-67-DE": "2020-012345-67",
                "EUCTR2020-012345-67": "2020-012345",
                "EUCTR2020 012345 67": None,
                "RBR-1a2b3c": "RBR-1a2b3c",
            },
        ),
        (identifiers.lenient_trn, {" euctr2020-012345-67-de ": "EUCTR2020-012345-67"}),
        (identifiers.doi_key, {" 10.5555/ABÉ ": "10.5555/abÉ", "  ": None}),
    ],
)
def test_identifier_normalization(spark, function, cases):
    # The identifiers are synthetic test data.
    assert_expression_results(spark, function("x"), cases)
