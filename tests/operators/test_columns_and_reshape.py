from datetime import date

from pyspark.sql.functions import col

from tests.support import assert_rows
from trialtide.operators import columns, reshape


def test_column_names_are_normalized_to_unique_snake_case(table):
    df = table([(1,) * 5], "a int, b int, c int, d int, e int")
    cleaned = columns.clean_names(
        df.toDF("EndDate", "end date", "End Date 2", "?", "a.b")
    )
    assert cleaned.columns == ["end_date", "end_date_2", "end_date_2_2", "x", "a_b"]
    assert columns.columns_starting_with(cleaned, "x", "a_") == ["x", "a_b"]


def test_numbered_columns_are_grouped_in_numeric_order(table):
    df = table([], "a_10 int, a_2 int, id int, b_10 int, b_2 int")
    assert columns.relocate_by_suffix(df).columns == [
        "id",
        "a_2",
        "b_2",
        "a_10",
        "b_10",
    ]


def test_derived_columns_can_reference_earlier_steps(table):
    steps = {"b": col("a") + 1}, {"c": col("b") * 2}
    assert_rows(columns.derive_columns(table([(1,)], "a int"), *steps), [(1, 2, 4)])


def test_exclude_rows_can_keep_rows_with_null_condition(table):
    df = table(zip([True, False, None]), "bad boolean")
    assert_rows(columns.exclude_rows(df, col("bad")), [(False,)])
    assert_rows(
        columns.exclude_rows(df, col("bad"), drop_unknown=False), [(False,), (None,)]
    )


def test_single_incompatible_value_changes_inferred_type(table):
    rows = [
        ("true", "1", "1", "2020-01-31", "2020-01-31"),
        (None, "0", "0.5", None, "2020-01-31 10:00:00"),
    ]
    typed = columns.infer_types(
        table(rows, "a string, b string, c string, d string, `e.f` string")
    )
    assert [dtype for _, dtype in typed.dtypes] == [
        "boolean",
        "bigint",
        "double",
        "date",
        "string",
    ]
    assert typed.first() == (True, 1, 1.0, date(2020, 1, 31), "2020-01-31")


def test_union_fills_missing_columns_with_null(table):
    dfs = {"x": table([(1, 2)], "a int, b int"), "y": table([(3,)], "b int")}
    assert_rows(reshape.union_labelled(dfs, "source"), [("x", 1, 2), ("y", None, 3)])


def test_pivot_longer_then_wider_round_trips(table):
    wide_df = table([(1, "p", None), (2, "q", "r")], "id int, a string, b string")
    long_df = reshape.pivot_longer(wide_df, "id", ["a", "b"], "name", "value")
    assert long_df.count() == 3
    assert_rows(
        reshape.pivot_wider(long_df, "id", "name", ["a", "b"], "value"),
        wide_df.collect(),
    )


def test_unpivot_skips_all_null_column_groups(table):
    schema = "id int, reg_1 string, reg_by_1 string, reg_2 string, reg_by_2 string, reg_11 string"
    df = table([(7, None, None, None, "hand", "z")], schema)
    unpivoted = reshape.unpivot_column_groups(df, "id", "reg_", "number")
    assert unpivoted.columns == ["id", "slot", "number", "by"]
    assert_rows(unpivoted, [(7, 2, None, "hand"), (7, 11, "z", None)])


def test_explode_delimited_matches_sentinel_only_against_entire_value(table):
    df = table(enumerate(["a| None", "None", None]), "id int, items string")
    assert_rows(
        reshape.explode_delimited(df, "items", "| ", "None"),
        [(0, 1, "a"), (0, 2, "None")],
    )
