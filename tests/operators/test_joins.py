import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper

from tests.support import assert_rows, final_plan
from trialtide.operators import joins
from trialtide.operators.checks import (
    DataQualityError,
    find_duplicates,
    require_no_violations,
)


@pytest.fixture
def rows(table):
    return table([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")


def test_null_safe_matching_is_opt_in(rows, table):
    lookup_df = table([("a", "first"), (None, "none")], "k string, name string")
    assert joins.lookup_join(rows, lookup_df, "k", "semi").count() == 2
    assert (
        joins.lookup_join(rows, lookup_df, "k", "semi", null_matches=True).count() == 3
    )


def test_lookup_join_on_expression_preserves_original_key(rows, table):
    joined = joins.lookup_join(
        rows, table([("B", 9)], "code string, w int"), {"code": upper("k")}
    )
    assert_rows(joined, [("a", 1, None), ("a", 2, None), ("b", 3, 9), (None, 4, None)])


def test_left_join_adds_suffixes_to_overlapping_columns(rows, table):
    joined = joins.left_join(
        rows, table([("b", 9)], "k string, v int"), "k", ("_auto", "_hand")
    )
    assert joined.filter("k = 'b'").first().asDict() == {
        "k": "b",
        "v_auto": 3,
        "v_hand": 9,
    }


def test_full_join_keeps_every_key(table):
    dfs = [table([(key, 1)], f"k string, v{n} int") for n, key in enumerate("aba")]
    assert_rows(
        joins.full_join_all(dfs, "k"), [("a", 1, None, 1), ("b", None, 1, None)]
    )


def test_anti_join_excludes_rows_matching_any_key(rows, table):
    exclusions = table([("b", 0), (None, 1)], "k string, v int")
    assert_rows(joins.anti_join_any(rows, exclusions, ["k", "v"]), [("a", 2)])
    assert_rows(
        joins.anti_join_any(rows, exclusions, ["k", "v"], False), [("a", 2), (None, 4)]
    )


def test_flag_exists_preserves_row_count_and_is_never_null(rows):
    flagged = joins.flag_exists(rows, rows.filter("v != 3"), "k", "seen")
    assert_rows(flagged.drop("k"), [(1, True), (2, True), (3, False), (4, False)])


def test_update_rows_writes_nulls_and_does_not_insert(rows, table):
    updates = table([("b", None), ("z", 0)], "k string, v int")
    assert_rows(
        joins.update_rows(rows, updates, "k"),
        [("a", 1), ("a", 2), ("b", None), (None, 4)],
    )


def test_remap_keys_is_not_transitive(rows, table):
    mapping = table([("a", "b"), ("b", "c")], "k string, to string")
    assert_rows(
        joins.remap_keys(rows, mapping, "k", "to"),
        [("b", 1), ("b", 2), ("c", 3), (None, 4)],
    )


def test_find_duplicates_compares_columns_individually(table):
    df = table(
        [("ab", "c"), ("a", "bc"), (None, "x"), (None, "x")], "p string, q string"
    )
    assert_rows(find_duplicates(df), [(None, "x", 2)] * 2)
    require_no_violations(find_duplicates(df.dropna(), ["p", "q"]), "Rows repeat")
    with pytest.raises(DataQualityError, match="Rows repeat"):
        require_no_violations(find_duplicates(df, "q"), "Rows repeat")


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_add_group_stats_uses_skew_join_for_hot_key(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    with_counts = joins.add_group_stats(df, "k", count("*").alias("n"))
    assert "skew=true" in final_plan(
        with_counts.groupBy("k").agg(F.max(col("id") + col("n")))
    )


def test_bloom_prefilter_keeps_all_matches_and_semi_complements_anti(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 8)
    df = spark.range(2000).selectExpr("nullif(id, 1) AS k")
    keys_df = df.filter("k % 20 = 0")
    candidates, rejected = (
        [row.k for row in joins.bloom_prefilter(df, keys_df, "k", how).collect()]
        for how in ("semi", "anti")
    )
    assert set(range(0, 2000, 20)) < set(candidates) and len(candidates) < 500
    assert_rows(df, zip(candidates + rejected))
