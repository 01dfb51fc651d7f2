import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_rows, final_plan
from trialtide.operators import ranking
from trialtide.operators.sampling import stratified_sample


@pytest.fixture
def scores(table):
    rows = [
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 3, 5),
        ("b", 4, 1),
        ("b", 5, 2),
        (None, 6, 7),
    ]
    return table(rows, "k string, no int, score int").repartition(3)


def test_keep_first_and_keep_last_return_complete_rows(scores):
    assert_rows(
        ranking.keep_first(scores, "k", "no"), [("a", 1, 5), ("b", 4, 1), (None, 6, 7)]
    )
    assert_rows(
        ranking.keep_last(scores, "k", "score", "no").select("no"), [(3,), (5,), (6,)]
    )


def test_keep_first_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS k", "id")
    pre_shuffle_plan = final_plan(ranking.keep_first(df, "k", "id")).split("Exchange")[
        -1
    ]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_group_max_propagates_nulls_by_default(scores):
    assert_rows(
        ranking.rows_at_group_max(scores, "k", "score").select("no"), zip([5, 6])
    )
    assert_rows(
        ranking.rows_at_group_max(scores, "k", "score", True).select("no"),
        zip([1, 3, 5, 6]),
    )


def test_unlisted_values_rank_last(scores):
    ranked = ranking.rank_by_preference(scores, "k", "score", [2, 5], tiebreak="no")
    assert_rows(
        ranked.select("no", "rank"), [(1, 1), (3, 2), (2, 3), (5, 1), (4, 2), (6, 1)]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_ids_are_consecutive_across_partitions(table, tiny_tasks, n_rows):
    keys = random.Random(0).sample(range(-(10**15), 10**15), n_rows)
    ids = ranking.assign_ids(table(zip(keys), "no bigint"), ["no"], "t", 2, after=5)
    assert_rows(
        ids, [(key, f"t{position:02d}") for position, key in enumerate(sorted(keys), 6)]
    )


@pytest.mark.parametrize("max_group_rows", [3, 1000])
def test_window_functions_match_sequential_reference(
    table, tiny_tasks, configure, max_group_rows
):
    configure({ranking.MAX_GROUP_ROWS_SETTING: str(max_group_rows)})
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 40 + list(map(str, range(40)))
    rows = [(rng.choice(keys), i, rng.choice([None, 1, 2])) for i in range(300)]
    expected = []
    for key in set(keys):
        group = [row for row in reversed(rows) if row[0] == key]
        values = [value for _, _, value in group]
        running_totals = accumulate(i for _, i, _ in group)
        window_values = zip([None, *values], [*values[1:], None], running_totals)
        expected += [(*row, *derived) for row, derived in zip(group, window_values)]

    groups = ranking.OrderedGroups.of(
        table(rows, "k string, no int, v int"), "k", [desc("no")]
    )
    windowed = (
        groups.previous("v", "before")
        .following("v", "after")
        .running_total("no", "total")
    )
    assert_rows(windowed.frame(), expected)


def test_row_numbering_splits_skewed_group_across_partitions(spark, tiny_tasks):
    numbered = ranking.with_group_row_number(
        spark.range(4000).selectExpr("0 AS k", "id"), "k", ["id"], "n"
    )
    partition_counts = (
        numbered.filter("n = id + 1").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 2000


def test_stratified_sample_has_exact_size_regardless_of_partitioning(spark, tiny_tasks):
    population = spark.range(161).selectExpr(
        "id", "CASE WHEN id < 100 THEN 1 WHEN id < 160 THEN 2 END AS s"
    )

    def draw_sample(df, seed):
        return stratified_sample(df, "s", "id", 0.07, seed)

    assert_rows(
        draw_sample(population, 0).groupBy("s").count(), [(1, 7), (2, 5), (None, 1)]
    )
    assert_rows(
        draw_sample(population.repartition(5), 0), draw_sample(population, 0).collect()
    )
    assert set(draw_sample(population, 1).collect()) != set(
        draw_sample(population, 0).collect()
    )
