import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import assert_matches_sql, assert_rows, final_plan
from trialtide.operators.checks import DataQualityError
from trialtide.operators.ranking import MAX_GROUP_ROWS_SETTING
from trialtide.plans.database.directory import registration_directory
from trialtide.plans.database.tables import BuiltDatabase
from trialtide.protocol import DEFAULT_PROTOCOL
from trialtide.sources.buckets import BucketedTable, save_bucketed
from trialtide.sources.store import Store


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_bucketed_tables_join_without_shuffle(
    spark, sample_dir, sample_build, no_broadcasts
):
    database = BuiltDatabase(Store(spark, sample_build), DEFAULT_PROTOCOL)
    directory_df = registration_directory(spark, sample_build)
    for joined_df in (database.trials.join(database.registrations, "id"), directory_df):
        plan = final_plan(joined_df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_matches_sql(directory_df, sample_dir, "registration_directory")


def test_skewed_key_stays_split_across_partitions(
    spark, table, tmp_path, configure, no_broadcasts
):
    configure({MAX_GROUP_ROWS_SETTING: "50"})
    store = Store(spark, str(tmp_path / "it's run [1]"))
    rows = [(("hot", None, f"k{i % 60}")[i % 3], i) for i in range(900)]
    parent_rows = [(key, key.upper()) for key in ("hot", "k2", "k5", "childless")]
    child_version = save_bucketed(
        store, "children", table(rows, "id string, no int"), "id"
    )
    children = BucketedTable.open(store, child_version)
    parent_version = save_bucketed(
        store,
        "parents",
        table(parent_rows, "id string, name string"),
        "id",
        unique=True,
    )
    parents = BucketedTable.open(store, parent_version).rows

    metadata = store.facts(child_version)
    assert (metadata["n_rows"], metadata["n_keys"], metadata["crowded"]) == (
        900,
        21,
        ["hot"],
    )
    assert_rows(store.load("children"), rows)
    assert not spark.catalog.listTables(pattern="trialtide*")

    joined_df = children.with_parents(parents, "left")
    assert_rows(joined_df, [(key, i, dict(parent_rows).get(key)) for key, i in rows])
    assert not re.search(r"\bExchange", final_plan(joined_df))
    partition_counts = (
        joined_df.filter("id = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 150
    assert_rows(
        children.add_totals(parents.select("id"), n=count("*"), first=F.min("no")),
        [("hot", 300, 0), ("k2", 15, 2), ("k5", 15, 5), ("childless", None, None)],
    )


def test_build_with_skewed_keys_matches_reference_sql(
    spark, awkward_dir, tiny_tasks, store
):
    directory_df = registration_directory(spark, awkward_dir, store.root)
    assert_matches_sql(directory_df, awkward_dir, "registration_directory")
    for stage in ("deduplicate_registrations", "deduplicate_results"):
        metadata = store.facts(store.current(stage))
        counts = store.load(stage).agg(count("*"), count_distinct("id"))
        assert 0 < len(metadata["crowded"]) <= metadata["n_buckets"]
        assert_rows(counts, [(metadata["n_rows"], metadata["n_keys"])])


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_table_with_duplicate_or_null_key_is_not_published(table, store, keys):
    with pytest.raises(DataQualityError):
        save_bucketed(store, "trials", table(zip(keys), "id int"), "id", unique=True)
    assert not store.versions("trials")
