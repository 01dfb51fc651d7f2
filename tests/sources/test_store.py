from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows
from trialtide.sources.increments import AppendTable, KeyedTable, append_deduplicated
from trialtide.sources.scratch import materialize, release, get_shared_folder
from trialtide.sources.store import Store


def test_interrupted_write_preserves_last_committed_version(spark, store, stop_before):
    store.save("numbers", spark.range(2))
    with stop_before("numbers"):
        store.save("numbers", spark.range(3))
    assert store.load("numbers").count() == 2
    store.save("numbers", spark.range(4))
    assert store.load("numbers").count() == 4
    assert [version.number for version in store.versions("numbers")] == [1, 3]


def test_save_does_not_delete_existing_files(spark, store):
    unrelated_file = Path(store.root, "numbers", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    first_version_df = store.save("numbers", spark.range(2))
    store.save("numbers", spark.range(3))
    assert unrelated_file.exists() and first_version_df.count() == 2


def test_loading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.load("numbers")


def test_paths_are_not_treated_as_globs(spark, tmp_path):
    store = Store(spark, str(tmp_path / "run [1] {a}"))
    store.save("numbers", spark.range(2))
    assert store.load("numbers").count() == 2


def test_append_is_idempotent_per_batch(spark, store):
    append_table = AppendTable(store, "log", "id bigint")
    for batch_id in (0, 1, 1):
        append_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(append_table.read(), [(0,), (1,)])
    assert_rows(append_table.read(before=1), [(0,)])


def test_late_batch_does_not_scan_or_rewrite_other_days(table, store):
    schema = "day date, k int"
    days = [date(2020, 6, i) for i in range(1, 19)]
    append_table = AppendTable(store, "seen", schema)
    for day in days:
        append_table.append(table([(day, 1)], schema), days=[day])
    existing_files = set(append_table.read().inputFiles())

    late_df = table([(days[3], 1), (days[3], 2), (days[9], 1)], schema)
    assert_rows(
        append_deduplicated(store, "seen", late_df, "day", "k", len(days)),
        [(days[3], 2)],
    )
    assert existing_files < set(append_table.read().inputFiles())
    assert_rows(append_table.read(days=[days[3], days[9]]), late_df.collect())


def test_upsert_handles_replayed_batches_and_compaction(table, store):
    schema = "k string, day int, v int"
    target = KeyedTable(
        store, "keyed", table([], schema).schema, ["k"], ["day"], max_batches=2
    )
    batches = [
        [("a", 1, 0), ("a", 2, 1), (None, 1, 1)],
        [("a", 1, 2), (None, 1, 2)],
        [("b", 1, 3)],
        [("b", 1, None)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        target.upsert(table(batches[batch_id], schema), batch_id)
    assert_rows(target.read(), [("a", 2, 1), (None, 1, 2), ("b", 1, None)])
    assert len({Path(file).parent for file in target.read().inputFiles()}) <= 2


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_release_deletes_only_scratch_tables(spark, store):
    dfs = materialize(spark.range(1)), store.save("numbers", spark.range(1))
    paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    release(*dfs)
    assert [path.exists() for path in paths] == [False, True]
