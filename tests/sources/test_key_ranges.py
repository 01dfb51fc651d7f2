import random
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import add_file, assert_rows, write_raw
from trialtide.operators.checks import DataQualityError
from trialtide.plans.upkeep.corrections import DATES_TABLE, apply_completion_corrections
from trialtide.plans.upkeep.reviews import MERGED_REVIEWS_TABLE, upsert_manual_reviews
from trialtide.sources.key_ranges import ROWS_PER_FILE_SETTING, RangeTable

SCHEMA = "k int, v string, w int"
ROWS = [(key, "old", key) for key in range(0, 200, 2)]


@pytest.fixture(autouse=True)
def small_files(configure):
    configure({ROWS_PER_FILE_SETTING: "10"})


@pytest.fixture
def ranged(table, store):
    range_table = RangeTable(store, "ranged", SCHEMA, "k")
    range_table.upsert(table(ROWS, SCHEMA))
    return range_table


def files_per_version(store, table_name):
    """Count the files in the current manifest, grouped by the version that wrote them."""
    paths = [file["path"] for file in store.facts(store.current(table_name))["files"]]
    version_dirs = [Path(version.path).name for version in store.versions(table_name)]
    return [
        sum(path.startswith(version_dir) for path in paths)
        for version_dir in version_dirs
    ]


def test_small_update_reads_and_rewrites_only_affected_files(table, store, ranged):
    old_version = store.current("ranged")
    old_manifest = ranged.manifest()
    unaffected_paths = {
        Path(store.root, "ranged", file["path"]) for file in old_manifest[1:-1]
    }
    contents = {path: path.read_bytes() for path in unaffected_paths}
    for path in unaffected_paths:
        path.write_text("spoiled by the test")
    updates = [(2, None), (198, "new"), (-7, "unknown"), (999, "unknown")]
    ranged.update(table(updates, "k int, v string"))
    for path, content in contents.items():
        path.write_bytes(content)

    assert len(old_manifest) == 10 and all(
        file in ranged.manifest() for file in old_manifest[1:-1]
    )
    assert_rows(
        store.load("ranged"), [(k, dict(updates).get(k, v), w) for k, v, w in ROWS]
    )
    assert_rows(ranged.read(old_version), ROWS)
    ranged.update(table(updates, "k int, v string"))
    assert files_per_version(store, "ranged")[::2] == [8, 0]


def test_interrupted_or_conflicting_upsert_leaves_table_unchanged(
    table, ranged, stop_before
):
    updates = table([(2, "new", 0), (3, "added", 0)], SCHEMA)
    with stop_before("ranged"):
        ranged.upsert(updates)
    with pytest.raises(DataQualityError):
        ranged.upsert(table([ROWS[1], (2, "new", 0)], SCHEMA))
    assert_rows(ranged.read(), ROWS)
    ranged.upsert(updates)
    assert_rows(ranged.read(), [ROWS[0], *updates.collect(), *ROWS[2:]])


def test_upserts_match_reference_dict_and_key_ranges_do_not_overlap(table, store):
    schema, rng, expected = "name string, day date, v int", random.Random(0), {}
    range_table = RangeTable(store, "ranged", schema, ["name", "day"])
    names = [None, "", *"azé😀"]
    days = [None, *(date(2020, 1, i) for i in range(1, 20))]
    for batch_size in (60, 3, 0, 90):
        rows = {
            (rng.choice(names), rng.choice(days)): rng.randrange(2)
            for _ in range(batch_size)
        }
        range_table.upsert(
            table([(*key, value) for key, value in rows.items()], schema)
        )
        expected |= rows
    assert_rows(range_table.read(), [(*key, value) for key, value in expected.items()])
    bounds = [
        file[bound].values()
        for file in range_table.manifest()
        for bound in ("low", "high")
    ]
    sort_keys = [[(part is not None, part or "") for part in key] for key in bounds]
    assert all(lower <= upper for lower, upper in pairwise(sort_keys))
    assert sum(file["n_rows"] for file in range_table.manifest()) == len(expected)


def test_snapshot_with_one_changed_review_rewrites_one_file(spark, store, tmp_path):
    may = date(2020, 5, 1)
    june = date(2020, 6, 1)
    trials = [f"T{i:02d}" for i in range(40)]
    records = [
        {"row_no": row_no, "trialid": trial} for row_no, trial in enumerate(trials)
    ]
    data_dir = write_raw(tmp_path, ictrp_trials=records)
    for snapshot_date in (may, june):
        reviews = [
            row | {"snapshot_date": snapshot_date, "rcd": may} for row in records
        ]
        reviews[17]["rcd"] = snapshot_date
        add_file(tmp_path, "manual_trials", reviews)
        merged_df = upsert_manual_reviews(spark, data_dir, store.root)
        dates = apply_completion_corrections(spark, data_dir, store.root)
    expected = [(row["trialid"], row["rcd"]) for row in reviews]
    assert_rows(
        merged_df["trialid", "rcd", "last_snapshot"], [(*row, june) for row in expected]
    )
    assert_rows(dates["trialid", "rcd"], expected)
    for table_name in (MERGED_REVIEWS_TABLE, DATES_TABLE):
        assert files_per_version(store, table_name)[-2] == 3
