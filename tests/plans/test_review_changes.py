"""Tests that applying review snapshots incrementally matches a full database rebuild."""

import random
from collections import Counter, defaultdict
from datetime import date

from tests.support import add_file, assert_rows, model_rows, raw_rows, write_raw
from trialtide.plans.database.build import INPUTS
from trialtide.plans.database.refresh import NUMBER_INDEX, refresh_study_database
from trialtide.sources.raw import SNAPSHOT_TABLES

MAY, JUNE = date(2020, 5, 1), date(2020, 6, 1)
MODELS = {
    NUMBER_INDEX: "clean_registrations",
    **{
        f"deduplicate_{name}": f"deduplicate_{name}"
        for name in ("trials", "registrations", "results")
    },
}


def assert_matches_full_rebuild(store, data_dir):
    for name, model in MODELS.items():
        stored_df, expected = store.load(name), model_rows(data_dir, model)
        columns = [column for column in expected[0] if column in stored_df.columns]
        assert_rows(
            stored_df.select(columns),
            [[row[col] for col in columns] for row in expected],
        )


def expected_trial_states(data_dir):
    cohort = {row["id"] for row in model_rows(data_dir, "analysis_cohort")}
    trn_counts = Counter(
        row["id"] for row in model_rows(data_dir, "deduplicate_registrations")
    )
    publication_dates = defaultdict(list)
    for row in model_rows(data_dir, "included_results"):
        publication_dates[row["id"]].append(row["date_publication"])
    for row in model_rows(data_dir, "deduplicate_trials"):
        trial_id = row["id"]
        dates = publication_dates[row["id"]]
        counts = trn_counts[trial_id], len(dates)
        yield trial_id, row["dupe_primary"], trial_id in cohort, *counts, min(
            dates, default=None
        )


def test_refresh_matches_rebuild_for_high_churn_snapshots(
    spark, awkward_dir, store, tmp_path
):
    tables, previous, log = (
        {name: raw_rows(awkward_dir, name) for name in INPUTS},
        set(),
        [],
    )
    for day in sorted(
        {row["snapshot_date"] for name in SNAPSHOT_TABLES for row in tables[name]}
    ):
        tables_as_of = {
            name: [row for row in rows if row.get("snapshot_date", day) <= day]
            for name, rows in tables.items()
        }
        states = set(
            expected_trial_states(write_raw(tmp_path / str(day), **tables_as_of))
        )
        log, previous = (
            log + [(key, day, *state) for key, *state in states - previous],
            states,
        )
    assert_rows(refresh_study_database(spark, awkward_dir, store.root), log)
    assert_matches_full_rebuild(store, awkward_dir)


def test_refresh_recomputes_only_affected_duplicate_groups(spark, tmp_path, store):
    cross_registrations = {f"DRKS{i}": "NCT0" for i in range(100, 130)} | {
        "DRKS2": "DRKS1"
    }
    trials = [
        "NCT0",
        "NCT7",
        "NCT8",
        *(f"DRKS{i}" for i in (1, 3, 4, 5)),
        *cross_registrations,
    ]
    reviews = {
        MAY: {
            "DRKS4": {"cross_reg_1": "NCT8"},
            "DRKS5": {"covid": True},
            "NCT0": {"covid": True},
        },
        JUNE: {
            "DRKS3": {"cross_reg_2": "NCT0"},
            "NCT7": {"cross_reg_1": "DRKS1"},
            "DRKS5": {"covid": False},
            "NCT0": {"covid": True},
        },
    }
    data_dir = write_raw(
        tmp_path,
        registry_prefixes=[{"trn_prefix": "NCT", "registry": "nct", "preference": 1}],
        ictrp_trials=[
            {
                "row_no": i,
                "trialid": trial,
                "cross_registrations": cross_registrations.get(trial),
            }
            for i, trial in enumerate(trials)
        ],
        manual_results=[{"row_no": 1, "snapshot_date": MAY, "trialid": "DRKS2"}],
        manual_trials=[
            {
                "row_no": 10 * day.month + i,
                "snapshot_date": day,
                "trialid": trial,
                **review,
            }
            for day, snapshot_reviews in reviews.items()
            for i, (trial, review) in enumerate(snapshot_reviews.items())
        ],
    )
    log_df = refresh_study_database(spark, data_dir, store.root)
    assert_matches_full_rebuild(store, data_dir)
    # DRKS3 joins the NCT0 group without affecting its 30 existing duplicates, NCT7 becomes the
    # primary of DRKS1 and DRKS2, DRKS4 is unlinked from NCT8, and DRKS5 changes only its covid flag.
    assert_rows(
        store.load(f"reports/review_changes/{JUNE}"),
        [("review_changed", 4), ("primary_chosen", 5), ("renumbered", 6)],
    )
    ids = {trial: f"tri{i:05d}" for i, trial in enumerate(trials, 1)}
    expected_changes = [
        ("NCT0", None, 32),
        ("NCT7", None, 3),
        ("NCT8", None, 1),
        ("DRKS1", "NCT7", 0),
        ("DRKS2", "NCT7", 0),
        ("DRKS3", "NCT0", 0),
        ("DRKS4", None, 1),
    ]
    assert_rows(
        log_df.filter(log_df.round_date == JUNE)[
            "id", "dupe_primary", "n_registrations"
        ],
        [(ids[trial], ids.get(primary), n) for trial, primary, n in expected_changes],
    )


def test_new_review_does_not_shuffle_bucketed_trials(spark, tmp_path, store, traffic):
    # Synthetic trials with long random titles that would dominate the shuffle size.
    rng = random.Random(0)
    trials = [
        {"row_no": i, "trialid": f"NCT{i}", "public_title": rng.randbytes(5000).hex()}
        for i in range(200)
    ]
    review = {"row_no": 1, "snapshot_date": MAY, "trialid": "NCT7"}
    data_dir = write_raw(
        tmp_path, ictrp_trials=trials, manual_trials=[review], manual_results=[review]
    )
    refresh_study_database(spark, data_dir, store.root)
    new_review = review | {"row_no": 2, "snapshot_date": JUNE, "cross_reg_1": "NCT3"}
    add_file(tmp_path, "manual_trials", [new_review])
    with traffic() as metrics:
        refresh_study_database(spark, data_dir, store.root)
    assert (
        metrics["shuffled_bytes"]
        < sum(len(trial["public_title"]) for trial in trials) / 2
    )
    assert_matches_full_rebuild(store, data_dir)
