"""Tests for job side effects: quarantine tables, strict mode, exports and persistent tables."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    raw_rows,
    read_export,
    write_raw,
)
from trialtide.operators.checks import DataQualityError
from trialtide.plans.analysis.exclusions import (
    completion_excluded_registrations,
    screen_excluded_results,
)
from trialtide.plans.analysis.screening import screen_trials
from trialtide.plans.analysis.study import screening_criteria
from trialtide.plans.database.registries import RegistryDirectory
from trialtide.plans.database.stages import integrate_trials
from trialtide.plans.ingest.result_files import read_latest_snapshots, read_result_files
from trialtide.plans.ingest.search_form import read_survey_export
from trialtide.plans.quality.deduplication import check_deduplication
from trialtide.plans.quality.records import check_repeated_records
from trialtide.plans.sketches.estimates import approx_distinct_publications
from trialtide.plans.upkeep.corrections import apply_completion_corrections
from trialtide.plans.upkeep.reviews import read_merged_reviews, upsert_manual_reviews
from trialtide.plans.upkeep.sorted_results import export_sorted_results
from trialtide.plans.upkeep.trial_ids import extend_trial_ids
from trialtide.sources.raw import RawTables

DAY = date(2020, 5, 1)


def test_rejected_records_are_quarantined_without_renumbering(spark, store, tmp_path):
    records = [("A", "one"), (None, "two"), ("A", "one"), ("A", "other"), ("B", None)]
    rows = [
        {"row_no": 10 * n, "trialid": key, "phase": phase}
        for n, (key, phase) in enumerate(records)
    ]
    trials = integrate_trials(spark, write_raw(tmp_path, ictrp_trials=rows), store.root)
    assert_rows(trials.select("id", "trialid"), [("tri00001", "A"), ("tri00005", "B")])
    assert_rows(
        store.load("quarantine/ictrp_trials").select("row_no", "reason"),
        [(10, "missing_trialid"), (20, "repeated_record"), (30, "repeated_trialid")],
    )


@pytest.mark.parametrize(
    "job",
    [
        integrate_trials,
        check_repeated_records,
        check_deduplication,
        apply_completion_corrections,
    ],
)
def test_strict_mode_fails_only_on_invalid_data(spark, awkward_dir, tmp_path, job):
    job(
        spark,
        write_raw(tmp_path, ictrp_trials=[{"row_no": 1, "trialid": "A"}]),
        strict=True,
    )
    with pytest.raises(DataQualityError):
        job(spark, awkward_dir, strict=True)


def test_large_prefix_table_join_matches_inline_lookup(spark, awkward_dir):
    raw = RawTables(spark, awkward_dir)
    prefixes = raw.read("registry_prefixes")
    trials = raw.read("ictrp_trials").select("trialid")
    inline_df = RegistryDirectory(prefixes).classify(trials, "trialid")
    assert_rows(
        RegistryDirectory(prefixes, max_inline=2).classify(trials, "trialid"),
        inline_df.collect(),
    )


def test_screening_jobs_store_rows_that_pass_all_criteria(spark, sample_build, store):
    reversed_criteria = dict(reversed(screening_criteria().items()))
    steps = screen_trials(
        spark, sample_build, store.root, criteria=reversed_criteria
    ).collect()
    assert [step.name for step in steps[1:]] == list(reversed_criteria)
    assert store.load("screened_trials").count() == steps[-1].n_included > 0

    steps = screen_excluded_results(spark, sample_build, store.root).collect()
    assert store.load("unexplained_results").count() == steps[-1].n_passed > 0


def test_secondary_registrations_are_reported(spark, sample_build, store):
    rows = completion_excluded_registrations(spark, sample_build, store.root).collect()
    ids = [row.id for row in rows if row.is_secondary]
    assert_rows(
        store.load("reports/secondary_registrations"), [(len(ids), len(set(ids)))]
    )
    assert len(read_export(store, "completion_excluded_registrations")) == len(rows)


def test_every_result_record_is_stored_or_quarantined(spark, awkward_dir, store):
    statuses = Counter(
        row.status
        for row in read_result_files(spark, awkward_dir, store.root).collect()
    )
    assert (
        store.load("result_records").count() == statuses["ok"] + statuses["bad_value"]
    )
    quarantined_df = store.load("quarantine/result_records").dropna()
    assert quarantined_df.count() == statuses["malformed"] + statuses["bad_value"]


def test_folders_without_a_snapshot_are_reported(spark, awkward_dir, store):
    read_latest_snapshots(spark, awkward_dir, store.root)
    assert_rows(store.load("reports/folders_without_snapshot"), [("two",)])
    loaded_files = store.load("latest_result_records").select("file_name").distinct()
    assert_rows(loaded_files, [("2020-11-01_manual-results.csv.bak",)])


def test_every_form_record_is_read_or_quarantined(spark, awkward_dir, store):
    n_read = read_survey_export(spark, awkward_dir, store.root).count()
    reasons = Counter(
        row.reason for row in store.load("quarantine/search_responses").collect()
    )
    assert set(reasons) == {"no_usable_header", "broken_quoting", "wrong_field_count"}
    records = raw_rows(awkward_dir, "survey_csv_records")
    assert n_read + reasons.total() == sum(
        record["record_no"] > 3 for record in records
    )


def test_sorted_export_is_ordered_across_files(spark, awkward_dir, store, tiny_tasks):
    for _ in range(2):
        n_rows = export_sorted_results(spark, awkward_dir, store.root).count()
    positions = [
        int(record["position"]) for record in read_export(store, "sorted_results")
    ]
    assert positions == list(range(1, n_rows + 1))


def test_completion_corrections_are_idempotent(spark, store, tmp_path):
    reviews = [
        {"row_no": row_no, "snapshot_date": DAY, "trialid": key, "rcd": DAY}
        for row_no, key in enumerate(["A", "B", "B", "Z", None])
    ]
    trials = [{"row_no": row_no, "trialid": key} for row_no, key in enumerate("ABC")]
    data_dir = write_raw(tmp_path, ictrp_trials=trials, manual_trials=reviews)
    for _ in range(2):
        dates = apply_completion_corrections(spark, data_dir, store.root)
        assert_rows(
            dates.select("trialid", "rcd", "outcome"),
            [("A", DAY, "updated"), ("B", None, "ambiguous"), ("C", None, "untouched")],
        )
    rejection_counts = (
        store.load("quarantine/completion_corrections").groupBy("reason").count()
    )
    assert_rows(rejection_counts, [("repeated_trialid", 2), ("unknown_trialid", 2)])


def test_upsert_handles_late_snapshots_and_interrupted_runs(
    spark, awkward_dir, store, tmp_path, stop_before
):
    rows = raw_rows(awkward_dir, "manual_trials")
    oldest = min(row["snapshot_date"] for row in rows)
    data_dir = write_raw(
        tmp_path, manual_trials=[r for r in rows if r["snapshot_date"] > oldest]
    )
    with stop_before("manual_reviews", n_th=2):
        upsert_manual_reviews(spark, data_dir, store.root)
    assert read_merged_reviews(store).select("last_snapshot").distinct().count() == 1
    upsert_manual_reviews(spark, data_dir, store.root)

    add_file(
        tmp_path,
        "manual_trials",
        [row for row in rows if row["snapshot_date"] == oldest],
    )
    merged_df = upsert_manual_reviews(spark, data_dir, store.root)
    assert_matches_sql(merged_df, awkward_dir, "upsert_manual_reviews")
    assert len(store.versions("manual_reviews")) == 3
    keys = [row["trialid"] for row in rows if row["snapshot_date"] == oldest]
    n_rejected = store.load(f"quarantine/manual_reviews/{oldest}").count()
    assert n_rejected == len(keys) - len(set(keys) - {None})


def test_ids_are_stable_after_restart_and_append(
    spark, awkward_dir, store, tmp_path, stop_before
):
    data_dir = write_raw(tmp_path, ictrp_trials=raw_rows(awkward_dir, "ictrp_trials"))
    with stop_before("trial_ids", n_th=2):
        extend_trial_ids(spark, data_dir, store.root)
    ids = extend_trial_ids(spark, data_dir, store.root)
    assert_matches_sql(ids, awkward_dir, "extend_trial_ids")

    existing_ids = ids.collect()
    add_file(tmp_path, "ictrp_trials", [{"row_no": -999, "trialid": "NEW"}])
    extended_ids = extend_trial_ids(spark, data_dir, store.root)
    assert_rows(
        extended_ids, [*existing_ids, ("NEW", f"tri{len(existing_ids) + 1:05d}", 3)]
    )


def test_snapshot_split_across_files_is_loaded_incrementally(spark, store, tmp_path):
    for batch in (
        [(5, "A", True), (6, "B", True)],
        [(1, "A", None), (7, "B", None), (8, "C", True)],
    ):
        rows = [
            {"row_no": row_no, "snapshot_date": DAY, "trialid": trialid, "covid": covid}
            for row_no, trialid, covid in batch
        ]
        for table_name in ("manual_trials", "manual_results"):
            add_file(tmp_path / "a b", table_name, rows)
        reviews = upsert_manual_reviews(spark, str(tmp_path / "a b"), store.root)
        counts = approx_distinct_publications(spark, str(tmp_path / "a b"), store.root)
    assert_rows(
        reviews.select("trialid", "covid"), [("A", None), ("B", True), ("C", True)]
    )
    assert_rows(
        counts.filter("grain = 'all'").select("n_rows", "approx_trials"), [(5, 3)]
    )
