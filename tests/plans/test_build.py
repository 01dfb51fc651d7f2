"""Tests for the database build and report: stored outputs, failure handling and resumption."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    model_rows,
    read_export,
    write_raw,
)
from trialtide.operators.checks import DataQualityError
from trialtide.operators.ranking import MAX_GROUP_ROWS_SETTING
from trialtide.plans.analysis.rates import reporting_rate
from trialtide.plans.analysis.report import study_report_numbers
from trialtide.plans.database.build import CSV_EXPORTS, Build, build_study_database
from trialtide.plans.database.stage_tables import STAGES
from trialtide.plans.database.tables import HELPER_COLUMNS
from trialtide.protocol import DEFAULT_PROTOCOL
from trialtide.sources.raw import SchemaError
from trialtide.sources.store import Store


def finished_versions(store):
    return sorted(marker.parent for marker in Path(store.root).rglob("_FINISHED*"))


@pytest.mark.parametrize("stage", STAGES)
def test_stage_output_matches_reference_model(spark, sample_dir, sample_build, stage):
    expected = model_rows(sample_dir, stage)
    stored_df = Store(spark, sample_build).load(stage).select(*expected[0])
    assert_rows(stored_df, [tuple(row.values()) for row in expected])


@pytest.mark.parametrize(("name", "stage"), CSV_EXPORTS.items())
def test_exports_can_be_read_without_spark(spark, sample_build, name, stage):
    store = Store(spark, sample_build)
    records = read_export(store, name)
    stored_df = store.load(stage)
    assert len(records) == stored_df.count()
    export_columns = stored_df.drop(*HELPER_COLUMNS).columns
    assert all(list(record) == export_columns for record in records)


def test_resumed_build_skips_completed_stages(spark, awkward_dir, store, stop_before):
    with stop_before("deduplicate_trials"):
        build_study_database(spark, awkward_dir, store.root)
    assert store.versions("clean_results") and not store.versions("deduplicate_trials")
    with pytest.raises(FileNotFoundError, match="finished build"):
        reporting_rate(spark, store.root)

    for _ in range(2):
        counts_df = build_study_database(spark, awkward_dir, store.root)
        assert_matches_sql(counts_df, awkward_dir, "build_study_database")
        table_dirs = [version.parent for version in finished_versions(store)]
        assert len(table_dirs) == len(set(table_dirs))


def test_report_runs_from_finished_build(spark, sample_dir, sample_build):
    metrics_df = study_report_numbers(spark, sample_build, survey_dir=sample_dir)
    assert_matches_sql(metrics_df, sample_dir, "study_report_numbers")


def test_new_files_or_protocol_changes_invalidate_build(store, tmp_path):
    data_dir = write_raw(tmp_path)
    label = Build(data_dir, store, DEFAULT_PROTOCOL).label
    assert Build(data_dir, store, DEFAULT_PROTOCOL).label == label
    assert Build(data_dir, store, replace(DEFAULT_PROTOCOL, bad_dois=())).label != label
    add_file(tmp_path, "ictrp_trials", [{"row_no": 1}])
    assert Build(data_dir, store, DEFAULT_PROTOCOL).label != label


def test_build_can_be_analysed_with_different_cutoffs(spark, sample_dir, sample_build):
    cutoffs = date(2020, 9, 30), date(2020, 12, 15)
    protocol = replace(
        DEFAULT_PROTOCOL, completed_by=cutoffs[0], published_by=cutoffs[1]
    )
    grid = [
        tuple(row.values())
        for row in model_rows(sample_dir, "reporting_rate_cutoff_grid")
    ]
    rate_df = reporting_rate(spark, sample_build, protocol)
    assert_rows(
        rate_df.select("n_trials", "n_trials_with_results", "rate"),
        [row[2:] for row in grid if row[:2] == cutoffs],
    )


def test_schema_mismatch_fails_build_before_any_write(spark, store, tmp_path):
    data_dir = write_raw(tmp_path)
    (file,) = (tmp_path / "verified_results.parquet").iterdir()
    pq.write_table(pa.table({"row_no": ["1"]}), file)
    with pytest.raises(
        SchemaError, match="row_no should be bigint.*doi should be string"
    ):
        build_study_database(spark, data_dir, store.root)
    assert not Path(store.root).exists()


def test_strict_build_fails_on_invalid_data_before_any_write(spark, awkward_dir, store):
    with pytest.raises(DataQualityError):
        build_study_database(spark, awkward_dir, store.root, strict=True)
    assert not Path(store.root).exists()


def test_build_shuffles_full_trial_rows_only_twice(
    spark, store, tmp_path, configure, traffic
):
    configure({MAX_GROUP_ROWS_SETTING: "20"})
    # Synthetic trials with long random titles that dominate the shuffle size.
    rng = random.Random(0)
    trials = [
        {"row_no": i, "trialid": f"NCT{i}", "public_title": rng.randbytes(5000).hex()}
        for i in range(200)
    ]
    trials[1]["cross_registrations"] = "; ".join(f"DRKS{i}" for i in range(11))
    results = [
        {
            "row_no": i,
            "snapshot_date": date(2020, 5, 1),
            "trialid": f"NCT{min(i, 3)}",
            "doi": "x",
        }
        for i in range(60)
    ]
    data_dir = write_raw(tmp_path, ictrp_trials=trials, manual_results=results)
    with traffic() as metrics:
        build_study_database(spark, data_dir, store.root)
    assert metrics["shuffled_bytes"] < 2.6 * sum(
        len(trial["public_title"]) for trial in trials
    )
    expected = model_rows(data_dir, "trials_with_results_wide")
    stored_df = store.load("trials_with_results_wide").select(*expected[0])
    assert_rows(stored_df, [tuple(row.values()) for row in expected])
