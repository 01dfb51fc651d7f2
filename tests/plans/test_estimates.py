"""Tests that compare sketch estimates and samples with exact counts."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from math import ceil

import pytest

from tests.support import model_rows, raw_rows, write_raw
from trialtide.operators.checks import DataQualityError
from trialtide.plans.sketches import estimates
from trialtide.plans.upkeep.reviews import second_review_sample


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near(estimate, exact, scale=None):
    assert abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_distinct_counts_merge_incrementally_across_batches(
    spark, data_dir, store, tmp_path
):
    rows = raw_rows(data_dir, "manual_results")
    snapshot_dates = sorted({row["snapshot_date"] for row in rows})
    for name, batch_dates in (
        ("early", snapshot_dates[:2]),
        ("late", snapshot_dates[1:]),
    ):
        batch = [row for row in rows if row["snapshot_date"] in batch_dates]
        batch_dir = write_raw(tmp_path / name, manual_results=batch)
        actual = estimates.approx_distinct_publications(
            spark, batch_dir, store.root
        ).collect()

    groups = defaultdict(list)
    for row in rows:
        month = row["date_publication"] and row["date_publication"].replace(day=1)
        groups["type_month", row["pub_type"], month].append(row)
        groups["type", row["pub_type"], None].append(row)
        groups["all", None, None].append(row)
    assert {row[:3]: row.n_rows for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in actual:
        group_rows = groups[row[:3]]
        assert_near(
            row.approx_dois,
            len({r["doi"].strip(" ").lower() for r in group_rows if r["doi"]}),
        )
        assert_near(row.approx_trials, len({r["trialid"] for r in group_rows} - {None}))


def test_lag_quartile_rank_error_is_within_one_percent(spark, data_dir):
    trials = {row["trialid"]: row for row in model_rows(data_dir, "trial_records")}
    lags = defaultdict(list)
    for row in model_rows(data_dir, "latest_findings"):
        trial = trials.get(row["trialid"])
        if trial and trial["date_registration"] and row["date_publication"]:
            lag = row["date_publication"] - trial["date_registration"]
            lags[trial["source_register"], row["pub_type"]].append(lag.days)

    actual = estimates.approx_lag_quartiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(days) for key, days in lags.items()
    }
    for row in actual:
        days = lags[row[:2]]
        for quantile, value in zip((0.25, 0.5, 0.75), row[3:]):
            assert value in days
            assert sum(day < value for day in days) <= (quantile + 0.01) * row.n
            assert sum(day <= value for day in days) >= (quantile - 0.01) * row.n


def test_route_overlap_estimates_are_close_to_exact_counts(spark, data_dir):
    trial_ids = defaultdict(set)
    for row in raw_rows(data_dir, "manual_results"):
        if None not in (row["pub_type"], row["trialid"]):
            trial_ids[row["snapshot_date"], row["pub_type"]].add(row["trialid"])
    actual = estimates.approx_route_overlap(spark, data_dir).collect()
    pairs = [(*a, b[1]) for a, b in combinations(sorted(trial_ids), 2) if a[0] == b[0]]
    assert sorted(row[:3] for row in actual) == pairs
    for snapshot_date, type_a, type_b, union_size, intersection_size in actual:
        a, b = trial_ids[snapshot_date, type_a], trial_ids[snapshot_date, type_b]
        assert_near(union_size, len(a | b))
        assert_near(intersection_size, len(a & b), scale=len(a | b))


def test_second_review_samples_five_percent_per_registry(spark, data_dir):
    reviews = model_rows(data_dir, "trial_reviews")
    population = {
        (row["trialid"], row["row_no"], row["source_register"]) for row in reviews
    }
    stratum_sizes = Counter(row["source_register"] for row in reviews)
    sample = second_review_sample(spark, data_dir).collect()
    assert len({row[:3] for row in sample} & population) == len(sample)
    assert Counter(row[2:] for row in sample) == {
        (registry, n, ceil(n / 20)): ceil(n / 20)
        for registry, n in stratum_sizes.items()
    }


def test_split_snapshot_merges_disjoint_batches_and_rejects_overlaps(
    spark, store, tmp_path
):
    def ingest_and_count(batch_name, row_numbers):
        rows = [
            {"row_no": row_no, "snapshot_date": date(2020, 5, 1)}
            for row_no in row_numbers
        ]
        data_dir = write_raw(tmp_path / batch_name, manual_results=rows)
        counts_df = estimates.approx_distinct_publications(spark, data_dir, store.root)
        return counts_df.filter("grain = 'all'").first().n_rows

    assert ingest_and_count("first", [1, 2, 3]) == 3
    with pytest.raises(DataQualityError, match="overlap"):
        ingest_and_count("overlapping", [3, 4])
    assert ingest_and_count("second", [4, 5]) == 5
