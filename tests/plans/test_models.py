"""Tests that validate fitted models against per-subject reference calculations or held-out rows."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_rows, model_rows, raw_rows, write_raw
from trialtide.plans.models import classifiers, reporting
from trialtide.plans.models.registry_posting import registry_posting_curve


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trials(data_dir):
    times = {row["id"]: row for row in model_rows(data_dir, "time_to_publication")}
    return [row | times[row["id"]] for row in model_rows(data_dir, "analysis_cohort")]


def times_and_events(trials, route="any"):
    columns = f"time_publication_{route}", f"publication_{route}"
    return (np.array([trial[column] for trial in trials]) for column in columns)


def build_design_matrix(trials):
    required = "target_enrollment", "retrospective_registration", "countries"
    valid = [
        t
        for t in trials
        if None not in map(t.get, required) and t["target_enrollment"] >= 0
    ]
    covariates = [
        (
            np.log1p(trial["target_enrollment"]),
            trial["retrospective_registration"],
            "," in trial["countries"],
            trial["phase"] == "Phase 3",
        )
        for trial in valid
    ]
    return np.array(covariates), *times_and_events(valid)


def assert_is_maximum(log_likelihood, estimate, std_errors=None, step=1e-4):
    """Assert by finite differences that the gradient is zero at the estimate.

    If standard errors are given, check them against the observed information matrix.
    """
    offsets = step * np.eye(len(estimate))

    def grad(params):
        return np.array(
            [log_likelihood(params + d) - log_likelihood(params - d) for d in offsets]
        ) / (2 * step)

    information = np.array(
        [grad(estimate - d) - grad(estimate + d) for d in offsets]
    ) / (2 * step)
    assert np.abs(np.linalg.solve(information, grad(estimate))).max() < 1e-6
    if std_errors:
        assert std_errors == pytest.approx(
            np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-4
        )


def test_odds_model_maximises_likelihood(spark, data_dir, trials):
    x, _, reported = build_design_matrix(trials)

    def log_likelihood(beta):
        eta = beta[0] + x @ beta[1:]
        return (reported * eta - np.logaddexp(0, eta)).sum()

    rows = reporting.reporting_odds_model(spark, data_dir).collect()
    assert {row.n_trials for row in rows} == {len(x)}
    estimate = np.log([row.odds_ratio for row in rows])
    assert_is_maximum(log_likelihood, estimate, [row.std_error for row in rows])


def test_hazard_model_maximises_partial_likelihood(spark, data_dir, trials):
    x, time, event = build_design_matrix(
        [trial for trial in trials if trial["time_publication_any"] >= 0]
    )

    def log_likelihood(beta):
        risk = np.exp(x @ beta)
        total = np.log(risk[event]).sum()
        for day in set(time[event]):
            tied_risks = risk[event & (time == day)]
            fractions = np.arange(len(tied_risks)) / len(tied_risks)
            total -= np.log(
                risk[time >= day].sum() - fractions * tied_risks.sum()
            ).sum()
        return total

    rows = reporting.publication_hazard_model(spark, data_dir).collect()
    assert {(row.n_trials, row.n_events) for row in rows} == {(len(x), event.sum())}
    estimate = np.log([row.hazard_ratio for row in rows])
    assert_is_maximum(log_likelihood, estimate, [row.std_error for row in rows])


def test_forecast_maximises_weibull_likelihood(spark, data_dir, trials):
    rows = reporting.forecast_reporting(spark, data_dir).collect()
    assert len(rows) == 4
    for row in rows:
        time, event = times_and_events(trials, row.route)
        duration, event = time[time >= 0] + 0.5, event[time >= 0]
        assert (row.n_trials, row.n_events) == (len(event), event.sum())
        if row.n_events < 10:
            assert row[3:] == (None,) * 4
            continue

        def log_likelihood(log_params, duration=duration, event=event):
            shape, scale = np.exp(log_params)
            cumulative_hazard = (duration / scale) ** shape
            return (
                event * np.log(shape * cumulative_hazard / duration) - cumulative_hazard
            ).sum()

        assert_is_maximum(log_likelihood, np.log([row.shape, row.scale]))
        survival = np.exp(
            -((np.array([row.median_days, 365]) / row.scale) ** row.shape)
        )
        assert survival == pytest.approx([0.5, 1 - row.share_by_365])


def test_bootstrap_band_is_reproducible_and_near_normal_interval(
    spark, sample_dir, sample_build
):
    curve = [
        step
        for step in model_rows(sample_dir, "publication_curves")
        if (step["negative_rule"], step["route"]) == ("drop", "any")
    ]
    band = reporting.bootstrap_incidence_band(spark, sample_build).collect()
    assert [row.time for row in band] == [30, 60, 90, 120]
    for row in band:
        d, n = np.array(
            [(s["n_event"], s["n_risk"]) for s in curve if s["time"] <= row.time]
        ).T
        survival = (1 - d / n).prod()
        std_err = survival * np.sqrt((d / n / (n - d)).sum())
        assert row.incidence == pytest.approx(1 - survival)
        assert row.boot_lower == pytest.approx(
            row.incidence - 1.96 * std_err, abs=0.5 * std_err
        )
        assert row.boot_upper == pytest.approx(
            row.incidence + 1.96 * std_err, abs=0.5 * std_err
        )
    assert reporting.bootstrap_incidence_band(spark, sample_dir).collect() == band
    assert (
        reporting.bootstrap_incidence_band(spark, sample_build, seed=1).collect()
        != band
    )


@pytest.mark.parametrize(
    "options, most_gain", [({"tolerance": 1e-6}, 1.00001), ({}, 1.00051)]
)
def test_posting_curve_maximises_likelihood(spark, data_dir, options, most_gain):
    scrapes = defaultdict(list)
    for row in sorted(
        raw_rows(data_dir, "registry_scrapes"), key=lambda row: row["scrape_no"]
    ):
        if None not in (row["trial_id"], row["scraped_at"]) and row[
            "tabular_results"
        ] in (0, 1):
            scrapes[row["trial_id"]].append(row)
    bounds = []
    for rows in scrapes.values():
        if origin := rows[0]["relevant_comp_date"]:
            observed = [
                ((row["scraped_at"].date() - origin).days, row["tabular_results"])
                for row in rows
            ]
            upper = min(
                (day for day, has_results in observed if has_results), default=np.inf
            )
            bounds.append(
                (
                    max((day for day, _ in observed if day < upper), default=-np.inf),
                    upper,
                )
            )
    lower, upper = np.array(bounds).T
    endpoints = np.unique(bounds)
    turnbull_intervals = [
        (a, b) for a, b in zip(endpoints, endpoints[1:]) if a in lower and b in upper
    ]

    rows = registry_posting_curve(spark, data_dir, **options).collect()
    assert [row[:2] for row in rows] == [
        tuple(None if np.isinf(day) else day for day in interval)
        for interval in turnbull_intervals
    ]
    mass = np.array([row.mass for row in rows])
    containment = np.array([(lower <= a) & (b <= upper) for a, b in turnbull_intervals])
    assert mass.min() >= 0 and mass.sum() == pytest.approx(1)
    assert (containment @ (1 / (mass @ containment))).max() <= most_gain * len(bounds)
    assert [row.incidence for row in rows] == pytest.approx(mass.cumsum())


def test_screening_model_ranks_held_out_trials_without_label_leakage(
    spark, sample_dir, store, tmp_path
):
    rows = classifiers.predict_manual_screening(spark, sample_dir, store.root).collect()
    row_numbers = {
        row["trialid"]: row["row_no"] for row in model_rows(sample_dir, "trial_records")
    }
    held_out = {row.trialid: row for row in rows if row.split == "test"}
    assert sorted(row.trialid for row in rows) == sorted(row_numbers)
    assert set(held_out) == {
        r.trialid
        for r in rows
        if r.label is not None and row_numbers[r.trialid] % 5 == 0
    }
    pos, neg = (
        [r.score for r in held_out.values() if r.label is label]
        for label in (True, False)
    )
    auc = np.greater.outer(pos, neg).mean()
    assert auc >= 0.75
    assert store.load("reports/manual_screening").first().auc == pytest.approx(
        auc, abs=0.01
    )

    relabelled = [
        (
            row
            | dict.fromkeys(
                ["covid", "clinical_trial"], not held_out[row["trialid"]].label
            )
            if row["trialid"] in held_out
            else row
        )
        for row in raw_rows(sample_dir, "manual_trials")
    ]
    ictrp_rows = raw_rows(sample_dir, "ictrp_trials")
    rerun_df = classifiers.predict_manual_screening(
        spark, write_raw(tmp_path, ictrp_trials=ictrp_rows, manual_trials=relabelled)
    )
    assert_rows(
        rerun_df.select("trialid", "score"), [(row.trialid, row.score) for row in rows]
    )


def test_type_model_classifies_held_out_results_without_leakage(
    spark, sample_dir, store, tmp_path
):
    rows = classifiers.classify_publication_type(
        spark, sample_dir, store.root
    ).collect()
    held_out = {row.row_no: row for row in rows if row.split == "test"}
    assert (
        np.mean([row.pub_type == row.predicted_type for row in held_out.values()])
        >= 0.7
    )
    assert store.versions(classifiers.PUBLICATION_TYPE_MODEL)
    assert sum(
        row.n_labelled for row in store.load("reports/publication_type").collect()
    ) == len(held_out)

    relabelled = [
        row | {"pub_type": "unheard_of"} if row["row_no"] in held_out else row
        for row in raw_rows(sample_dir, "verified_results")
    ]
    rerun_df = classifiers.classify_publication_type(
        spark, write_raw(tmp_path, verified_results=relabelled)
    )
    assert_rows(
        rerun_df.select("row_no", "predicted_type"),
        [(r.row_no, r.predicted_type) for r in rows],
    )


def test_classifiers_return_valid_predictions_for_edge_cases(spark, awkward_dir):
    scores = classifiers.predict_manual_screening(spark, awkward_dir).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    rows = classifiers.classify_publication_type(spark, awkward_dir).collect()
    assert len(rows) == len(model_rows(awkward_dir, "latest_verified"))
    assert {row.predicted_type for row in rows} <= {
        row.pub_type for row in rows if row.split == "train"
    }
