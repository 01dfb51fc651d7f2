import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.support import assert_rows
from trialtide.operators import survival
from trialtide.operators.interval_censoring import turnbull
from trialtide.operators.life_table import bootstrap_incidence, fit_weibull_by_group
from trialtide.operators.regression import (
    cox_regression,
    harmonic_sums,
    logistic_regression,
)

# Weeks in remission in the textbook leukaemia trial of Freireich et al. (1963).
TREATED_RELAPSED = [6, 6, 6, 7, 10, 13, 16, 22, 23]
TREATED_CENSORED = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
PLACEBO_RELAPSED = [
    1,
    1,
    2,
    2,
    3,
    4,
    4,
    5,
    5,
    8,
    8,
    8,
    8,
    11,
    11,
    12,
    12,
    15,
    17,
    22,
    23,
]

SUBJECTS_SCHEMA = "time bigint, event boolean"


@pytest.fixture
def remission(table):
    rows = [
        *((time, True, False) for time in TREATED_RELAPSED),
        *((time, False, False) for time in TREATED_CENSORED),
        *((time, True, True) for time in PLACEBO_RELAPSED),
    ]
    return table(rows, f"{SUBJECTS_SCHEMA}, placebo boolean")


@pytest.fixture
def few(table):
    return table(
        [(-4, True), (1, True), (2, True), (2, False), (3, False), (4, True)],
        SUBJECTS_SCHEMA,
    )


def test_curve_and_confidence_interval_match_published_values(remission):
    curve = survival.cumulative_incidence(
        survival.kaplan_meier(remission, "placebo"), "placebo"
    )
    row = curve.filter("NOT placebo AND time = 23").first()
    actual = row.survival, 1 - row.incidence_upper, 1 - row.incidence_lower
    assert actual == pytest.approx((0.448, 0.249, 0.807), abs=5e-4)
    medians = survival.curve_summary(curve, "placebo", 23).select(
        "placebo", "median_days"
    )
    assert_rows(medians, [(False, 23), (True, 8)])


def test_logrank_matches_published_statistic(remission):
    row = survival.logrank_test(remission, "placebo").first()
    assert (row.observed, row.expected, row.chi_square) == pytest.approx(
        (21, 10.75, 16.79), abs=5e-3
    )


def test_cox_matches_published_fit(remission):
    fit = cox_regression(
        remission.withColumn("x", col("placebo").cast("double")), ["x"]
    )
    assert (fit.n, fit.n_events) == (42, 30)
    assert fit.estimates["x"] == pytest.approx((1.5721, 0.4124), abs=5e-5)


def test_confidence_bound_is_null_when_survival_is_zero(few):
    curve = survival.cumulative_incidence(survival.kaplan_meier(few))
    assert_rows(
        curve.select("time", "n_risk", "survival", isnull("incidence_lower")),
        [(1, 5, 0.8, False), (2, 4, 0.6, False), (3, 2, 0.6, False), (4, 1, 0.0, True)],
    )


def test_negative_times_can_be_clamped_to_zero(few):
    first = survival.kaplan_meier(few, negative="clamp").orderBy("time").first()
    assert (first.time, first.n_risk, first.n_event) == (0, 6, 1)
    with pytest.raises(ValueError, match="negative"):
        survival.kaplan_meier(few, negative="keep")


def test_risk_table_extends_past_last_observed_time(few):
    counts = survival.risk_table(survival.daily_counts(few), [], [0, 2, 9])
    assert_rows(counts, [(0, 5, 0, 0), (2, 4, 2, 1), (9, 0, 3, 2)])


@pytest.mark.parametrize(
    ("offset", "n"), [(0.0, 1), (0.0, 10**6), (2.5, 2001), (1e9, 10**5)]
)
def test_harmonic_sums_match_direct_summation(offset, n):
    terms = offset + np.arange(1, n + 1)
    expected = np.log(terms).sum(), (1 / terms).sum(), (terms**-2).sum()
    assert harmonic_sums(offset, n) == pytest.approx(expected, rel=1e-12, abs=0)


def test_logistic_fit_matches_log_odds_ratio_of_two_by_two_table(table):
    cells = {(0.0, False): 40, (0.0, True): 10, (1.0, False): 15, (1.0, True): 30}
    rows = [(1.0, *cell) for cell, n in cells.items() for _ in range(n)]
    fit = logistic_regression(
        table(rows, "one double, x double, y boolean"), ["one", "x"], "y"
    )
    standard_error = np.sqrt(sum(1 / n for n in cells.values()))
    assert fit.estimates["x"] == pytest.approx((np.log(8), standard_error))


@pytest.mark.parametrize(
    "rows",
    [[], [(0.0, True)], [(0.0, False), (1.0, True)], [(1.0, False), (1.0, True)]],
    ids=["empty", "one outcome", "separated", "collinear"],
)
def test_logistic_fit_returns_no_estimates_for_degenerate_data(table, rows):
    df = table(rows, "x double, y boolean").withColumn("one", lit(1.0))
    assert logistic_regression(df, ["one", "x"], "y").estimates == {}


def test_weibull_fit_requires_event_before_last_observed_time(table):
    rows = [(5, True, "late"), (2, False, "late"), (3, False, "none")]
    fits = fit_weibull_by_group(table(rows, f"{SUBJECTS_SCHEMA}, k string"), "k")
    assert_rows(fits, [("late", 2, 1, None, None), ("none", 1, 0, None, None)])


def test_bootstrap_incidence_is_zero_for_empty_input(table):
    assert_rows(
        bootstrap_incidence(table([], SUBJECTS_SCHEMA), [30], 10, 0),
        [(30, 0.0, 0.0, 0.0)],
    )


def test_turnbull_equals_kaplan_meier_under_right_censoring(remission):
    treated = remission.filter("NOT placebo")
    intervals = treated.selectExpr(
        "time - int(event) AS after_day", "if(event, time, NULL) AS by_day"
    )
    actual = {row.by_day: row.incidence for row in turnbull(intervals).collect()}
    steps = survival.kaplan_meier(treated).filter("n_event > 0").collect()
    assert actual == pytest.approx(
        {row.time: 1 - row.survival for row in steps} | {None: 1}, abs=1e-5
    )


def test_turnbull_handles_single_subject_and_empty_input(table):
    schema = "after_day int, by_day int"
    assert_rows(turnbull(table([(None, 4)], schema)), [(None, 4, 1.0, 1.0)])
    assert_rows(turnbull(table([], schema)), [])


def test_logistic_fit_distinguishes_near_separation_from_complete_separation(spark):
    df = spark.range(200_000).selectExpr("1.0D AS one", "double(id % 2) AS x", "id")
    near_separation_fit = logistic_regression(
        df.selectExpr("*", "(x = 1) != (id < 2) AS y"), ["one", "x"], "y"
    )
    assert near_separation_fit.estimates["x"][0] == pytest.approx(23.025831, abs=1e-5)
    assert not logistic_regression(
        df.selectExpr("*", "x = 1 AS y"), ["one", "x"], "y"
    ).estimates
