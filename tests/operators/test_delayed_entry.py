import random

from tests.support import assert_rows
from trialtide.operators.survival import (
    daily_counts_with_entry,
    delayed_entry_curve,
    kaplan_meier,
    risk_table,
)

SUBJECTS_SCHEMA = "arm int, entry bigint, time bigint, event boolean"
STEP_COLUMNS = ("time", "n_risk", "n_event", "n_censor", "survival")


def random_subjects(entry_times):
    rng = random.Random(0)
    return [
        (i % 20, rng.choice(entry_times), rng.randint(-2, 9), rng.random() < 0.6)
        for i in range(150)
    ]


def test_curve_matches_day_by_day_reference(table):
    subjects = random_subjects([None, -3, 0, 1, 4, 7])
    expected = []
    for arm in range(20):
        intervals = [
            (max(entry or 0, 0), *outcome)
            for arm_id, entry, *outcome in subjects
            if arm_id == arm
        ]
        intervals, survival = [
            interval for interval in intervals if interval[0] <= interval[1]
        ], 1.0
        for day in sorted({day for interval in intervals for day in interval[:2]}):
            n_risk = sum(entry <= day <= time for entry, time, _ in intervals)
            event_flags = [event for _, time, event in intervals if time == day]
            survival *= 1 - sum(event_flags) / n_risk
            expected.append(
                (arm, day, n_risk, sum(event_flags), event_flags.count(False), survival)
            )
    curve = delayed_entry_curve(table(subjects, SUBJECTS_SCHEMA), "entry", "arm")
    assert_rows(curve.select("arm", *STEP_COLUMNS), expected)


def test_curve_matches_kaplan_meier_without_delayed_entry(table):
    subjects = table(random_subjects([0]), SUBJECTS_SCHEMA)
    curve = delayed_entry_curve(subjects, "entry", "arm").filter(
        "n_event + n_censor > 0"
    )
    assert_rows(
        curve.select(*STEP_COLUMNS),
        kaplan_meier(subjects, "arm").select(*STEP_COLUMNS).collect(),
    )


def test_late_entrant_does_not_increase_survival_or_join_risk_set_early(table):
    subjects = table(
        [(0, 0, 2, True), (0, 5, 8, False), (0, 6, 4, True)], SUBJECTS_SCHEMA
    )
    assert_rows(
        delayed_entry_curve(subjects, "entry")["time", "n_enter", "n_risk", "survival"],
        [(0, 1, 1, 1.0), (2, 0, 1, 0.0), (5, 1, 1, 0.0), (8, 0, 1, 0.0)],
    )
    assert_rows(
        risk_table(daily_counts_with_entry(subjects, "entry"), [], [0, 3, 5]),
        [(0, 1, 0, 0, 1), (3, 0, 1, 0, 1), (5, 1, 1, 0, 2)],
    )
