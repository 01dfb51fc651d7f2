"""Survival model fitting and bootstrapping from daily event and censoring counts.

Spark aggregates the subjects into those counts, so the driver collects one row per calendar day
regardless of the number of subjects.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit

from trialtide.operators.survival import daily_counts
from trialtide.sources.small import literal_table

_SHAPE_RANGE = (1e-4, 1e4)
_BISECTIONS = 70


class LifeTable(NamedTuple):
    """Event and censoring counts for each distinct day, in ascending time order."""

    time: np.ndarray
    n_event: np.ndarray
    n_censor: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]]) -> "LifeTable":
        """Build a life table from `(time, n_event, n_censor)` rows."""
        return cls(*np.array(sorted(map(tuple, rows)), dtype=np.int64).reshape(-1, 3).T)


def fit_weibull_by_group(subjects: DataFrame, group_col: str) -> DataFrame:
    """Return `n, n_events` and the Weibull MLEs `shape` and `scale`, if finite, for each group.

    Durations are measured to the midpoint of the day, so that day 0 contributes to the fit.
    """
    rows_by_group = defaultdict(list)
    for group, *counts in daily_counts(subjects, group_col).collect():
        rows_by_group[group].append(counts)
    tables = {group: LifeTable.of(rows) for group, rows in rows_by_group.items()}
    fits = (
        (
            group,
            (table.n_event + table.n_censor).sum(),
            table.n_event.sum(),
            *_fit_weibull(table),
        )
        for group, table in tables.items()
    )
    key_type = dict(subjects.dtypes)[group_col]
    schema = (
        f"{group_col} {key_type}, n bigint, n_events bigint, shape double, scale double"
    )
    return literal_table(subjects.sparkSession, fits, schema)


def _fit_weibull(table: LifeTable) -> tuple[float | None, float | None]:
    """Solve for the shape by bisection on the decreasing profile score, then derive the scale."""
    n_events = table.n_event.sum()
    n_exits = table.n_event + table.n_censor
    max_time = table.time[-1] + 0.5
    scaled_time = (table.time + 0.5) / max_time

    def profile_score(shape: float) -> float:
        weighted_log_time = np.average(
            np.log(scaled_time), weights=n_exits * scaled_time**shape
        )
        return (
            1 / shape
            + np.average(np.log(scaled_time), weights=table.n_event)
            - weighted_log_time
        )

    low, high = _SHAPE_RANGE
    if not n_events or profile_score(high) > 0:
        return None, None
    for _ in range(_BISECTIONS):
        shape = np.sqrt(low * high)
        low, high = (shape, high) if profile_score(shape) > 0 else (low, shape)
    return shape, max_time * ((n_exits * scaled_time**shape).sum() / n_events) ** (
        1 / shape
    )


def bootstrap_incidence(
    subjects: DataFrame, days: Sequence[int], n_resamples: int, seed: int
) -> DataFrame:
    """Estimate Kaplan-Meier cumulative `incidence` per day, with a 95% percentile bootstrap CI.

    Sampling subjects with replacement and counting them per day and outcome is equivalent to one
    multinomial draw over those counts, so subject-level resamples are never materialized.
    """
    time_cap = max(days) + 1
    capped = subjects.filter("time >= 0").withColumn(
        "time", least("time", lit(time_cap))
    )
    table = LifeTable.of(daily_counts(capped).collect())
    counts = np.concatenate([table.n_event, table.n_censor])
    resamples = np.zeros((n_resamples, 0))
    if counts.size:
        rng = np.random.default_rng(seed)
        resamples = rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples)

    def estimate_incidence(samples: np.ndarray, day: int) -> np.ndarray:
        events, censored = np.split(samples, 2, axis=-1)
        at_risk = np.flip(np.flip(events + censored, -1).cumsum(-1), -1)
        return 1 - (1 - events / np.maximum(at_risk, 1))[..., table.time <= day].prod(
            -1
        )

    rows = (
        (
            day,
            float(estimate_incidence(counts, day)),
            *np.percentile(estimate_incidence(resamples, day), [2.5, 97.5]),
        )
        for day in days
    )
    schema = "time bigint, incidence double, boot_lower double, boot_upper double"
    return literal_table(subjects.sparkSession, rows, schema)
