"""Estimate the distribution of interval-censored event times (Turnbull 1976)."""

from collections.abc import Callable
from itertools import pairwise, product
from math import inf, isinf
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, posexplode

from trialtide.functions.logic import typed_literal, fill_missing
from trialtide.operators.reshape import stack
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table

_STEP_SIZES = (1 / 2, 1, 1 / 8)
_MOMENTUM_FACTORS = (0, 0.4, 0.8)


class _LikelihoodDerivatives(NamedTuple):
    """A log-likelihood and its derivatives with respect to each point of the CDF."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


_Evaluator = Callable[..., list[_LikelihoodDerivatives]]


def turnbull(subjects: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Estimate the maximum-likelihood `mass` and cumulative `incidence` per innermost interval.

    A subject's event lies in (`after_day`, `by_day`], where null means unbounded. Spark counts the
    subjects per distinct interval. Each iteration then runs one aggregation over those counts and
    collects a row per calendar day to the driver. The fit stops once its log-likelihood per subject
    is provably within `tolerance` of the maximum.
    """
    bounds = subjects.select(
        fill_missing(col("after_day").cast("double"), -inf).alias("after"),
        fill_missing(col("by_day").cast("double"), inf).alias("by"),
    )
    interval_counts = materialize(bounds.groupBy("after", "by").count())
    # Safe to collect: both sets are bounded by the number of calendar days, not subjects.
    starts, ends, n = interval_counts.agg(
        collect_set("after"), collect_set("by"), F.sum("count")
    ).first()
    starts, ends = set(starts), set(ends)
    days = sorted(starts | ends)
    innermost = [(a, b) for a, b in pairwise(days) if a in starts and b in ends]

    cdf = np.zeros(1)
    if innermost:
        # A day's CDF index is the number of innermost intervals that end on or before it.
        cdf_indices = np.searchsorted([end for _, end in innermost], days, side="right")
        cdf = _maximize_likelihood(
            _build_evaluator(interval_counts, days, cdf_indices),
            len(innermost),
            n,
            tolerance,
        )

    rows = (
        (*(None if isinf(day) else int(day) for day in interval), mass, incidence)
        for interval, mass, incidence in zip(innermost, np.diff(cdf), cdf[1:])
    )
    schema = "after_day bigint, by_day bigint, mass double, incidence double"
    return literal_table(subjects.sparkSession, rows, schema)


def _build_evaluator(
    counts: DataFrame, days: list[float], cdf_indices: np.ndarray
) -> _Evaluator:
    """Build a function that evaluates the log-likelihood of multiple CDFs in one aggregation."""
    day_lookup = literal_table(
        counts.sparkSession, zip(days, cdf_indices), "day double, point int"
    )
    indexed = counts.join(day_lookup.toDF("after", "lower"), "after")
    indexed = indexed.join(day_lookup.toDF("by", "upper"), "by")
    indexed_counts = indexed.groupBy("lower", "upper").agg(
        F.sum("count").alias("count")
    )
    endpoints = [
        {"point": col("upper"), "sign": 1},
        {"point": col("lower"), "sign": -1},
    ]
    terms = materialize(stack(indexed_counts, endpoints, keep=indexed_counts.columns))
    probability = expr("get(values, upper) - get(values, lower)")
    sums = (
        expr("sum(count * if(chance > 0, ln(chance), double('-inf'))) / 2"),
        expr("sum(sign * try_divide(count, chance))"),
        expr("sum(try_divide(count, chance * chance))"),
    )

    def evaluate(*cdfs: np.ndarray) -> list[_LikelihoodDerivatives]:
        candidates = typed_literal(
            [cdf.tolist() for cdf in cdfs], "array<array<double>>"
        )
        exploded = terms.select("*", posexplode(candidates).alias("attempt", "values"))
        rows = (
            exploded.withColumn("chance", probability)
            .groupBy("attempt", "point")
            .agg(*sums)
            .collect()
        )
        results = np.split(np.array(sorted(rows), dtype=float), len(cdfs))
        return [
            _LikelihoodDerivatives(r[:, 2].sum(), r[:, 3], r[:, 4]) for r in results
        ]

    return evaluate


@np.errstate(divide="ignore", invalid="ignore")
def _maximize_likelihood(
    evaluate: _Evaluator, n_intervals: int, n: int, tolerance: float
) -> np.ndarray:
    """Iterate to convergence, taking the best of one EM step and several convex minorant steps.

    The steps follow Wellner and Zhan (1997). Some add momentum from the previous update, which
    crosses likelihood plateaus in fewer aggregations.
    """
    cdf = previous_cdf = np.linspace(0, 1, n_intervals + 1)
    (current,) = evaluate(cdf)
    # At the maximum, shifting mass to any interval cannot increase the likelihood.
    while (
        mass_gradient := -np.cumsum(current.gradient)[:-1] / n
    ).max() > 1 + tolerance:
        newton_step, last_update = (
            current.gradient / current.curvature,
            cdf - previous_cdf,
        )
        candidates = [
            _project_to_cdf(
                cdf + step_size * newton_step + momentum * last_update,
                current.curvature,
            )
            for step_size, momentum in product(_STEP_SIZES, _MOMENTUM_FACTORS)
        ]
        cumulative_mass = np.cumsum(np.diff(cdf) * mass_gradient)
        candidates.append(np.concatenate([[0], cumulative_mass / cumulative_mass[-1]]))
        previous_cdf = cdf
        scored_candidates = zip(candidates, evaluate(*candidates))
        cdf, current = max(scored_candidates, key=lambda pair: pair[1].value)
    return cdf


def _project_to_cdf(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[0], _isotonic_regression(values[1:-1], weights[1:-1]).clip(0, 1), [1]]
    )


def _isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence with the pool adjacent violators algorithm (PAVA)."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        length = 1
        while blocks and blocks[-1][0] >= mean:
            last_mean, last_weight, last_length = blocks.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, length = weight + last_weight, length + last_length
        blocks.append((mean, weight, length))
    return np.array([mean for mean, _, length in blocks for _ in range(length)])
