"""Unpenalised logistic and Cox regression with standard errors.

Subjects are first counted per covariate pattern. Each Newton step is then one Spark aggregation
over those counts; only the sums are collected to the driver, which solves for the coefficients.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, greatest, lit, log1p

from trialtide.sources.scratch import materialize

_GAIN_TOLERANCE = 1e-13
_DIVERGENCE_STEP_THRESHOLD = 1e-3
_MAX_EXACT_TERMS = 2000


class Likelihood(NamedTuple):
    """A log-likelihood with its gradient and its information matrix."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


class Fit(NamedTuple):
    """A fitted model. `estimates` is empty if the likelihood has no unique finite maximum."""

    n: int
    n_events: int
    estimates: dict[str, tuple[float, float]]


def logistic_regression(df: DataFrame, terms: Sequence[str], outcome: str) -> Fit:
    """Estimate each term's coefficient and standard error. For an intercept, pass a column of 1s."""
    patterns, n, n_events = _count_patterns(df, terms, outcome)
    eta = col("_eta")
    size = col("_n")
    events = col("_events")
    probability = 1 / (1 + exp(-eta))
    softplus = greatest(eta, lit(0.0)) + log1p(exp(-F.abs(eta)))
    sums = [
        F.sum(events * eta - size * softplus),
        array(*(F.sum((events - size * probability) * col(term)) for term in terms)),
        _sum_cross_products(
            size * probability * (1 - probability), [col(term) for term in terms]
        ),
    ]

    def evaluate(coefficients: np.ndarray) -> Likelihood:
        value, gradient, products = (
            _with_linear_predictor(patterns, terms, coefficients).agg(*sums).first()
        )
        return Likelihood(
            value, np.array(gradient), _to_symmetric_matrix(products, len(terms))
        )

    return Fit(
        n, n_events, _maximize_likelihood(evaluate, terms) if 0 < n_events < n else {}
    )


def cox_regression(subjects: DataFrame, terms: Sequence[str]) -> Fit:
    """Fit a Cox proportional hazards model to rows with `time` in days and `event`.

    Ties are handled as in Efron (1977). Each Newton step collects one row of sums per distinct day.
    """
    patterns, n, n_events = _count_patterns(subjects, ["time", *terms], "event")
    factors = [lit(1.0), *map(col, terms)]
    sums = [
        _sum_cross_products(expr(f"{count} * exp(_eta)"), factors).alias(name)
        for name, count in (("events", "_events"), ("censored", "(_n - _events)"))
    ]
    observed = np.array(
        patterns.agg(*(F.sum(col("_events") * x) for x in factors[1:])).first()
    )

    def evaluate(coefficients: np.ndarray) -> Likelihood:
        weighted = _with_linear_predictor(patterns, terms, coefficients)
        daily_sums = (
            weighted.groupBy("time")
            .agg(F.sum("_events").alias("n_tied"), *sums)
            .collect()
        )
        contributions = [
            Likelihood(observed @ coefficients, observed, np.zeros((len(terms),) * 2))
        ]
        survivor_moments = 0.0
        for day in sorted(daily_sums, key=lambda day: -day.time):
            event_moments = _to_symmetric_matrix(day.events, len(factors))
            survivor_moments = survivor_moments + _to_symmetric_matrix(
                day.censored, len(factors)
            )
            if day.n_tied:
                contributions.append(
                    _efron_denominator_terms(
                        event_moments, survivor_moments, day.n_tied
                    )
                )
            survivor_moments = survivor_moments + event_moments
        return Likelihood(*map(sum, zip(*contributions)))

    return Fit(n, n_events, _maximize_likelihood(evaluate, terms) if n_events else {})


def _efron_denominator_terms(
    event_moments: np.ndarray, survivor_moments: np.ndarray, n_tied: int
) -> Likelihood:
    """Compute one day's Efron denominator terms from risk-weighted event and survivor moments.

    The k-th denominator includes the survivors and k / n_tied of the events. It is linear in k, so
    the sums over k reduce to harmonic sums and the cost does not grow with the number of ties.
    """
    mean_risk = event_moments[0, 0] / n_tied
    moments = event_moments / event_moments[0, 0]
    excess = (survivor_moments - survivor_moments[0, 0] * moments) / mean_risk
    log_sum, inverse_sum, inverse_sq_sum = harmonic_sums(
        survivor_moments[0, 0] / mean_risk, n_tied
    )
    total = n_tied * moments + inverse_sum * excess
    mean, shift = moments[0, 1:], excess[0, 1:]
    mean_products = (
        n_tied * np.outer(mean, mean)
        + inverse_sum * (np.outer(mean, shift) + np.outer(shift, mean))
        + inverse_sq_sum * np.outer(shift, shift)
    )
    return Likelihood(
        -n_tied * np.log(mean_risk) - log_sum,
        -total[0, 1:],
        total[1:, 1:] - mean_products,
    )


def harmonic_sums(offset: float, n: int) -> tuple[float, float, float]:
    """Return the sums of log(x), 1/x and 1/x^2 over x = offset + 1, ..., offset + n.

    Terms beyond `_MAX_EXACT_TERMS` use the Euler-Maclaurin formula, which by that point is as
    accurate as direct summation in double precision.
    """
    head = offset + np.arange(1, min(n, _MAX_EXACT_TERMS) + 1)
    width = n - len(head)
    start = head[-1] + 0.5
    end = start + width
    log_ratio = np.log1p(width / start)
    return (
        np.log(head).sum()
        + width * (np.log(end) - 1 + 1 / (24 * start * end))
        + start * log_ratio,
        (1 / head).sum() + log_ratio + (end**-2 - start**-2) / 24,
        (head**-2.0).sum() + width / (start * end) + (end**-3 - start**-3) / 12,
    )


def _count_patterns(
    df: DataFrame, columns: Sequence[str], event: str
) -> tuple[DataFrame, int, int]:
    counts = df.groupBy(*columns).agg(
        F.count("*").alias("_n"), count_if(event).alias("_events")
    )
    patterns = materialize(counts)
    n, n_events = patterns.agg(F.sum("_n"), F.sum("_events")).first()
    return patterns, n or 0, n_events or 0


def _with_linear_predictor(
    patterns: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> DataFrame:
    eta = sum(col(term) * float(weight) for term, weight in zip(terms, coefficients))
    return patterns.withColumn("_eta", eta)


def _sum_cross_products(weight: Column, factors: Sequence[Column]) -> Column:
    """Aggregate the upper triangle of the weighted cross-product matrix, in row-major order."""
    return array(
        *(F.sum(weight * a * b) for a, b in combinations_with_replacement(factors, 2))
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


@np.errstate(all="ignore")
def _maximize_likelihood(
    evaluate: Callable[[np.ndarray], Likelihood], terms: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Maximize the likelihood by Newton's method with step halving, starting from zero.

    Iteration stops when the expected gain is below tolerance. At a maximum the final step is tiny.
    If it is still large, the coefficients are diverging and no estimates are returned.
    """
    beta = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_value = -np.inf
    while True:
        current = evaluate(beta + step)
        is_finite = (
            np.isfinite(current.value) and np.isfinite(current.information).all()
        )
        if not is_finite and not step.any():
            return {}
        if not is_finite or current.value < best_value - 1e-10 * (1 + abs(best_value)):
            step = step / 2
            continue
        if np.linalg.matrix_rank(current.information) < len(terms):
            return {}
        covariance = np.linalg.inv(current.information)
        beta = beta + step
        best_value = current.value
        step = covariance @ current.gradient
        if current.gradient @ step < _GAIN_TOLERANCE:
            if np.abs(step).max() > _DIVERGENCE_STEP_THRESHOLD:
                return {}
            std_errors = np.sqrt(np.diag(covariance))
            return dict(zip(terms, zip((beta + step).tolist(), std_errors.tolist())))
