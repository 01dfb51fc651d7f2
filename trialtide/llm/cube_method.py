"""Cube method sampling (Deville and Tillé 2004), balanced on token and document counts."""

from itertools import product

import numpy as np

LANDING_UNITS = 8

_TOLERANCE = 1e-12


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `LANDING_UNITS` remain fractional.

    Each step takes three undecided units and moves forward or backward along the direction that
    preserves their expected count and size, until one is decided (Chauvet and Tillé 2006).
    The sign of the step is drawn so that each unit's expected value is unchanged.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1)).tolist()[::-1]
    draws = rng.random(len(undecided)).tolist()
    probs, sizes = probs.tolist(), sizes.tolist()
    while len(undecided) > LANDING_UNITS:
        units = a, b, c = undecided[-3:]
        direction = sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b]
        moves = [move for move in zip(units, direction) if move[1]] or [(b, 1), (c, -1)]
        max_forward = min(((rate > 0) - probs[unit]) / rate for unit, rate in moves)
        max_backward = min((probs[unit] - (rate < 0)) / rate for unit, rate in moves)
        step = (
            max_forward
            if draws.pop() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, rate in moves:
            prob = probs[unit] + step * rate
            probs[unit] = prob if _TOLERANCE < prob < 1 - _TOLERANCE else round(prob)
        undecided[-3:] = [unit for unit in units if 0 < probs[unit] < 1]
    return np.array(probs, np.float64)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the few probabilities left fractional by the flight phase, using exhaustive search.

    Among roundings with a count error below two, choose the one closest to the expected size.
    Ties are broken by count error, then randomly, weighted by the inclusion probabilities.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    undecided_probs = probs[undecided]
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    count_error = np.abs(roundings.sum(axis=1) - undecided_probs.sum()).round(6)
    size_error = np.abs(
        roundings @ sizes[undecided] - undecided_probs @ sizes[undecided]
    ).round(6)
    gumbel_scores = roundings @ np.log(
        undecided_probs / (1 - undecided_probs)
    ) + rng.gumbel(size=len(roundings))
    best = np.lexsort((-gumbel_scores, count_error, size_error, count_error >= 2))[0]
    rounded = probs.copy()
    rounded[undecided] = roundings[best]
    return rounded
