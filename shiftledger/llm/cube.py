"""Cube method sampling for one block of units, balanced on unit count and total size.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004).
"""

from itertools import product

import numpy as np

NUM_CONSTRAINTS = 2

_PROBABILITY_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run a random walk on the inclusion probabilities until at most two remain fractional.

    Each step lies in the null space of the constraints, which preserves ``sum(probs)`` and
    ``probs @ sizes``, and has zero mean, which preserves each unit's probability in expectation.
    Steps target the largest undecided unit, leaving small units for the landing phase.
    """
    probs = probs.astype(float)
    units = np.argsort(-sizes, kind="stable")
    prob = probs[units]
    size = sizes[units].astype(float)
    while True:
        variance = prob * (1 - prob)
        active = variance > _PROBABILITY_TOLERANCE
        probs[units] = np.where(active, prob, prob > 0.5)
        units = units[active]
        prob = prob[active]
        size = size[active]
        variance = variance[active]
        if len(units) <= NUM_CONSTRAINTS:
            return probs
        direction = _null_direction(size, variance)
        to_one = direction / (1 - prob)
        to_zero = direction / prob
        forward = 1 / max(to_one.max(), -to_zero.min())
        back = 1 / max(to_zero.max(), -to_one.min())
        step = forward if rng.random() * (forward + back) < back else -back
        prob = prob + step * direction


def landing(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing error in total size, then count."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def compute_imbalance(assignment: tuple[int, ...]) -> tuple[float, float]:
        delta = assignment - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded


def _null_direction(sizes: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a null-space direction that increases the first unit's probability.

    The other units compensate, weighted by variance. ``sizes`` must be in descending order. If all
    units after the first have the same size, probability is moved between the last two instead.
    """
    direction = np.zeros(len(sizes))
    if sizes[1] == sizes[-1]:
        direction[-2:] = 1, -1
        return direction
    weights = variances[1:] / variances[1:].sum()
    mean = weights @ sizes[1:]
    centred = sizes[1:] - mean
    direction[0] = 1
    direction[1:] = -weights * (
        1 + centred * ((sizes[0] - mean) / (weights @ (centred * centred)))
    )
    return direction
