"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of units.

The *flight phase* is a random walk that moves the inclusion probabilities towards 0 and 1 while preserving their
sum, their size-weighted sum and each unit's expectation. The *landing phase* rounds the few probabilities that
remain fractional.
"""

from __future__ import annotations

from itertools import count

import numpy as np

N_LANDING_UNITS = 8
# The first and last flight steps target the largest unit, whose rounding error would be the hardest to offset.
N_TARGETED_STEPS = 48
N_EXTRA_DRAWS = 4

_EPSILON = 1e-9


def draw(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, tolerance: float
) -> np.ndarray:
    """Draw a balanced sample, relaxing the unit count constraint if the total size error exceeds ``tolerance``.

    This happens when one unit is too large to offset with the count fixed. Sampling is then retried up to
    ``N_EXTRA_DRAWS`` times, and the sample with the smallest size error is returned.
    """
    attempts = []
    for preserve_count in (True, *[False] * N_EXTRA_DRAWS):
        sample = run_landing_phase(
            run_flight_phase(probs, sizes, rng, preserve_count), sizes, preserve_count
        )
        attempts.append((abs((sample - probs) @ sizes), sample))
        if attempts[-1][0] <= tolerance:
            break
    return min(attempts, key=lambda attempt: round(attempt[0], 6))[1]


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    preserve_count: bool = True,
) -> np.ndarray:
    """Return probabilities with the same totals, of which at most ``N_LANDING_UNITS`` are fractional."""
    probs = probs.copy()
    sizes = sizes.astype(np.float64)
    for step in count():
        fractional = _find_fractional_indices(probs)
        if len(fractional) <= N_LANDING_UNITS:
            return probs
        if min(step, len(fractional)) < N_TARGETED_STEPS:
            units = fractional[None]
            directions = _compute_targeted_direction(sizes[fractional], preserve_count)[
                None
            ]
        else:
            units = fractional[: len(fractional) // 3 * 3].reshape(-1, 3)
            directions = _compute_triple_directions(sizes[units])
        probs[units] = _take_random_step(probs[units], directions, rng)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, preserve_count: bool = True
) -> np.ndarray:
    """Round to 0 or 1 with the smallest total size error. ``preserve_count`` limits the unit count error to one."""
    probs, fractional = probs.copy(), _find_fractional_indices(probs)
    roundings = (
        np.arange(1 << len(fractional))[:, None] >> np.arange(len(fractional)) & 1
    )
    deltas = roundings - probs[fractional]
    count_errors = np.abs(deltas.sum(axis=1)).round(6)
    size_errors = np.abs(deltas @ sizes[fractional]).round(6)
    best = np.lexsort(
        (
            np.abs(deltas).sum(axis=1),
            count_errors,
            size_errors,
            preserve_count & (count_errors > 1),
        )
    )[0]
    probs[fractional] = roundings[best]
    return probs


def _find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _compute_targeted_direction(sizes: np.ndarray, preserve_count: bool) -> np.ndarray:
    """Project the largest unit's axis onto the null space, or the smallest's if the constraints fix the largest."""
    centred, count_projection = (
        (sizes - sizes.mean(), 1 / len(sizes)) if preserve_count else (sizes, 0)
    )
    for unit in (sizes.argmax(), sizes.argmin()):
        direction = -count_projection - centred * centred[unit] / max(
            centred @ centred, _EPSILON
        )
        direction[unit] += 1
        if np.abs(direction).max() > _EPSILON:
            break
    return direction


def _compute_triple_directions(sizes: np.ndarray) -> np.ndarray:
    """Return a null space direction per triple: the cross product of the constraints, or a swap for equal sizes."""
    directions = np.cross(sizes, np.ones(3))
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forwards or backwards to a face of the unit cube, preserving its expectation."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _EPSILON, updated.round(), updated
    )
