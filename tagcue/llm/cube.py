"""The cube method of balanced sampling (Deville and Tille 2004), for one bounded block of units.

`probs` holds the inclusion probabilities. `balancing_vars` has one row per balancing variable: each unit's size,
and its document count.
"""

from functools import reduce

import numpy as np

# The flight phase stops at this many undecided units, so the landing phase can enumerate all 2^8 roundings.
MAX_LANDING_UNITS = 8
TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most `MAX_LANDING_UNITS` remain fractional.

    Each step preserves both expected totals exactly, and each unit's probability in expectation. Large units are
    decided first, while many other units remain to compensate for them.
    """
    probs = probs.copy()
    active = np.argsort(-balancing_vars[0], kind="stable")
    while len(active := active[_is_fractional(probs[active])]) > MAX_LANDING_UNITS:
        current = probs[active]
        direction = _null_space_direction(
            current * (1 - current), balancing_vars[:, active]
        )
        forward = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        backward = 1 / np.maximum(direction / current, -direction / (1 - current)).max()
        updated = current + direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        probs[active] = np.where(
            np.abs(updated - 0.5) < 0.5 - TOLERANCE, updated, updated > 0.5
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities, minimising the error in total size, then in document count."""
    probs = probs.copy()
    undecided = rng.permutation(np.flatnonzero(_is_fractional(probs)))
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    size_error, count_error = np.abs(
        balancing_vars[:, undecided] @ (roundings - probs[undecided]).T
    ).round(6)
    probs[undecided] = roundings[
        np.lexsort([rng.random(len(roundings)), count_error, size_error])[0]
    ]
    return probs


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _null_space_direction(
    weights: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray:
    """Find a direction that moves the first unconstrained unit and preserves totals by adjusting the rest by weight."""
    sizes, doc_counts = balancing_vars

    def project_out(vector: np.ndarray, axis: np.ndarray) -> np.ndarray:
        weighted = weights * axis
        return vector - axis * (weighted @ vector / (weighted @ axis))

    size_residual = project_out(sizes, doc_counts)
    basis = (
        [doc_counts, size_residual]
        if np.abs(size_residual).max() > TOLERANCE * sizes.max()
        else [doc_counts]
    )
    for pivot in range(len(basis) + 1):
        direction = reduce(project_out, basis, np.eye(1, len(weights), pivot)[0])
        if direction[pivot] > TOLERANCE:
            break
    return weights * direction
