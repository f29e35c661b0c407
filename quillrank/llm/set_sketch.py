"""SetSketch (Ertl, VLDB 2021): a compact, mergeable and locality-sensitive sketch of a set.

Each element generates one exponential variate per register. A register stores the minimum over the
set, quantized to an exponentially spaced scale: ``floor(1 - log(minimum, BASE))`` in 16 bits.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from quillrank.llm.arrays import GOLDEN_GAMMA, mix64, bounds_to_row_indices

REGISTERS = 256
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_POINTS_PER_BATCH = 1 << 18
_BISECTIONS = 16


def sketch_sets(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit elements. An empty set yields all zeros.

    An element's variates are drawn in ascending order, as points with exponential gaps, each assigned to
    a random register. Sampling stops once the element cannot lower any minimum of its set, so a set costs
    about ``size + REGISTERS * ln(REGISTERS)`` draws instead of ``size * REGISTERS``.
    """
    minima = np.full((len(bounds) - 1, REGISTERS), np.inf)
    set_indices = bounds_to_row_indices(bounds)
    seeds = mix64(elements)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(set_indices):
        n_steps = max(1, min(n_drawn // 2, _POINTS_PER_BATCH // len(set_indices)))
        bits = mix64(
            np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + seeds
        )
        points = -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
        points[0] += last_points
        for step in range(1, n_steps):
            points[step] += points[step - 1]
        register_indices = set_indices * REGISTERS + (
            bits & np.uint64(REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        set_indices = set_indices[active]
        seeds = seeds[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + n_steps
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / math.log(BASE))
    return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


class JointLikelihood(NamedTuple):
    """Likelihood of sketch pairs as a function of Jaccard similarity, given the set cardinalities."""

    higher: np.ndarray
    lower: np.ndarray
    left_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> JointLikelihood:
        return cls(
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            left_size / (left_size + right_size),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        left, right = self.left_share, 1 - self.left_share
        p_higher = _higher_register_probability(left - right * similarity)
        p_lower = _higher_register_probability(right - left * similarity)
        counts = self.higher, self.lower, REGISTERS - self.higher - self.lower
        probabilities = p_higher, p_lower, 1 - p_higher - p_lower
        return sum(
            count * np.log(np.maximum(p, 1e-300))
            for count, p in zip(counts, probabilities)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        low = np.zeros(len(min_share))
        high = min_share / (1 - min_share)
        for _ in range(_BISECTIONS):
            mid, delta = (low + high) / 2, (high - low) / 1024
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out a similarity of at least ``threshold``."""
        estimate = self.estimate()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (
            log_likelihood_ratio < -math.log(false_negative_rate)
        )


class Banding(NamedTuple):
    """LSH bands of ``width`` registers. Similar sets match in at least ``quorum`` bands with high probability."""

    width: int
    quorum: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> Banding:
        """Choose the widest bands, then the highest quorum, within ``false_negative_rate`` at ``threshold``."""
        for width in (4, 2, 1):
            n_bands, p_match = REGISTERS // width, threshold**width
            pmf = [
                math.comb(n_bands, n) * p_match**n * (1 - p_match) ** (n_bands - n)
                for n in range(n_bands)
            ]
            if quorum := int((np.cumsum(pmf) <= false_negative_rate).sum()):
                return cls(width, quorum)
        raise ValueError(
            f"{REGISTERS} registers cannot find pairs of similarity {threshold} reliably"
        )

    def values(self, sketches: np.ndarray) -> np.ndarray:
        """View each band's registers as a single integer."""
        return sketches.view(f"<i{2 * self.width}")


def _higher_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the share of the union exclusive to that set."""
    return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE)
