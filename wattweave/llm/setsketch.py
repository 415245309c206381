"""Word shingling and SetSketch similarity estimation (Ertl 2021).

Each register stores the minimum of one exponential variate per element, quantized on a logarithmic scale.
Sketches merge by element-wise maximum, and the probability that two sets match in a register approximates their
Jaccard similarity. The estimator also uses which of two registers is larger, as that carries extra information.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wattweave.llm.batches import GOLDEN_RATIO_64, counts_to_offsets, mix64, split_words

REGISTER_DTYPE = np.uint16

_BISECTION_STEPS = 20
_EPSILON = 1e-12


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct `shingle_size`-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words, counts = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    offsets = counts_to_offsets(counts)
    # Zero-pad each text so that a short one fills its only shingle without reading into the next text.
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], shingle_size), 0
    )
    shingles = np.zeros(max(0, len(padded) - shingle_size), np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(
            shingles + padded[shift : shift + len(shingles)] + GOLDEN_RATIO_64
        )
    starts = offsets[:-1] + shingle_size * np.arange(len(counts))
    ends = starts + np.maximum(counts - shingle_size + 1, counts > 0)
    return [
        _sorted_distinct(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class SetSketch:
    """A sketch of `size` registers, each `1 - log(minimum) / log(base)` for a minimum of Exp(`rate`) variates."""

    size: int = 200
    base: float = 1.001
    rate: float = 20.0

    def registers(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

        Each element generates ascending points with exponential spacings, each assigned to a random register. It
        stops early once its points exceed all of its set's minima, which takes one or two points for a large set.
        """
        minima = np.full((len(sets), self.size), np.inf)
        states = np.concatenate([np.empty(0, np.uint64), *sets])
        set_indices = np.repeat(
            np.arange(len(sets)), [len(elements) for elements in sets]
        )
        last_points = np.zeros(len(states))
        while len(states):
            n_points = min(self.size, 1 + minima.size // (2 * len(states)))
            next_states = (
                states
                + GOLDEN_RATIO_64 * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
            )
            random_bits = (mix64(next_states) >> 1).view(np.int64)
            points = last_points - np.log(((random_bits >> 24) + 0.5) / 2**39).cumsum(
                axis=0
            )
            register_indices = set_indices * self.size + (
                (random_bits & 0xFFFFFF) * self.size >> 24
            )
            np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
            states = next_states[-1, active]
            set_indices = set_indices[active]
            last_points = points[-1, active]
        levels = 1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sketched sets."""
        return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of Jaccard similarity for pairs of sketches of non-empty sets with known cardinalities."""

    def __init__(
        self, sketch: SetSketch, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
    ) -> None:
        """`sizes` has two rows: the set cardinalities for `left` and for `right`."""
        self._base = sketch.base
        self._shares = sizes / sizes.sum(axis=0)
        self._outcomes = np.stack([left > right, left < right, left == right]).sum(
            axis=2
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        # Fractions of the union that belong only to the left set and only to the right set.
        exclusive_fractions = np.maximum(
            self._shares - self._shares[::-1] * similarity, 0
        )
        prob_larger = -np.log1p(-exclusive_fractions * (1 - 1 / self._base)) / math.log(
            self._base
        )
        outcome_probs = np.vstack([prob_larger, 1 - prob_larger.sum(axis=0)])
        return (self._outcomes * np.log(np.maximum(outcome_probs, _EPSILON))).sum(
            axis=0
        )

    def estimate(self) -> np.ndarray:
        """Return maximum-likelihood similarities, found by bisection on the slope of the concave log-likelihood."""
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(_BISECTION_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 1000
            is_increasing = self.log_at(mid + delta) > self.log_at(mid - delta)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return high

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out `threshold`, at roughly `false_negative_rate`."""
        estimate = self.estimate()
        return (estimate >= threshold) | (
            self.log_at(threshold) - self.log_at(estimate)
            >= math.log(false_negative_rate)
        )
