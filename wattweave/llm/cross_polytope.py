"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al. 2015).

Each hash randomly rotates a vector and returns the nearest signed axis. Three rounds of random sign flips and a
fast Hadamard transform approximate the rotation in O(d log d). A bucket ID concatenates several hashes. The last
may use fewer axes, so the number of buckets per table can be any power of two.
"""

import math
from collections.abc import Iterator

import numpy as np

_SIGN_FLIPS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    n_rows, n_cols = matrix.shape
    for stride in 1 << np.arange(n_rows.bit_length() - 1):
        low, high = matrix.reshape(n_rows // (2 * stride), 2, stride * n_cols).swapaxes(
            0, 1
        )
        matrix = np.stack([low + high, low - high], axis=1)
    return matrix.reshape(n_rows, n_cols) / math.sqrt(n_rows)


class CrossPolytopeLSH:
    """LSH with `n_tables` independent tables of 2 ** `bits` buckets, for vectors of up to `dimension` components."""

    def __init__(self, dimension: int, bits: int, n_tables: int, seed: int = 0) -> None:
        self.width = 1 << max(1, (dimension - 1).bit_length())
        self.n_buckets = 1 << bits
        self.n_tables = n_tables
        n_full_hashes, remaining_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * n_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = n_tables, len(self._axes), _SIGN_FLIPS, self.width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket ID of each row of `vectors`. Rows must have `width` components."""
        buckets = np.zeros(len(vectors), np.int64)
        for projections in self._along_axes(vectors, table_index):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(
        self, vectors: np.ndarray, table_index: int, n_probes: int
    ) -> np.ndarray:
        """Return the `n_probes` buckets most likely to hold each row's neighbours, best first, or all if fewer exist.

        An axis's cost is its squared gap to the largest projection. A bucket's cost is the sum over its hashes.
        """
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for projections in self._along_axes(vectors, table_index):
            axes = np.argsort(-projections, axis=1, kind="stable")
            axis_costs = (
                projections.max(axis=1, keepdims=True)
                - np.take_along_axis(projections, axes, axis=1)
            ) ** 2
            # Prune candidates: the i-th partial bucket combined with the j-th axis ranks no better than i * j.
            ranks = np.outer(
                np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            i, j = np.nonzero(ranks <= n_probes)
            buckets = buckets[:, i] * projections.shape[1] + axes[:, j]
            costs = costs[:, i] + axis_costs[:, j]
            top_k = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            costs = np.take_along_axis(costs, top_k, axis=1)
        return buckets

    def _along_axes(
        self, vectors: np.ndarray, table_index: int
    ) -> Iterator[np.ndarray]:
        """For each hash in the table, yield the projections of the rotated rows onto the signed axes."""
        for n_axes, sign_flips in zip(
            self._axes, self._signs[table_index], strict=True
        ):
            rotated = np.ascontiguousarray(vectors.T, np.float32)
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
