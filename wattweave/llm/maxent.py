"""A hashed maximum-entropy word model with a class-factored softmax (Goodman 2001, Mikolov et al. 2011).

Words are the leaves of a class hierarchy, and a word's probability is the product of the branch probabilities on
its path. Each class has a softmax over `FAN_OUT` children, which scales each child's unigram probability by the
exponential of one weight per context feature. With all weights 0 this reduces to the unigram model, so the
features learn only the effect of context.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, repeat
from typing import NamedTuple

import numpy as np

from wattweave.llm.batches import GOLDEN_RATIO_64

FAN_OUT = 8
# End-of-text token. Also pads the context before the start of a text.
END = 0

_SMALL_BATCH, _LARGE_BATCH = 2048, 32_768
_LOGIT_LIMIT = 30


@dataclass(frozen=True)
class FeatureConfig:
    """Context feature templates and learning rate settings.

    A template lists the distances back to its context words: (1, 2) is a trigram and (2,) is a skip-gram. Each
    template has 2 ** `bits` hashed weight rows. A row's learning rate is 1 / (`prior` + `curvature` * uses),
    where `prior` is the precision of its Gaussian prior.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    bits: int = 16
    prior: float = 12.0
    curvature: float = 0.5

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.templates), 1 << self.bits


class HuffmanTree:
    """A Huffman tree over tokens, in which frequent tokens have short paths.

    `paths[token]` lists the token's branches as `class * FAN_OUT + child`, padded with -1. `shares[class]` holds
    each child's fraction of the class's probability mass.
    """

    def __init__(self, frequencies: np.ndarray) -> None:
        n_classes = max(1, math.ceil((len(frequencies) - 1) / (FAN_OUT - 1)))
        n_leaves = n_classes * (FAN_OUT - 1) + 1
        node_freqs = np.zeros(n_leaves + n_classes)
        node_freqs[: len(frequencies)] = frequencies
        heap = sorted(zip(node_freqs[:n_leaves].tolist(), range(n_leaves), strict=True))
        children = np.empty((n_classes, FAN_OUT), np.int64)
        for class_id in range(n_classes):
            child_freqs, children[class_id] = zip(
                *(heapq.heappop(heap) for _ in range(FAN_OUT)), strict=True
            )
            node_freqs[n_leaves + class_id] = class_freq = sum(child_freqs)
            heapq.heappush(heap, (class_freq, n_leaves + class_id))
        self.shares = (node_freqs[children] / node_freqs[n_leaves:, None]).astype(
            np.float32
        )

        parent_branches = np.full(len(node_freqs), -1, np.int32)
        parent_branches[children.ravel()] = np.arange(children.size)
        levels = []
        level = parent_branches[: len(frequencies)]
        while (level >= 0).any():
            levels.append(level)
            level = np.where(
                level >= 0, parent_branches[n_leaves + level // FAN_OUT], -1
            )
        self.paths = np.column_stack(levels)


class ChoiceBatch(NamedTuple):
    """A sparse batch with one entry per branch on each token's path.

    Each entry has a token position, a class and one weight row index per template. `taken` holds the flat index
    of each entry's target child in an (entries, `FAN_OUT`) array.
    """

    tokens: np.ndarray
    classes: np.ndarray
    rows: list[np.ndarray]
    taken: np.ndarray


@dataclass
class MaxEnt:
    """A maximum-entropy language model with a hierarchical softmax.

    `weights` is indexed by template, row and child. `uses` counts how often each row was used in training.
    """

    tree: HuffmanTree
    features: FeatureConfig
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def unigram(cls, frequencies: np.ndarray, features: FeatureConfig) -> "MaxEnt":
        weights = np.zeros((*features.shape, FAN_OUT), np.float32)
        return cls(
            HuffmanTree(frequencies), features, weights, np.zeros(features.shape)
        )

    def log10_gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return log10(P(token | context) / P(token)) for each token. `tokens` must consist of complete texts."""
        gains = [np.empty(0)]
        for batch in self._batches(tokens, repeat(_SMALL_BATCH)):
            factors = _compute_context_factors(self.weights, batch)
            normalisers = (
                factors
                * self.tree.shares.take(batch.classes, axis=0)
                @ np.ones(FAN_OUT, np.float32)
            )
            gains.append(
                np.bincount(
                    batch.tokens, np.log(factors.take(batch.taken) / normalisers)
                )
            )
        return np.concatenate(gains) / math.log(10)

    def learn(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """Run mini-batch gradient descent on a copy of the weights and return an update for `absorb`.

        Each row of the update holds the weight delta scaled by the row's final precision, followed by the increase
        in its use count. Updates can be summed across tasks. The batch size starts small, while the weights are
        changing quickly, and then grows.
        """
        weights = self.weights.copy()
        uses = self.uses.copy()
        batch_sizes = (
            min(size, _LARGE_BATCH) for size in count(_SMALL_BATCH, _SMALL_BATCH // 4)
        )
        for batch in (
            batch for tokens in texts for batch in self._batches(tokens, batch_sizes)
        ):
            residuals = _compute_context_factors(weights, batch)
            residuals *= self.tree.shares.take(batch.classes, axis=0)
            # Normalise and negate in one step: the matrix product puts each row's negated sum in every column.
            residuals /= residuals @ np.full((FAN_OUT, FAN_OUT), -1, np.float32)
            residuals.ravel()[batch.taken] += 1
            # Sum two children at a time, packed as complex numbers, so a table's gradients fit in the CPU cache.
            gradients = np.ascontiguousarray(residuals.view(np.complex64).T)
            for table, row_uses, rows in zip(
                weights.view(np.complex64), uses, batch.rows, strict=True
            ):
                np.add.at(row_uses, rows, 1.0)
                learning_rates = (1 / self._precision(row_uses)).astype(np.complex64)
                for weight_pairs, gradient in zip(table.T, gradients, strict=True):
                    grad_sums = np.zeros(len(row_uses), np.complex64)
                    np.add.at(grad_sums, rows, gradient)
                    weight_pairs += grad_sums * learning_rates
        return np.dstack(
            [
                (weights - self.weights) * self._precision(uses)[..., None],
                uses - self.uses,
            ]
        )

    def absorb(self, update: np.ndarray) -> None:
        """Apply the summed updates from `learn` in place.

        Precision weighting effectively sums the tasks' deltas for rare rows and averages them for frequent rows.
        """
        self.uses += update[..., -1]
        self.weights += update[..., :-1] / self._precision(self.uses)[..., None]

    def _precision(self, uses: np.ndarray) -> np.ndarray:
        return (self.features.prior + self.features.curvature * uses).astype(np.float32)

    def _batches(
        self, tokens: np.ndarray, batch_sizes: Iterator[int]
    ) -> Iterator[ChoiceBatch]:
        bits = self.features.bits
        templates = self.features.templates
        lagged = {1: np.roll(tokens, 1).astype(np.uint32)}
        for distance in range(1, max(map(max, templates))):
            lagged[distance + 1] = np.where(
                lagged[1] == END, END, np.roll(lagged[distance], 1)
            )
        batch_slice = slice(0, 0)
        while batch_slice.stop < len(tokens):
            batch_slice = slice(batch_slice.stop, batch_slice.stop + next(batch_sizes))
            paths = self.tree.paths.take(tokens[batch_slice], axis=0)
            entries = np.flatnonzero(paths >= 0)
            positions = entries // paths.shape[1]
            branches = paths.take(entries).astype(np.int64)
            classes, rows = branches // FAN_OUT, []
            for distances in templates:
                context = np.uint64(1)
                for distance in distances:
                    context = (
                        context + lagged[distance][batch_slice]
                    ) * GOLDEN_RATIO_64
                rows.append(
                    ((context >> (64 - bits)).view(np.int64).take(positions) + classes)
                    & ((1 << bits) - 1)
                )
            yield ChoiceBatch(
                positions,
                classes,
                rows,
                branches + (np.arange(len(branches)) - classes) * FAN_OUT,
            )


def _compute_context_factors(weights: np.ndarray, batch: ChoiceBatch) -> np.ndarray:
    """Return, for each batch entry, the factors by which the context scales each child's unigram probability."""
    logits = weights[0].take(batch.rows[0], axis=0)
    for table, rows in zip(weights[1:], batch.rows[1:], strict=True):
        logits += table.take(rows, axis=0)
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
