"""Regression tree representations and vectorized traversal over batches of rows."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Up to this many nodes, evaluating every split on all binned rows is faster than looking up each row's split.
MAX_SCAN_NODES = 63


class Node(NamedTuple):
    """A tree node. A split routes values below ``threshold`` to node ``left`` and the rest to node ``left + 1``.

    A leaf has no ``gain``. Its ``left`` is its own index and its threshold is NaN, so traversal stays at the leaf.
    """

    depth: int
    row_count: int
    value: float
    left: int
    feature: int = 0
    threshold: float = math.nan
    gain: float | None = None


# Tree nodes in breadth-first order; each node is identified by its list index.
Tree = list[Node]


class ArrayTree:
    """An array-backed tree that is cheap to serialize to tasks. Its methods take a (rows, features) matrix."""

    def __init__(self, tree: Tree):
        depths, *columns, _ = zip(*tree)
        self.row_count, self.value, self.left, self.feature, self.threshold = map(
            np.array, columns
        )
        self.depth = depths[-1]

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        *_, leaf_indices = self._path(values)
        return leaf_indices

    def leaves_of_bins(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the given rows' leaf indices. Thresholds are bin indices; ``bins`` is transposed: (features, rows)."""
        if len(self.left) > MAX_SCAN_NODES:
            *_, leaf_indices = self._walk(
                bins.ravel(), row_indices, self.feature * bins.shape[1]
            )
            return leaf_indices
        nodes = np.zeros(bins.shape[1], np.uint8)
        for node_idx, left in enumerate(self.left.tolist()):
            if left != node_idx:
                goes_right = bins[self.feature[node_idx]] >= int(
                    self.threshold[node_idx]
                )
                nodes += (nodes == node_idx).view(np.uint8) * (
                    goes_right.view(np.uint8) + (left - node_idx)
                )
        return nodes.take(row_indices).astype(np.intp)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value of each row."""
        return self.value[self.leaves(values)]

    def expected_values(self) -> np.ndarray:
        """Return the mean leaf value of the training rows that passed through each node."""
        expected = self.value.copy()
        for node_idx in reversed(
            np.flatnonzero(self.left != np.arange(len(self.left)))
        ):
            children = slice(self.left[node_idx], self.left[node_idx] + 2)
            expected[node_idx] = (
                expected[children] @ self.row_count[children] / self.row_count[node_idx]
            )
        return expected

    def add_contributions(
        self, values: np.ndarray, expected: np.ndarray, contributions: np.ndarray
    ) -> None:
        """Attribute the change in ``expected`` value at each split on a row's decision path to the split feature."""
        row_indices = np.arange(len(values))
        for node, child in pairwise(self._path(values)):
            contributions[row_indices, self.feature[node]] += (
                expected[child] - expected[node]
            )

    def _path(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return self._walk(
            values.ravel(), np.arange(len(values)) * values.shape[1], self.feature
        )

    def _walk(
        self, flat_values: np.ndarray, row_starts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        yield (node := np.zeros_like(row_starts))
        for _ in range(self.depth):
            yield (
                node := self.left[node]
                + (flat_values[row_starts + offsets[node]] >= self.threshold[node])
            )
