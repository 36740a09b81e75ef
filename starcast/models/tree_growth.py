"""Split finding from histograms aggregated by Spark.

Trees grow level-wise, with one pass per level. A leaf whose n residuals sum to r has the value s / (n + l2), where s
is r soft-thresholded by l1. Split gain is the increase in s * s / (n + l2) from the leaf to its two children.
"""

import random
from collections.abc import Iterable

import numpy as np

from starcast.models.binning import Binning
from starcast.models.residuals import HistogramRequest, Residuals
from starcast.models.settings import NO_PENALTIES, TreeSettings
from starcast.models.tree_nodes import Node, ArrayTree, Tree


def grow_trees(
    residuals: Residuals, settings: TreeSettings, numbers: Iterable[int]
) -> list[Tree]:
    """Grow one tree per index in ``numbers`` on the same residuals, in shared passes. Thresholds are bin indices."""
    builders = [_TreeBuilder(number, settings, residuals.binning) for number in numbers]
    while active := [builder for builder in builders if builder.wanted]:
        for builder, histograms in zip(
            active, residuals.histograms([builder.request() for builder in active])
        ):
            builder.add_level(histograms)
    return [builder.nodes for builder in builders]


class _TreeBuilder:
    """Builds a single tree from its own subsample of rows and features."""

    def __init__(self, number: int, settings: TreeSettings, binning: Binning):
        rng = random.Random(f"{settings.seed}/{number}")
        num_features = len(binning.cuts)
        self.features = np.sort(
            rng.sample(
                range(num_features), max(1, int(num_features * settings.feature_share))
            )
        )
        self.seed = rng.getrandbits(64)
        self.settings = settings
        self.penalties = settings.penalties or NO_PENALTIES
        self.unit = binning.unit
        # Map each histogram cell to its feature (as an index into the sampled features) and its bin.
        bin_counts = binning.bin_counts[self.features]
        self.cell_place = np.arange(len(bin_counts)).repeat(bin_counts)
        self.cell_bin = np.concatenate([np.arange(num_bins) for num_bins in bin_counts])
        self.nodes = [Node(depth=0, row_count=0, value=0.0, left=0)]
        self.wanted = [0]
        self.siblings, self.parents = [], None

    def request(self) -> HistogramRequest:
        return HistogramRequest(
            ArrayTree(self.nodes),
            self.wanted,
            self.features,
            self.settings.row_share,
            self.seed,
        )

    def add_level(self, histograms: np.ndarray) -> None:
        """Split the deepest leaves. Only smaller siblings are aggregated; the others use histogram subtraction."""
        leaves = self.wanted + self.siblings
        level_hist = (
            np.concatenate([histograms, self.parents - histograms], axis=1)
            if self.siblings
            else histograms
        )
        totals = level_hist[:, :, self.cell_place == 0].sum(axis=2, keepdims=True)
        if not self.siblings:
            self.nodes[0] = self._leaf(0, 0, *totals[:, 0, 0].tolist())

        # Each feature's bins cover every row once, so subtracting the totals once per earlier feature resets the cumsum.
        left_sums = level_hist.cumsum(axis=2) - level_hist - totals * self.cell_place
        right_sums = totals - left_sums
        is_valid = (level_hist[1] > 0) & (
            np.minimum(left_sums[1], right_sums[1])
            >= max(1, self.settings.min_leaf_rows)
        )
        gains = np.where(
            is_valid,
            self._score(left_sums) + self._score(right_sums) - self._score(totals),
            -np.inf,
        )
        best_cells = gains.argmax(axis=1)
        split_slots = np.flatnonzero(gains.max(axis=1) > self.penalties.min_gain)

        depth, self.wanted, self.siblings = self.nodes[-1].depth + 1, [], []
        for slot in split_slots:
            cell, left = best_cells[slot], len(self.nodes)
            feature = int(self.features[self.cell_place[cell]])
            threshold = float(self.cell_bin[cell])
            split = {
                "left": left,
                "feature": feature,
                "threshold": threshold,
                "gain": float(gains[slot, cell]),
            }
            self.nodes[leaves[slot]] = self.nodes[leaves[slot]]._replace(**split)
            for child_sums in (left_sums, right_sums):
                self.nodes.append(
                    self._leaf(
                        len(self.nodes), depth, *child_sums[:, slot, cell].tolist()
                    )
                )
            if depth < self.settings.max_depth:
                smaller, larger = sorted(
                    (left, left + 1), key=lambda child: self.nodes[child].row_count
                )
                self.wanted.append(smaller)
                self.siblings.append(larger)
        self.parents = level_hist[:, split_slots]

    def _score(self, totals: np.ndarray) -> np.ndarray:
        thresholded_sum = np.maximum(
            np.abs(totals[0]) * self.unit - self.penalties.l1, 0
        )
        return (
            thresholded_sum
            * thresholded_sum
            / (np.maximum(totals[1], 1) + self.penalties.l2)
        )

    def _leaf(
        self, number: int, depth: int, quantized_sum: int, row_count: int
    ) -> Node:
        thresholded_sum = max(abs(quantized_sum) * self.unit - self.penalties.l1, 0) * (
            1 if quantized_sum > 0 else -1
        )
        value = (
            self.settings.learning_rate
            * thresholded_sum
            / (max(row_count, 1) + self.penalties.l2)
        )
        return Node(depth, row_count, value, number)
