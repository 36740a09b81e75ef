"""Incremental training of boosted trees with checkpoint and resume support, and model persistence.

MLlib's boosting cannot stop, save and resume training, has no leaf regularization, and its row sampling depends on
the partitioning.
"""

import hashlib
import logging
from contextlib import closing
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starcast.features.columns import MODEL_FEATURES
from starcast.models.binning import Binning
from starcast.models.boosting import BoostedTrees
from starcast.models.residuals import Residuals
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.models.tree_growth import grow_trees
from starcast.models.tree_nodes import Node, ArrayTree, Tree
from starcast.operators.scaling import Scaling
from starcast.sources.files import (
    iter_complete_folders,
    mark_complete,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

# Checkpoint interval; an interrupted run loses fewer trees than this.
TREES_PER_CHECKPOINT = 10


class TrainingSession:
    """Trains on ``rows`` to predict ``stars`` from the ``scaling`` columns (default: all 42 features). Close after use.

    If a ``progress`` folder is given, trees are checkpointed there, and a later run with the same rows and settings
    resumes from the checkpoint. The resulting model is identical to that of an uninterrupted run.

    Sessions with the same rows, features and number of bins can share their initial residuals via ``start``.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: TreeSettings = FULL_SETTINGS,
        scaling: Scaling | None = None,
        progress: str | None = None,
        start: Residuals | None = None,
    ):
        self.spark = rows.sparkSession
        self.settings = settings
        self.scaling = scaling or Scaling.to_unit_range(rows, MODEL_FEATURES)
        self._binning = (
            start.binning if start else fit_bins(rows, self.scaling, settings.max_bins)
        )
        self._folder = (
            progress and f"{progress}/fit-{_fingerprint(rows, settings, self.scaling)}"
        )
        self._trees = self._stored_trees() if progress else []
        self.resumed_from = self._saved = len(self._trees)
        log.info(
            "training on %d rows from tree %d, with %s",
            self.scaling.row_count,
            self.resumed_from,
            settings,
        )
        self._residuals = start.fork() if start else Residuals(rows, self._binning)
        self._subtracted = 0

    def grow_to(self, count: int) -> BoostedTrees:
        """Return a model with the first ``count`` trees, training only those that do not exist yet."""
        trees_per_round = self.settings.trees_per_round
        while (trained_count := len(self._trees)) < count:
            round_start = trained_count - trained_count % trees_per_round
            for tree in self._trees[self._subtracted : round_start]:
                self._residuals.subtract(ArrayTree(tree))
            self._subtracted = round_start
            self._trees += grow_trees(
                self._residuals,
                self.settings,
                range(trained_count, min(count, round_start + trees_per_round)),
            )
            if len(self._trees) >= min(count, self._saved + TREES_PER_CHECKPOINT):
                self._save_new_trees()
        trees = [self._in_feature_units(tree) for tree in self._trees[:count]]
        return BoostedTrees(
            self.settings, self.scaling, self._binning.mean_stars, trees
        ).first_trees(count)

    def close(self) -> None:
        """Release the cached rows."""
        self._residuals.close()

    def _save_new_trees(self) -> None:
        if self._folder:
            checkpoint_dir = f"{self._folder}/trees-{self._saved:06d}"
            write_json(
                self.spark,
                f"{checkpoint_dir}/nodes.json",
                {"trees": self._trees[self._saved :]},
                indent=None,
            )
            mark_complete(self.spark, checkpoint_dir)
        self._saved = len(self._trees)
        log.info("grew %d of %d trees", self._saved, self.settings.trees)

    def _stored_trees(self) -> list[Tree]:
        checkpoint_names = sorted(
            iter_complete_folders(self.spark, f"{self._folder}/trees-*")
        )
        checkpoints = (
            read_json(self.spark, f"{self._folder}/{name}/nodes.json")["trees"]
            for name in checkpoint_names
        )
        return [
            [Node(*node) for node in tree] for trees in checkpoints for tree in trees
        ]

    def _in_feature_units(self, tree: Tree) -> Tree:
        bin_edges = list(self._binning.cuts.values())
        return [
            (
                node
                if node.gain is None
                else node._replace(
                    threshold=float(bin_edges[node.feature][int(node.threshold) - 1])
                )
            )
            for node in tree
        ]


def fit_bins(rows: DataFrame, scaling: Scaling, max_bins: int) -> Binning:
    """Fit quantile bins on ``rows`` for the feature columns in ``scaling``."""
    if scaling.row_count == 0:
        raise ValueError("there are no ratings to learn from")
    return Binning.fit(rows, scaling.columns, max_bins)


def fit_trees(
    rows: DataFrame,
    settings: TreeSettings = FULL_SETTINGS,
    scaling: Scaling | None = None,
    progress: str | None = None,
    start: Residuals | None = None,
) -> BoostedTrees:
    """Run a :class:`TrainingSession` to completion and return the fitted model."""
    with closing(TrainingSession(rows, settings, scaling, progress, start)) as session:
        return session.grow_to(settings.trees)


def save_trees(spark: SparkSession, trees: BoostedTrees, folder: str) -> None:
    """Save the trees along with their settings, feature order and feature ranges."""
    trees.save(spark, f"{folder}/trees")
    write_json(
        spark,
        f"{folder}/trees.json",
        {"settings": asdict(trees.settings), "scaling": asdict(trees.scaling)},
    )


def load_trees(spark: SparkSession, folder: str) -> BoostedTrees:
    """Load a model written by :func:`save_trees`."""
    metadata = read_json(spark, f"{folder}/trees.json")
    settings = TreeSettings.from_dict(metadata["settings"])
    return BoostedTrees.load(
        spark, f"{folder}/trees", settings, Scaling(**metadata["scaling"])
    )


def _fingerprint(rows: DataFrame, settings: TreeSettings, scaling: Scaling) -> str:
    """Hash the training data, settings and feature columns into a checkpoint key."""
    data_checksum = tuple(
        rows.selectExpr("count(*)", "sum(cast(xxhash64(*) AS decimal(28)))").first()
    )
    return hashlib.sha256(
        repr((data_checksum, settings, scaling.columns)).encode()
    ).hexdigest()[:32]
