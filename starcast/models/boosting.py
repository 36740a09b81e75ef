"""Scoring, feature attribution and persistence for a fitted ensemble of regression trees."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit, posexplode

from starcast.functions.matrices import as_array, to_matrix
from starcast.models.settings import TreeSettings
from starcast.models.tree_nodes import Node, ArrayTree, Tree
from starcast.operators.scaling import Scaling
from starcast.sources.tables import create_local_dataframe
from starcast.workers import ship_package

NODE_SCHEMA = """tree_no int, node_no int, depth int, row_count bigint, is_leaf boolean, feature_name string,
                threshold double, gain double, left_node int, right_node int, leaf_value double, base_score double"""


@dataclass(frozen=True)
class BoostedTrees:
    """Predicts ``base_score`` plus one leaf value from every tree.

    ``scaling`` holds the feature order and training ranges. Tree splits are invariant to feature scaling, so
    thresholds are kept in the original feature units for readability.
    """

    settings: TreeSettings
    scaling: Scaling
    base_score: float
    trees: list[Tree]

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.trees)

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the unclipped prediction to a DataFrame of unscaled features. Supports streaming DataFrames."""
        base_score = self.base_score
        array_trees = self._routers

        def predict_batch(values: np.ndarray) -> pa.Array:
            return pa.array(
                sum(
                    (tree.predict(values) for tree in array_trees),
                    np.full(len(values), base_score),
                )
            )

        return df.withColumn(output, self._of_features(df, predict_batch, "double"))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` and its additive breakdown into ``base_value`` and per-feature ``contributions``.

        Each split on a row's decision path attributes the change in mean training prediction to the split feature.
        """
        array_trees = self._routers
        expected_values = [tree.expected_values() for tree in array_trees]

        def compute_contributions(values: np.ndarray) -> pa.Array:
            contributions = np.zeros(values.shape)
            for tree, node_values in zip(array_trees, expected_values):
                tree.add_contributions(values, node_values, contributions)
            return pa.array(list(contributions), pa.list_(pa.float64()))

        base_value = lit(
            self.base_score
            + math.fsum(node_values[0] for node_values in expected_values)
        )
        contributions_col = self._of_features(
            df, compute_contributions, "array<double>"
        )
        return self.predict(df).withColumns(
            {"base_value": base_value, "contributions": contributions_col}
        )

    def rmse_by_round(self, df: DataFrame) -> list[float]:
        """Return the ensemble's RMSE on ``df`` after each successive tree, computed in a single pass."""
        ship_package(df.sparkSession)
        base_score = self.base_score
        array_trees = self._routers
        feature_count = len(self.scaling.columns)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                residuals = batch["stars"].to_numpy() - base_score
                values = to_matrix(batch["values"], feature_count)
                sums = []
                for tree in array_trees:
                    residuals -= tree.predict(values)
                    sums.append(np.square(residuals).sum())
                yield pa.record_batch({"row_count": [len(batch)], "sums": [sums]})

        rmse_df = (
            df.select("stars", as_array(self.scaling.columns))
            .mapInArrow(sum_squared_errors, "row_count bigint, sums array<double>")
            .select("row_count", posexplode("sums").alias("tree", "squared_error"))
            .groupBy("tree")
            .agg(expr("sqrt(sum(squared_error) / sum(row_count))"))
        )
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def first_trees(self, count: int) -> "BoostedTrees":
        """Return the model truncated to its first ``count`` trees."""
        return replace(
            self, settings=replace(self.settings, trees=count), trees=self.trees[:count]
        )

    def splits(self) -> Iterator[tuple[int, float]]:
        """Iterate over the feature index and gain of every split."""
        return (
            (node.feature, node.gain)
            for tree in self.trees
            for node in tree
            if node.gain is not None
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with everything needed to compute a prediction.

        Traversal starts at node 0 of each tree and goes left when the feature value is below the threshold.
        """

        def serialize_node(node: Node) -> tuple:
            if node.gain is None:
                return True, None, None, None, None, None, node.value
            return (
                False,
                features[node.feature],
                node.threshold,
                node.gain,
                node.left,
                node.left + 1,
                None,
            )

        features = self.scaling.columns
        rows = (
            (
                tree_no,
                node_no,
                node.depth,
                node.row_count,
                *serialize_node(node),
                self.base_score,
            )
            for tree_no, tree in enumerate(self.trees, 1)
            for node_no, node in enumerate(tree)
        )
        return create_local_dataframe(spark, rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the output of :meth:`to_table` as Parquet to a new folder."""
        self.to_table(spark).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, settings: TreeSettings, scaling: Scaling
    ) -> "BoostedTrees":
        """Load trees written by :meth:`save`."""
        feature_indices = {name: index for index, name in enumerate(scaling.columns)}

        def deserialize_node(row: dict) -> Node:
            if row["is_leaf"]:
                return Node(
                    row["depth"],
                    row["row_count"],
                    row["leaf_value"],
                    left=row["node_no"],
                )
            split_fields = (
                row["left_node"],
                feature_indices[row["feature_name"]],
                row["threshold"],
                row["gain"],
            )
            return Node(row["depth"], row["row_count"], math.nan, *split_fields)

        saved_rows = spark.read.schema(NODE_SCHEMA).parquet(path).toArrow().to_pylist()
        if not saved_rows:
            raise FileNotFoundError(
                f"{path} holds no table of trees; train the model again"
            )
        rows = sorted(saved_rows, key=itemgetter("tree_no", "node_no"))
        trees = [
            list(map(deserialize_node, nodes))
            for _, nodes in groupby(rows, itemgetter("tree_no"))
        ]
        return cls(settings, scaling, rows[0]["base_score"], trees)

    @cached_property
    def _routers(self) -> list[ArrayTree]:
        return list(map(ArrayTree, self.trees))

    def _of_features(
        self,
        df: DataFrame,
        batch_fn: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        ship_package(df.sparkSession)
        feature_count = len(self.scaling.columns)

        @arrow_udf(return_type)
        def apply_to_features(arrays: pa.Array) -> pa.Array:
            return batch_fn(arrays.flatten().to_numpy().reshape(-1, feature_count))

        return apply_to_features(array(*self.scaling.columns))
