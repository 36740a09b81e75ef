"""Streaming rating prediction and prediction error monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from starcast.evaluation.errors import error_summary_exprs, aggregate_errors
from starcast.features.pairs import FeatureStore
from starcast.functions.numeric import round_for_comparison
from starcast.models.rating_model import RatingModel, has_model
from starcast.sources.keyed_table import MERGE_SUM, KeyedTable
from starcast.streaming.runtime import start_upsert_stream

LARGE_ERROR_THRESHOLD = 2


class LiveScoring:
    """An append-only predictions table, stored alongside the model and features used for scoring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = KeyedTable(spark, f"{path}/predictions", keys=())

    def is_deployed(self) -> bool:
        """Return whether a model and its features have been fully saved."""
        return has_model(self.spark, f"{self.path}/model")

    def deploy(self, model: RatingModel, feature_store: FeatureStore) -> None:
        """Save the model and features. Allowed once per path, so predictions stay consistent across restarts."""
        if self.is_deployed():
            raise FileExistsError(
                f"{self.path} already has a model; score with another one under a new path"
            )
        feature_store.save(self.spark, f"{self.path}/features")
        model.save(self.spark, f"{self.path}/model")

    def follow(self, pairs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume scoring a stream with ``user_id`` and ``business_id`` columns."""
        model = RatingModel.load(self.spark, f"{self.path}/model")
        feature_store = FeatureStore.load(self.spark, f"{self.path}/features")
        return start_upsert_stream(
            self.table,
            pairs,
            every,
            lambda batch_df, _: model.predict(
                batch_df, feature_store.narrowed_to(batch_df)
            ),
        )

    def read(self) -> DataFrame:
        """Return all rows scored so far, each exactly once."""
        return self.table.read()


class ErrorMonitor:
    """Tracks per-business error metrics for a fixed predictor over a stream of actual ratings."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("business_id",), MERGE_SUM)

    def follow(
        self,
        ratings: DataFrame,
        predict: Callable[[DataFrame], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume monitoring. Scoring runs per micro-batch, as a stateful stream cannot split a skewed join."""
        is_large_error = (
            round_for_comparison(expr("abs(prediction - stars)"))
            >= LARGE_ERROR_THRESHOLD
        )
        extra_aggs = [count_if(is_large_error).alias("large_error_count")]
        return start_upsert_stream(
            self.table,
            ratings,
            every,
            lambda batch_df, _: aggregate_errors(
                predict(batch_df), "business_id", also=extra_aggs
            ),
        )

    def read(self) -> DataFrame:
        """Return each business's error metrics and its count of predictions that were off by two or more stars."""
        return self.table.read().selectExpr(
            "business_id", *error_summary_exprs(), "large_error_count"
        )
