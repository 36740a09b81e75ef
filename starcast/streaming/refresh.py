"""Retrain the model as ratings arrive."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from starcast.evaluation.errors import compute_rmse
from starcast.models.rating_model import PROGRESS_FOLDER, RatingModel, TrainingSet
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.sources.files import replace_table
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import RATINGS_SCHEMA
from starcast.sources.tables import create_local_dataframe
from starcast.streaming.runtime import start_upsert_stream

log = logging.getLogger(__name__)

DECISION_SCHEMA = """batch_no bigint, training_rows bigint, held_out_rmse double, is_promoted boolean,
              serving_batch_no bigint, serving_rmse double"""


class ModelRefresh:
    """Retrains on all ratings so far, and promotes the new model only if its holdout RMSE is lower.

    Every batch with new ratings starts a training run, so the trigger interval limits the cost. The serving model
    is re-evaluated for each comparison, since holdout ratings and features may change across restarts. Each
    decision record identifies the serving model, so writing that record commits the promotion.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: TreeSettings = FULL_SETTINGS
    ):
        self.spark = spark
        self.path = path
        self.settings = settings
        self.decisions = KeyedTable(spark, f"{path}/decisions", ("batch_no",))

    def follow(
        self, ratings: DataFrame, holdout: TrainingSet, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the retraining query. Incoming ``ratings`` use the same feature store as ``holdout``."""
        return start_upsert_stream(
            self.decisions, ratings, every, partial(self._take_in, holdout)
        )

    def read(self) -> DataFrame:
        """Return one row per training run: its row count, RMSE, promotion decision and resulting serving model."""
        return self.decisions.read()

    def serving_model(self) -> RatingModel:
        """Load the most recently promoted model."""
        last_decision = self._last_decision()
        if last_decision is None:
            raise FileNotFoundError(f"no model was trained at {self.path} yet")
        return RatingModel.load(
            self.spark, self._model_path(last_decision.serving_batch_no)
        )

    def _take_in(
        self, holdout: TrainingSet, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        replace_table(batch, f"{self.path}/ratings/batch={batch_id}")
        history = self.spark.read.parquet(f"{self.path}/ratings").drop("batch")
        last_decision = self._last_decision()
        has_new_ratings = history.count() > (
            last_decision.training_rows if last_decision else 0
        )
        return create_local_dataframe(
            self.spark,
            (
                [self._decide(history, holdout, batch_id, last_decision)]
                if has_new_ratings
                else []
            ),
            DECISION_SCHEMA,
        )

    def _decide(
        self,
        history: DataFrame,
        holdout: TrainingSet,
        batch_id: int,
        last_decision: Row | None,
    ) -> tuple:
        model = TrainingSet.from_store(holdout.store, history).fit(
            self.settings, f"{self.path}/{PROGRESS_FOLDER}"
        )
        rmse = compute_rmse(model.trees.predict(holdout.rows))
        if rmse is None:
            raise ValueError("there are no held-out ratings to judge a model by")

        serving_rmse = last_decision and self._serving_error(holdout)
        is_promoted = last_decision is None or rmse < serving_rmse
        if is_promoted:
            model.save(self.spark, self._model_path(batch_id))
        serving_info = (
            (batch_id, rmse)
            if is_promoted
            else (last_decision.serving_batch_no, serving_rmse)
        )
        log.info(
            "batch %d: held-out RMSE %.6f; serving the model of batch %d",
            batch_id,
            rmse,
            serving_info[0],
        )
        return batch_id, model.trees.scaling.row_count, rmse, is_promoted, *serving_info

    def _serving_error(self, holdout: TrainingSet) -> float:
        model = self.serving_model()
        ratings = holdout.rows.select(*RATINGS_SCHEMA)
        return compute_rmse(
            model.predict(ratings, holdout.store.with_clusters(model.clusters))
        )

    def _last_decision(self) -> Row | None:
        return (
            self.read().orderBy(desc("batch_no")).first()
            if self.decisions.step_count()
            else None
        )

    def _model_path(self, batch_id: int) -> str:
        return f"{self.path}/models/batch-{batch_id}"
