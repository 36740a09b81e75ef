"""End-to-end rating model: training data preparation, persistence and scoring."""

import datetime
import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.features.pairs import FeatureStore
from starcast.features.profiles import DEFAULT_AS_OF
from starcast.geo.clusters import GeoClusters
from starcast.models.boosting import BoostedTrees
from starcast.models.learners import fit_trees, load_trees, save_trees
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.sources.files import (
    iter_complete_folders,
    mark_complete,
    glob_paths,
    read_json,
    write_json,
)
from starcast.sources.scratch import checkpoint
from starcast.sources.tables import SiteTables, read_site, read_table

log = logging.getLogger(__name__)

CLUSTERS_FILE = "clusters.json"

# Subdirectory of the model path where trees are checkpointed during training.
PROGRESS_FOLDER = "progress"

# Every task sends a histogram for every level of every tree, so very small tasks cost more than they save.
MIN_ROWS_PER_TASK = 16_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RatingModel:
    """A tree ensemble with the location clusters and as-of date used to build its features."""

    trees: BoostedTrees
    clusters: GeoClusters
    as_of: datetime.date

    def features_of(self, site: SiteTables) -> FeatureStore:
        """Build features for ``site`` using this model's clusters and as-of date, without refitting."""
        return FeatureStore.build(site, self.clusters, self.as_of)

    def predict(
        self, pairs_df: DataFrame, store: FeatureStore, output: str = "prediction"
    ) -> DataFrame:
        """Add a prediction for each ``user_id`` and ``business_id`` pair. Supports streaming DataFrames."""
        return self.trees.predict(store.attach(pairs_df), output).select(
            *pairs_df.columns, output
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the next version under ``path``.

        Only complete versions are loaded and earlier ones are retained, so interruptions and reruns don't break scoring.
        """
        existing_versions = (
            int(version_path.rpartition("-")[2])
            for version_path in glob_paths(spark, f"{path}/version-*")
        )
        version_path = f"{path}/version-{max(existing_versions, default=0) + 1:06d}"
        save_trees(spark, self.trees, version_path)
        self.clusters.save(spark, f"{version_path}/{CLUSTERS_FILE}")
        write_json(
            spark, f"{version_path}/model.json", {"as_of": self.as_of.isoformat()}
        )
        mark_complete(spark, version_path)
        log.info("stored a model with %s at %s", self.trees.settings, version_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load the latest complete version under ``path``."""
        version_path = get_latest_version_path(spark, path)
        as_of = datetime.date.fromisoformat(
            read_json(spark, f"{version_path}/model.json")["as_of"]
        )
        return cls(
            load_trees(spark, version_path),
            GeoClusters.load(spark, f"{version_path}/{CLUSTERS_FILE}"),
            as_of,
        )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model version exists under ``path``."""
    return any(iter_complete_folders(spark, f"{path}/version-*"))


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete model version under ``path``."""
    if name := next(iter_complete_folders(spark, f"{path}/version-*"), None):
        return f"{path}/{name}"
    raise FileNotFoundError(f"no complete model is stored at {path}")


@dataclass(frozen=True)
class TrainingSet:
    """Ratings joined with their features, and the feature store that provides the same features for other pairs."""

    rows: DataFrame
    store: FeatureStore

    @classmethod
    def from_store(cls, store: FeatureStore, ratings_df: DataFrame) -> "TrainingSet":
        """Join the features in ``store`` to ``ratings_df``."""
        return cls(
            repartition_for_training(store.attach(ratings_df), ratings_df.count()),
            store,
        )

    @classmethod
    def prepare(
        cls,
        site: SiteTables,
        ratings_df: DataFrame,
        as_of: datetime.date = DEFAULT_AS_OF,
    ) -> "TrainingSet":
        """Cluster the locations, build the features and join them to ``ratings_df``."""
        return cls.from_store(FeatureStore.build(site, as_of=as_of), ratings_df)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "TrainingSet":
        """Run :meth:`prepare` on all training ratings in a directory of source tables."""
        return cls.prepare(
            read_site(spark, data_dir), read_table(spark, data_dir, "ratings_train")
        )

    def fit(
        self, settings: TreeSettings = FULL_SETTINGS, progress: str | None = None
    ) -> RatingModel:
        """Train on all rows. Given a ``progress`` directory, an interrupted fit resumes from its checkpointed trees."""
        return self.model(fit_trees(self.rows, settings, progress=progress))

    def model(self, trees: BoostedTrees) -> RatingModel:
        """Build a :class:`RatingModel` from trees fitted on this training set or a subset of it."""
        return RatingModel(trees, self.store.clusters, self.store.as_of)


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition ``df`` and checkpoint it to shared storage for repeated training passes.

    Partitioning by ``line_no`` keeps tasks balanced even when the ids are skewed. The partition count only affects
    performance: a given seed produces the same model under any partitioning.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    num_partitions = max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))
    return checkpoint(df.repartition(num_partitions, "line_no"))


def stored_or_trained(
    spark: SparkSession, data_dir: str, model_path: str | None, settings: TreeSettings
) -> tuple[RatingModel, FeatureStore]:
    """Load the model at ``model_path`` if given, or train one with ``settings``. Return it with its feature store."""
    if model_path:
        model = RatingModel.load(spark, model_path)
        return model, model.features_of(read_site(spark, data_dir))
    training_set = TrainingSet.from_tables(spark, data_dir)
    return training_set.fit(settings), training_set.store
