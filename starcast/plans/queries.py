"""End-to-end jobs over a folder of source tables."""

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.incremental.features import IncrementalFeatureStore
from starcast.models.learners import TrainingSession
from starcast.models.rating_model import (
    PROGRESS_FOLDER,
    RatingModel,
    TrainingSet,
    has_model,
)
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.models.tuning import FULL_SEARCH, PATIENCE, SearchSpace
from starcast.plans.inputs import JobInputs
from starcast.plans.prediction import run_job, make_fixed_trainer, make_tuning_trainer
from starcast.plans.rescoring import rescore
from starcast.sources.predictions_csv import read_predictions, write_predictions
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import read_record_lines, read_site, read_table


def tuned_rating_prediction_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    space: SearchSpace = FULL_SEARCH,
    patience: int = PATIENCE,
) -> DataFrame:
    """Tune hyperparameters, refit the best candidate with early stopping, and publish predictions for the test set."""
    output = output or new_scratch_path(spark, "predictions")
    result = run_job(
        spark,
        partial(JobInputs.from_tables, spark, data_dir),
        output,
        make_tuning_trainer(space, patience),
    )
    return result.predictions.withColumns(
        {name: lit(result.report[name]) for name in ("cv_rmse", "trees_used")}
    )


def resumable_training_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train in two sessions that share state only through ``output``, and publish the predictions there in test order.

    The first session trains half the trees. Either session can be interrupted at any point and the job rerun.
    Returns the published rows with their row numbers.
    """
    output = output or new_scratch_path(spark, "resumed")
    model_path = f"{output}/model"
    predictions_path = f"{output}/predictions"
    train_df = TrainingSet.from_tables(spark, data_dir).rows
    with closing(
        TrainingSession(train_df, settings, progress=f"{model_path}/{PROGRESS_FOLDER}")
    ) as first_session:
        first_session.grow_to(settings.trees // 2)

    read_inputs = partial(JobInputs.from_tables, spark, data_dir)
    report = run_job(
        spark,
        read_inputs,
        predictions_path,
        make_fixed_trainer(settings),
        model_path,
        in_order=True,
    ).report
    tree_counts = {
        name: lit(report[name]) for name in ("trees_kept", "trees_added", "trees_used")
    }
    return read_predictions(spark, predictions_path, number="row_no").withColumns(
        tree_counts
    )


def delivery_rescoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Apply an incremental batch of records to the feature store and rescore the test pairs without retraining.

    The first run trains the model and saves it and the features under ``output``; later runs read only the batch
    and the test pairs. The new predictions are also published under ``output``.
    """
    output = output or new_scratch_path(spark, "rescoring")
    model_path = f"{output}/model"
    if not has_model(spark, model_path):
        training_set = TrainingSet.from_tables(spark, data_dir)
        training_set.fit(settings, f"{model_path}/{PROGRESS_FOLDER}").save(
            spark, model_path
        )
    model = RatingModel.load(spark, model_path)
    feature_store = IncrementalFeatureStore(
        spark, f"{output}/features", model.clusters, model.as_of
    )
    feature_store.store(read_site(spark, data_dir))
    old_features, new_features = feature_store.apply(read_record_lines(spark, data_dir))

    pairs = read_table(spark, data_dir, "ratings_test").drop("stars")
    rescored = materialize(
        rescore(pairs, model.trees, old_features, new_features), "predictions"
    )
    write_predictions(rescored, f"{output}/predictions")
    return rescored
