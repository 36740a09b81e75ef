"""Entry points for ``starcast run JOB --quick``: each tree-training job with lightweight settings.

These read all rows and run every step, but train 10 trees of depth 4, search 3 candidates and use an early stopping
patience of 3. They smoke-test a job in seconds; the models are not meant to be served.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import queries as models
from starcast.models.comparison import NAMED_SETTINGS
from starcast.models.settings import QUICK_SETTINGS
from starcast.models.tuning import QUICK_PATIENCE, QUICK_SEARCH
from starcast.plans import queries as plans
from starcast.recommend import queries as recommend
from starcast.streaming import queries as streaming

QUICK_NAMED_SETTINGS = {
    name: settings.lighter() for name, settings in NAMED_SETTINGS.items()
}


def boosted_model_training(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.boosted_model_training(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def saved_model_scoring(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.saved_model_scoring(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def feature_group_ablation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.feature_group_ablation(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def feature_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.feature_importance(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def prediction_explanations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.prediction_explanations(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def regularized_tree_ensemble(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return models.regularized_tree_ensemble(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def regularized_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.regularized_predictions(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def blended_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.blended_predictions(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def leak_free_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.leak_free_predictions(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def parameter_set_comparison(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return models.parameter_set_comparison(
        spark, data_dir, named=QUICK_NAMED_SETTINGS, **options
    )


def random_search_cv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.random_search_cv(spark, data_dir, space=QUICK_SEARCH, **options)


def early_stopping_refit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.early_stopping_refit(
        spark, data_dir, settings=QUICK_SETTINGS, patience=QUICK_PATIENCE, **options
    )


def model_recommendations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return recommend.model_recommendations(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def stream_model_scoring(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return streaming.stream_model_scoring(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def stream_model_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return streaming.stream_model_refresh(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def tuned_rating_prediction_job(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return plans.tuned_rating_prediction_job(
        spark, data_dir, space=QUICK_SEARCH, patience=QUICK_PATIENCE, **options
    )


def resumable_training_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return plans.resumable_training_job(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )


def delivery_rescoring_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return plans.delivery_rescoring_job(
        spark, data_dir, settings=QUICK_SETTINGS, **options
    )
