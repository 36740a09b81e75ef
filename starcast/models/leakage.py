"""Measure how much the model's accuracy depends on the star averages in user and business profiles.

Those averages may include held-out ratings, causing target leakage. This module replaces them with smoothed
means computed from the training ratings only.
"""

from functools import partial

from pyspark.sql import DataFrame

from starcast.features.pairs import with_interactions
from starcast.models.baseline import Baseline
from starcast.models.learners import fit_trees
from starcast.models.rating_model import TrainingSet, repartition_for_training
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.ratings.out_of_fold import with_out_of_fold_means
from starcast.session import run_concurrently

MEAN_COLUMNS = ("user_mean", "business_mean")


def predict_without_profile_averages(
    training: TrainingSet,
    ratings: DataFrame,
    test: DataFrame,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Add the standard model's ``profile_prediction`` and the leak-free ``prediction`` to the ``test`` rows.

    ``training`` must be built from ``ratings``. The leak-free model is trained on out-of-fold means.
    """
    out_of_fold_df = _with_means_as_averages(
        training.store.attach(with_out_of_fold_means(ratings))
    )
    variants = (
        training.rows,
        repartition_for_training(out_of_fold_df, ratings.count()),
    )
    profile_model, leak_free_model = run_concurrently(
        test.sparkSession, (partial(fit_trees, df, settings) for df in variants)
    )

    test_features = training.store.attach(
        Baseline.fit(ratings).predict(test).select(*test.columns, *MEAN_COLUMNS)
    )
    predictions = leak_free_model.predict(
        _with_means_as_averages(
            profile_model.predict(test_features, "profile_prediction")
        )
    )
    return predictions.select(*test.columns, "profile_prediction", "prediction")


def _with_means_as_averages(df: DataFrame) -> DataFrame:
    return with_interactions(
        df.withColumns({"user_avg_stars": df.user_mean, "biz_stars": df.business_mean})
    )
