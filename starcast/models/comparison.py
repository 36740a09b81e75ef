"""Compare tree hyperparameters and feature sets on the same test set, and compute feature importances."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from starcast.features.columns import (
    BUSINESS_FEATURES,
    LOCATION_FEATURES,
    MODEL_FEATURES,
    USER_FEATURES,
)
from starcast.functions.numeric import rmse
from starcast.models.boosting import BoostedTrees
from starcast.models.learners import fit_trees
from starcast.models.rating_model import TrainingSet
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.operators.scaling import Scaling
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Hand-picked presets: production, a cheaper variant, and the best result of an earlier hyperparameter search.
NAMED_SETTINGS = {
    "current": FULL_SETTINGS,
    "shorter": TreeSettings(
        trees=1500,
        learning_rate=0.015,
        row_share=0.9,
        feature_share=0.8,
        min_leaf_rows=10,
    ),
    "searched": TreeSettings(
        trees=1774,
        learning_rate=0.01036,
        row_share=0.87,
        feature_share=0.827,
        min_leaf_rows=11,
    ),
}

CUMULATIVE_FEATURE_SETS = {
    "user": USER_FEATURES,
    "business": (*USER_FEATURES, *BUSINESS_FEATURES),
    "geography": (*USER_FEATURES, *BUSINESS_FEATURES, *LOCATION_FEATURES),
    "all": MODEL_FEATURES,
}


def compare_settings(
    training: TrainingSet,
    test: DataFrame,
    named_settings: Mapping[str, TreeSettings] = NAMED_SETTINGS,
) -> DataFrame:
    """Return ``test`` predictions and ``rmse`` for each ``setting_name``. Ties for ``is_best`` are broken by name."""
    variants = {
        name: (settings, MODEL_FEATURES) for name, settings in named_settings.items()
    }
    predictions, rmse_by_name = _fit_and_score_variants(
        training, test, variants, "setting_name"
    )
    best_name = min(sorted(rmse_by_name), key=rmse_by_name.get, default=None)
    return predictions.withColumn("is_best", col("setting_name") == best_name)


def compare_feature_sets(
    training: TrainingSet,
    test: DataFrame,
    settings: TreeSettings = FULL_SETTINGS,
    feature_sets: Mapping[str, Sequence[str]] = CUMULATIVE_FEATURE_SETS,
) -> DataFrame:
    """Return ``test`` predictions for each ``feature_set``, with that set's ``rmse`` and ``feature_count``."""
    variants = {name: (settings, features) for name, features in feature_sets.items()}
    predictions, _ = _fit_and_score_variants(training, test, variants, "feature_set")
    feature_counts = {name: len(features) for name, features in feature_sets.items()}
    return predictions.withColumn(
        "feature_count", _lookup_by_label("feature_set", feature_counts)
    )


def feature_importances(spark: SparkSession, trees: BoostedTrees) -> DataFrame:
    """Return each feature's split count and its fraction of the total gain (reduction in squared error)."""
    split_counts, gains = Counter(), Counter()
    for feature_index, gain in trees.splits():
        split_counts[feature_index] += 1
        gains[feature_index] += gain
    names = trees.scaling.columns
    total_gain = gains.total() or 1
    ranking = sorted(range(len(names)), key=lambda i: -gains[i] / total_gain)
    rows = (
        (names[i], i, split_counts[i], gains[i] / total_gain, rank)
        for rank, i in enumerate(ranking, 1)
    )
    schema = "feature_name string, feature_no int, split_count bigint, importance double, importance_rank int"
    return create_local_dataframe(spark, rows, schema)


def _fit_and_score_variants(
    training: TrainingSet,
    test: DataFrame,
    variants: Mapping[str, tuple[TreeSettings, Sequence[str]]],
    label_col: str,
) -> tuple[DataFrame, dict[str, float]]:
    """Fit the variants concurrently, then score ``test`` with all of them in a single pass over its features."""
    scaling = Scaling.to_unit_range(training.rows, MODEL_FEATURES)
    fit_tasks = (
        partial(fit_trees, training.rows, settings, scaling.only(features))
        for settings, features in variants.values()
    )
    df = training.store.attach(test)
    for name, trees in zip(variants, run_concurrently(test.sparkSession, fit_tasks)):
        df = trees.predict(df, name)
    wide_df = materialize(df.select(*test.columns, *variants), "variants")
    predictions = wide_df.unpivot(test.columns, list(variants), label_col, "prediction")

    rmse_by_name = dict(
        predictions.groupBy(label_col)
        .agg(rmse(col("prediction"), col("stars")))
        .collect()
    )
    for name, (settings, features) in variants.items():
        log.info(
            "%s: RMSE %s with %d features and %s",
            name,
            rmse_by_name.get(name),
            len(features),
            settings,
        )
    return (
        predictions.withColumn(
            "rmse", _lookup_by_label(label_col, rmse_by_name).cast("double")
        ),
        rmse_by_name,
    )


def _lookup_by_label(label_col: str, values: Mapping[str, float]) -> Column:
    return create_map(*(lit(item) for entry in values.items() for item in entry))[
        col(label_col)
    ]
