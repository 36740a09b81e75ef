"""Rescore pairs with the same model after their features have changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from starcast.features.columns import INTERACTION_FEATURES, NUMERIC_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.models.boosting import BoostedTrees

CHANGE_TOLERANCE = 1e-9


def rescore(
    pairs: DataFrame,
    trees: BoostedTrees,
    old_features: FeatureStore,
    new_features: FeatureStore,
) -> DataFrame:
    """Add the ``changed_features`` names, the updated interaction features, and the previous and new predictions."""
    previous_df = trees.predict(old_features.attach(pairs), "previous_prediction")
    previous_df = previous_df.select(
        *pairs.columns,
        array(*NUMERIC_FEATURES).alias("previous"),
        "previous_prediction",
    )
    change_exprs = (
        f"if(abs({name} - previous[{index}]) > {CHANGE_TOLERANCE} AND {name} != previous[{index}], '{name}', NULL)"
        for index, name in enumerate(NUMERIC_FEATURES)
    )
    changed_features = expr(
        f"array_compact(array({', '.join(change_exprs)})) AS changed_features"
    )
    rescored = trees.predict(new_features.attach(previous_df))
    return rescored.select(
        *pairs.columns,
        changed_features,
        *INTERACTION_FEATURES,
        "previous_prediction",
        "prediction",
    )
