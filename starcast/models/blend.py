"""A weighted mean of the boosted trees and the smoothed-mean baseline."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starcast.models.baseline import Baseline
from starcast.models.learners import fit_trees
from starcast.models.rating_model import TrainingSet
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.ratings.folds import in_last_third
from starcast.session import run_concurrently

log = logging.getLogger(__name__)


def fit_blend_weight(predictions: DataFrame) -> float:
    """Return the weight in [0, 1] of ``tree_prediction`` versus ``prediction`` that minimizes squared error.

    The error is quadratic in the weight, so the optimum is a clipped regression slope. Returns 0.5 if the two
    predictions are identical on every row.
    """
    diff = "(tree_prediction - prediction)"
    slope = predictions.selectExpr(
        f"try_divide(sum({diff} * (stars - prediction)), sum({diff} * {diff}))"
    ).first()[0]
    return 0.5 if slope is None else min(1.0, max(0.0, slope))


def blend_predictions(
    training: TrainingSet,
    ratings: DataFrame,
    test: DataFrame,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Add both predictions, the ``tree_weight`` and the blended ``prediction`` to the ``test`` rows.

    ``training`` must be built from ``ratings``. The weight is fitted on a holdout of the last third of the ratings,
    using models trained on the rest. The final blended models are trained on all ratings.
    """

    def fit_holdout_weight() -> float:
        is_holdout = in_last_third(ratings)
        trees = fit_trees(training.rows.filter(~is_holdout), settings)
        holdout_df = trees.predict(training.rows.filter(is_holdout), "tree_prediction")
        baseline = Baseline.fit(ratings.filter(~is_holdout))
        return fit_blend_weight(
            baseline.predict(holdout_df.select(*ratings.columns, "tree_prediction"))
        )

    weight, model = run_concurrently(
        test.sparkSession, [fit_holdout_weight, partial(training.fit, settings)]
    )
    log.info("the trees weigh %.4f in the blend, with %s", weight, settings)
    predictions = Baseline.fit(ratings).predict(
        model.predict(test, training.store, "tree_prediction")
    )
    return predictions.select(
        *test.columns,
        col("prediction").alias("baseline"),
        "tree_prediction",
        lit(weight).alias("tree_weight"),
        (weight * col("tree_prediction") + (1 - weight) * col("prediction")).alias(
            "prediction"
        ),
    )
