"""Out-of-fold smoothed means, used as training features and to tune the prior weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, lit

from starcast.functions.numeric import COMPARED_DECIMALS, rmse, smoothed_mean
from starcast.operators.joins import lookup_join
from starcast.ratings.folds import NUM_FOLDS, assign_folds
from starcast.ratings.statistics import PRIOR_WEIGHT, SIDES
from starcast.sources.tables import create_local_dataframe

CANDIDATE_PRIOR_WEIGHTS = (1, 2, 5, 10, 20, 50)


def with_out_of_fold_means(
    ratings: DataFrame, prior_weight: float = PRIOR_WEIGHT, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add each rating's fold, and the out-of-fold count and smoothed mean for its user and its business."""
    return _with_out_of_fold_totals(ratings, num_folds).select(
        *ratings.columns,
        "fold",
        "user_count",
        _mean("user", prior_weight).alias("user_mean"),
        "business_count",
        _mean("business", prior_weight).alias("business_mean"),
    )


def cross_validate_prior_weights(
    ratings: DataFrame,
    weights: Sequence[int] = CANDIDATE_PRIOR_WEIGHTS,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Compute the baseline's RMSE for every fold and prior weight in one pass. Ties go to the smaller weight."""
    predictions = (
        _mean("user", weight) + _mean("business", weight) - col("prior")
        for weight in weights
    )
    rmse_array = array(*(rmse(prediction, col("stars")) for prediction in predictions))
    by_fold = sorted(
        _with_out_of_fold_totals(ratings, num_folds)
        .groupBy("fold")
        .agg(count("*"), rmse_array)
        .collect()
    )

    # A single fold has no out-of-fold data to predict from, so it gets no cross-validation score.
    cv_scores = {
        weight: sum(fold_rmses[index] for _, _, fold_rmses in by_fold) / len(by_fold)
        for index, weight in enumerate(weights)
        if len(by_fold) > 1
    }
    best_weight = min(
        cv_scores,
        key=lambda weight: (round(cv_scores[weight], COMPARED_DECIMALS), weight),
        default=None,
    )
    rows = (
        (
            weight,
            fold,
            row_count,
            fold_rmses[index],
            cv_scores.get(weight),
            weight == best_weight,
        )
        for index, weight in enumerate(weights)
        for fold, row_count, fold_rmses in by_fold
    )
    schema = "prior_weight int, fold int, row_count bigint, rmse double, cv_rmse double, is_best boolean"
    return create_local_dataframe(ratings.sparkSession, rows, schema)


def _mean(side: str, prior_weight: float) -> Column:
    return smoothed_mean(
        col(f"{side}_sum"), col(f"{side}_count"), col("prior"), prior_weight
    )


def _with_out_of_fold_totals(ratings: DataFrame, num_folds: int) -> DataFrame:
    """Add each row's fold and its out-of-fold statistics: the global mean, and user and business counts and sums."""

    def aggregate_out_of_fold(aggregate: str) -> Column:
        return expr(
            f"array({', '.join(f'{aggregate} FILTER (WHERE fold != {fold})' for fold in range(num_folds))})"
        )

    ratings_with_fold = ratings.withColumn("fold", assign_folds(ratings, num_folds))
    priors = lit(
        ratings_with_fold.agg(aggregate_out_of_fold("avg(stars)")).first()[0]
    ).cast("array<double>")
    result_df = ratings_with_fold.withColumn("prior", get(priors, col("fold")))
    for side in SIDES:
        totals = ratings_with_fold.groupBy(f"{side}_id").agg(
            aggregate_out_of_fold("count(*)").alias("counts"),
            aggregate_out_of_fold("sum(stars)").alias("sums"),
        )
        result_df = lookup_join(result_df, totals, f"{side}_id").selectExpr(
            *result_df.columns,
            f"counts[fold] AS {side}_count",
            f"sums[fold] AS {side}_sum",
        )
    return result_df
