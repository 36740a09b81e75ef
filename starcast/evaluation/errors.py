"""Error metrics and reports. ``scored_df`` holds user-business pairs with actual ``stars`` and a ``prediction``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from starcast.features.profiles import get_latest_profiles, with_state
from starcast.functions.numeric import round_for_comparison, nan_as_null, rmse
from starcast.functions.text import parse_name_list
from starcast.operators.joins import lookup_join, tiled_join
from starcast.ratings.statistics import PAIR_KEYS

# Absolute error buckets, in stars. Lower bounds are inclusive.
ERROR_BUCKETS = {
    "0-1": (0, 1),
    "1-2": (1, 2),
    "2-3": (2, 3),
    "3-4": (3, 4),
    "4+": (4, None),
}

PERCENTILES = (50, 90, 95, 99)
PERCENTILE_ACCURACY = 10_000


def compute_rmse(scored_df: DataFrame) -> float | None:
    """Return the unweighted root mean squared error, or ``None`` if there are no rated rows."""
    return scored_df.agg(rmse(col("prediction"), col("stars"))).first()[0]


def build_error_report(scored_df: DataFrame) -> dict:
    """Compute the row count, missing prediction count, and RMSE and error histogram of predicted rows in one pass."""
    row_count, unpredicted_count, rmse_value, *bucket_counts = (
        _with_absolute_error(scored_df)
        .agg(
            count("*"),
            count_if(isnull("prediction")),
            rmse(col("prediction"), col("stars")),
            *_bucket_count_exprs(),
        )
        .first()
    )
    histogram = dict(zip(ERROR_BUCKETS, bucket_counts))
    return {
        "row_count": row_count,
        "unpredicted_rows": unpredicted_count,
        "rmse": rmse_value,
        "rows_by_error": histogram,
    }


def aggregate_errors(
    scored_df: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the inputs to :func:`error_summary_exprs` by key. The totals are additive across groups and batches."""
    return scored_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        expr("sum((prediction - stars) * (prediction - stars)) AS squared_error_sum"),
        F.sum("prediction").alias("prediction_sum"),
        F.sum("stars").alias("star_sum"),
        *also,
    )


def error_summary_exprs() -> list[str]:
    """Return SQL expressions over :func:`aggregate_errors` for row count, RMSE and mean predicted and actual stars."""
    return [
        "row_count",
        "sqrt(squared_error_sum / row_count) AS rmse",
        "prediction_sum / row_count AS mean_prediction",
        "star_sum / row_count AS mean_stars",
    ]


def join_with_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join predictions to actual ratings on the pair keys only. A pair with n rows on each side yields n * n rows."""
    joined_df = tiled_join(
        predictions.selectExpr(
            "line_no AS prediction_line_no", *PAIR_KEYS, "prediction"
        ),
        actuals.selectExpr("line_no AS actual_line_no", *PAIR_KEYS, "stars"),
        *PAIR_KEYS,
    )
    return joined_df.selectExpr(
        "prediction_line_no",
        "actual_line_no",
        *PAIR_KEYS,
        "prediction",
        "stars",
        "prediction - stars AS signed_error",
    )


def compare_predictors(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Return one row per predictor with its RMSE and mean absolute error.

    For a predictor that depends only on the pair, the ``joined_`` columns equal the metrics over the output of
    :func:`join_with_actuals`. They weight each pair by its row count to avoid performing the join.
    """
    errors = [prediction - col("stars") for prediction in predictors.values()]
    pair_totals_df = df.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n"),
        *(F.sum(error * error).alias(f"squared_{i}") for i, error in enumerate(errors)),
        *(F.sum(F.abs(error)).alias(f"absolute_{i}") for i, error in enumerate(errors)),
    )
    metric_structs = (
        struct(
            lit(name).alias("predictor"),
            expr("coalesce(sum(n), 0) AS row_count"),
            expr(f"sqrt(sum(squared_{i}) / sum(n)) AS rmse"),
            expr(f"sum(absolute_{i}) / sum(n) AS mae"),
            expr("coalesce(sum(n * n), 0) AS joined_count"),
            expr(f"sqrt(sum(n * squared_{i}) / sum(n * n)) AS joined_rmse"),
        )
        for i, name in enumerate(predictors)
    )
    return pair_totals_df.agg(array(*metric_structs).alias("reports")).select(
        inline("reports")
    )


def count_error_buckets(scored_df: DataFrame) -> DataFrame:
    """Count the rows in each error bucket, both unweighted and weighted as in :func:`compare_predictors`."""
    pair_counts_df = (
        _with_absolute_error(scored_df)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("n"), *_bucket_count_exprs())
    )
    bucket_structs = (
        struct(
            lit(name).alias("error_range"),
            expr(f"coalesce(sum(in_{i}), 0) AS row_count"),
            expr(f"coalesce(sum(n * in_{i}), 0) AS joined_count"),
        )
        for i, name in enumerate(ERROR_BUCKETS)
    )
    return pair_counts_df.agg(array(*bucket_structs).alias("reports")).select(
        inline("reports")
    )


def compute_errors_by_history(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics by bands of the training rating counts ``user_count`` and ``business_count``."""
    band_sql = "CASE WHEN {0} = 0 THEN '0' WHEN {0} < 5 THEN '1-4' WHEN {0} < 20 THEN '5-19' ELSE '20+' END"
    user_band = expr(band_sql.format("user_count")).alias("user_band")
    business_band = expr(band_sql.format("business_count")).alias("business_band")
    return aggregate_errors(scored_df, user_band, business_band).selectExpr(
        "user_band", "business_band", *error_summary_exprs()
    )


def compute_errors_by_segment(scored_df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute error metrics by state and by category. A missing state or category is grouped under ``''``."""
    segment_exprs = {
        "state": col("state"),
        "categories": parse_name_list(col("categories")),
    }
    totals_df = aggregate_errors(scored_df, "business_id")
    sum_cols = totals_df.columns[1:]
    segments_df = (
        lookup_join(
            totals_df,
            get_latest_profiles(businesses, "business_id", segment_exprs),
            "business_id",
        )
        .selectExpr(
            *sum_cols,
            """stack(2, 'state', array(coalesce(state, '')),
                        'category', if(size(categories) > 0, categories, array(''))) AS (dimension, segments)""",
        )
        .withColumn("segment", explode("segments"))
    )
    segment_totals_df = segments_df.groupBy("dimension", "segment").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return segment_totals_df.selectExpr("dimension", "segment", *error_summary_exprs())


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual stars in half-star bins, with the RMSE before and after clipping to [1, 5]."""
    prediction = col("prediction")
    stars = col("stars")
    return scored_df.groupBy(
        floor(round_for_comparison(prediction * 2)).cast("int").alias("bin_no")
    ).agg(
        count("*").alias("row_count"),
        avg(prediction).alias("mean_prediction"),
        avg(stars).alias("mean_stars"),
        rmse(prediction, stars).alias("rmse"),
        rmse(expr("least(greatest(prediction, 1), 5)"), stars).alias("clipped_rmse"),
    )


def compute_error_percentiles(
    scored_df: DataFrame,
    businesses: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Approximate absolute error percentiles by state, using mergeable sketches with a rank error of 0.01%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_expr = percentile_approx(
        expr("abs(prediction - stars)"), quantiles, PERCENTILE_ACCURACY
    )
    by_state = with_state(scored_df, businesses).groupBy("state")
    stats_df = by_state.agg(
        count("*").alias("row_count"), percentile_expr.alias("errors")
    )
    explode_expr = explode(map_from_arrays(lit(list(percentiles)), "errors")).alias(
        "percentile_no", "abs_error"
    )
    return stats_df.select("state", "row_count", explode_expr).select(
        "state", "percentile_no", "row_count", "abs_error"
    )


def _with_absolute_error(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "error", round_for_comparison(nan_as_null(expr("abs(prediction - stars)")))
    )


def _bucket_count_exprs() -> list[Column]:
    conditions = (
        f"error >= {low}" + (f" AND error < {high}" if high else "")
        for low, high in ERROR_BUCKETS.values()
    )
    return [
        expr(f"count_if({condition}) AS in_{i}")
        for i, condition in enumerate(conditions)
    ]
