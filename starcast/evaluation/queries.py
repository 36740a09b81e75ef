"""Evaluation queries over the test ratings in a directory of source tables.

Queries evaluate the smoothed-mean baseline by default, or the saved model at ``model_path`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation import errors
from starcast.evaluation.backtest import compute_monthly_errors
from starcast.evaluation.ranking import compute_ndcg
from starcast.evaluation.significance import compare_mse_pairwise
from starcast.models.baseline import Baseline
from starcast.models.rating_model import RatingModel
from starcast.sources.predictions_csv import read_predictions, write_predictions
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import read_site, read_table


def _fit_and_score_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[Baseline, DataFrame]:
    """Fit the baseline and return it with the scored test ratings."""
    baseline = Baseline.fit(read_table(spark, data_dir, "ratings_train"))
    return baseline, baseline.predict(read_table(spark, data_dir, "ratings_test"))


def _score_test_ratings(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    _, scored_df = _fit_and_score_baseline(spark, data_dir)
    if model_path is None:
        return scored_df
    model = RatingModel.load(spark, model_path)
    return model.predict(
        scored_df.drop("prediction"), model.features_of(read_site(spark, data_dir))
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from smoothed user and business means."""
    _, scored_df = _fit_and_score_baseline(spark, data_dir)
    return scored_df.drop("user_count", "business_count")


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the global mean, user mean, business mean and combined baseline."""
    baseline, scored_df = _fit_and_score_baseline(spark, data_dir)
    return errors.compare_predictors(scored_df, baseline.parts())


def predictor_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the MSE differences between the four mean-based predictors are statistically significant."""
    baseline, scored_df = _fit_and_score_baseline(spark, data_dir)
    return compare_mse_pairwise(scored_df, baseline.parts())


def predictions_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Export the predictions as CSV and return the rows read back from the output."""
    output = output or new_scratch_path(spark, "predictions")
    write_predictions(_score_test_ratings(spark, data_dir, model_path), output)
    return read_predictions(spark, output)


def prediction_actual_join(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Join predictions to the actual test ratings on the pair keys and compute each row's signed error."""
    predictions_df = _score_test_ratings(spark, data_dir, model_path).select(
        "line_no", "user_id", "business_id", "prediction"
    )
    return errors.join_with_actuals(
        materialize(predictions_df, "predictions"),
        read_table(spark, data_dir, "ratings_test"),
    )


def error_histogram(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count test predictions by absolute error, in one-star buckets."""
    return errors.count_error_buckets(_score_test_ratings(spark, data_dir, model_path))


def error_by_history(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute test error by user and business training rating counts, including cold starts."""
    return errors.compute_errors_by_history(
        _score_test_ratings(spark, data_dir, model_path)
    )


def error_by_business_segment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute test error by state and by category to identify the worst-performing segments."""
    return errors.compute_errors_by_segment(
        _score_test_ratings(spark, data_dir, model_path),
        read_table(spark, data_dir, "businesses"),
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare predicted and actual stars in each prediction bin."""
    return errors.compute_calibration(_score_test_ratings(spark, data_dir, model_path))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Approximate the median and tail percentiles of the absolute test error by state."""
    return errors.compute_error_percentiles(
        _score_test_ratings(spark, data_dir, model_path),
        read_table(spark, data_dir, "businesses"),
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute NDCG for the predicted ranking of each user's test businesses."""
    return compute_ndcg(_score_test_ratings(spark, data_dir, model_path))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each month's reviews, training only on earlier months."""
    return compute_monthly_errors(read_table(spark, data_dir, "reviews"))
