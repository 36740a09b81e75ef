"""Tests for the bias, latent factor and similarity models, which are trained on ratings only."""

import numpy as np
import pandas as pd
import pytest

from starcast.models.factors import FactorSettings
from starcast.models.queries import alternating_bias_model, latent_factor_model
from starcast.recommend.similarity import similarities, materialize_cells
from starcast.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    assert_same_table,
    run_sql_definition,
    root_mean_square,
    read_source_as_pandas,
)


def test_biases_match_ten_iterations_of_pandas_reference(spark, data_dir):
    ratings = read_source_as_pandas(data_dir, "ratings_train")
    deviations = ratings.stars - ratings.stars.mean()
    fitted = {"user": pd.DataFrame({"bias": 0.0}, ratings.user_id.unique())}
    for entity, fixed_entity in [("business", "user"), ("user", "business")] * 10:
        residuals = (
            deviations - ratings[f"{fixed_entity}_id"].map(fitted[fixed_entity].bias)
        ).groupby(ratings[f"{entity}_id"])
        fitted[entity] = pd.DataFrame(
            {"n": residuals.size(), "bias": residuals.sum() / (residuals.size() + 5)}
        )
    expected = [
        (entity, *row)
        for entity, biases in fitted.items()
        for row in biases.itertuples()
    ]
    assert_rows(alternating_bias_model(spark, data_dir), expected)


@pytest.fixture(scope="module")
def factor_model(spark, data_dir, tmp_path_factory):
    """Fit the latent factor model and return its predictions and the saved user and business factors."""
    output_dir = tmp_path_factory.mktemp("factors")
    predictions = (
        latent_factor_model(spark, data_dir, str(output_dir)).toArrow().to_pandas()
    )
    return predictions, *(
        dict(spark.read.parquet(f"{output_dir}/{entity}").collect())
        for entity in ("users", "businesses")
    )


def test_factors_reduce_train_rmse_without_degrading_test_rmse(
    factor_model, data_dir, sample_dir
):
    predictions, *_ = factor_model
    # Ratings in the edge-case dataset are random, so a model trained on them cannot generalize to its test set.
    max_rmse_ratios = (
        {"train": 0.95, "test": 1.03} if data_dir == sample_dir else {"train": 0.95}
    )
    for dataset, max_ratio in max_rmse_ratios.items():
        split = predictions[predictions.dataset == dataset]
        assert root_mean_square(
            split.prediction - split.stars
        ) < max_ratio * root_mean_square(split.baseline - split.stars)


def test_predictions_equal_baseline_plus_dot_product_of_saved_factors(factor_model):
    predictions, user_factors, business_factors = factor_model
    train = predictions.query("dataset == 'train'")
    zero_vector = np.zeros(8)
    assert (set(user_factors), set(business_factors)) == (
        set(train.user_id),
        set(train.business_id),
    )
    dot_products = [
        np.dot(user_factors.get(u, zero_vector), business_factors.get(b, zero_vector))
        for u, b in zip(predictions.user_id, predictions.business_id)
    ]
    np.testing.assert_allclose(
        predictions.prediction, predictions.baseline + dot_products
    )


def test_each_user_vector_solves_its_ridge_regression(factor_model):
    predictions, user_factors, business_factors = factor_model
    for user_id, ratings in predictions.query("dataset == 'train'").groupby("user_id"):
        design_matrix = np.array(
            [business_factors[business_id] for business_id in ratings.business_id]
        )
        gram = design_matrix.T @ design_matrix + FactorSettings.penalty * np.eye(8)
        np.testing.assert_allclose(
            gram @ user_factors[user_id],
            design_matrix.T @ (ratings.stars - ratings.baseline),
            atol=1e-9,
        )


@pytest.mark.parametrize("busy_from", [1, 20])
def test_skew_handling_for_heavy_raters_preserves_similarities(
    spark, data_dir, busy_from
):
    cells = materialize_cells(read_table(spark, data_dir, "ratings_train"))
    assert_same_table(
        similarities(cells, busy_from=busy_from),
        run_sql_definition(data_dir, "positive_similarities"),
    )
