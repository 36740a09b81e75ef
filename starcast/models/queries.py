"""Model training, tuning, comparison and explanation queries over a directory of source tables."""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, lit, transform, unwrap_udt

from starcast.features.columns import MODEL_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.functions.numeric import as_vector
from starcast.models.biases import fit_biases
from starcast.models.blend import blend_predictions
from starcast.models.comparison import (
    NAMED_SETTINGS,
    compare_feature_sets,
    compare_settings,
    feature_importances,
)
from starcast.models.factors import FactorModel
from starcast.models.leakage import predict_without_profile_averages
from starcast.models.rating_model import (
    PROGRESS_FOLDER,
    RatingModel,
    TrainingSet,
    stored_or_trained,
)
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.models.tuning import (
    FULL_SEARCH,
    PATIENCE,
    SearchSpace,
    fit_with_early_stopping,
    random_search,
)
from starcast.operators.scaling import Scaling
from starcast.sources.files import replace_table, write_json
from starcast.sources.predictions_csv import write_predictions
from starcast.sources.rating_csv import parse_pairs
from starcast.sources.schemas import RATINGS_SCHEMA
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import read_all_ratings, read_site, read_table


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the features of the training and test pairs, min-max scaled using the training ranges.

    Writes the ranges to ``ranges.json`` and the rows with assembled feature vectors to ``vectors`` under ``output``.
    """
    output = output or new_scratch_path(spark, "model-input")
    ratings_df = read_all_ratings(spark, data_dir)
    features_df = FeatureStore.build(read_site(spark, data_dir)).attach(ratings_df)
    scaling = Scaling.to_unit_range(
        features_df.filter("dataset = 'train'"), MODEL_FEATURES
    )
    write_json(spark, f"{output}/ranges.json", asdict(scaling))
    vectors_df = scaling.apply(features_df).select(
        *ratings_df.columns, as_vector(MODEL_FEATURES)
    )
    saved_df = replace_table(vectors_df, f"{output}/vectors").withColumn(
        "features", unwrap_udt("features")["values"]
    )
    return saved_df.selectExpr(
        *ratings_df.columns,
        *(f"features[{i}] AS {name}" for i, name in enumerate(MODEL_FEATURES)),
    )


def boosted_model_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train on all training ratings, save to ``output``, and return the saved model's fitted values and residuals."""
    output = output or new_scratch_path(spark, "model")
    training_set = TrainingSet.from_tables(spark, data_dir)
    training_set.fit(settings, f"{output}/{PROGRESS_FOLDER}").save(spark, output)
    trees = RatingModel.load(spark, output).trees
    return trees.predict(training_set.rows, "fitted").selectExpr(
        *RATINGS_SCHEMA,
        "fitted",
        "stars - fitted AS residual",
        f"{trees.tree_count} AS trees_used",
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Score the input pairs with the model at ``model_path`` and write the predictions to ``output``.

    If ``model_path`` is not given, a model is trained and saved first.
    """
    if model_path is None:
        model_path = new_scratch_path(spark, "model")
        TrainingSet.from_tables(spark, data_dir).fit(settings).save(spark, model_path)
    model = RatingModel.load(spark, model_path)
    pairs_df = parse_pairs(read_table(spark, data_dir, "rating_lines"))
    predictions_df = materialize(
        model.predict(pairs_df, model.features_of(read_site(spark, data_dir))),
        "predictions",
    )
    write_predictions(predictions_df, output or new_scratch_path(spark, "predictions"))
    return predictions_df


def random_search_cv(
    spark: SparkSession, data_dir: str, space: SearchSpace = FULL_SEARCH
) -> DataFrame:
    """Run a random hyperparameter search, scoring each candidate by cross-validation (three folds by default)."""
    return random_search(TrainingSet.from_tables(spark, data_dir).rows, space).to_table(
        spark
    )


def early_stopping_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Train with early stopping, save the best model to ``output``, and return the RMSE after each tree."""
    output = output or new_scratch_path(spark, "model")
    training_set = TrainingSet.from_tables(spark, data_dir)
    result = fit_with_early_stopping(
        training_set.rows, settings, patience, progress=f"{output}/{PROGRESS_FOLDER}"
    )
    training_set.model(result.trees).save(spark, output)
    return result.to_table(spark)


def parameter_set_comparison(
    spark: SparkSession,
    data_dir: str,
    named: Mapping[str, TreeSettings] = NAMED_SETTINGS,
) -> DataFrame:
    """Return test predictions and RMSE for each named hyperparameter set (three presets by default)."""
    test_df = read_table(spark, data_dir, "ratings_test")
    comparison_df = compare_settings(
        TrainingSet.from_tables(spark, data_dir), test_df, named
    )
    return comparison_df.select(
        "setting_name", "line_no", "stars", "prediction", "rmse", "is_best"
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: TreeSettings = FULL_SETTINGS
) -> DataFrame:
    """Measure the effect of cumulatively adding the user, business, geographic and interaction feature groups."""
    test_df = read_table(spark, data_dir, "ratings_test")
    comparison_df = compare_feature_sets(
        TrainingSet.from_tables(spark, data_dir), test_df, settings
    )
    return comparison_df.select(
        "feature_set", *RATINGS_SCHEMA, "feature_count", "prediction", "rmse"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Return the importance of each of the model's 42 features."""
    if model_path:
        return feature_importances(spark, RatingModel.load(spark, model_path).trees)
    return feature_importances(
        spark, TrainingSet.from_tables(spark, data_dir).fit(settings).trees
    )


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Decompose each test prediction into a base value and feature contributions, and identify the top feature."""
    model, store = stored_or_trained(spark, data_dir, model_path, settings)
    pairs_df = read_table(spark, data_dir, "ratings_test").drop("stars")
    magnitudes = transform("contributions", F.abs)
    top_feature = lit(model.trees.scaling.columns)[
        array_position(magnitudes, array_max(magnitudes)) - 1
    ]
    explained_df = model.trees.explain(store.attach(pairs_df)).withColumn(
        "top_feature", top_feature
    )
    return explained_df.select(
        *pairs_df.columns, "prediction", "base_value", "contributions", "top_feature"
    )


def regularized_tree_ensemble(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train with leaf regularization and a minimum split gain, save the model to ``output``, and return its nodes."""
    output = output or new_scratch_path(spark, "model")
    model = TrainingSet.from_tables(spark, data_dir).fit(
        settings.penalized(), f"{output}/{PROGRESS_FOLDER}"
    )
    model.save(spark, output)
    return model.trees.to_table(spark)


def regularized_predictions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = FULL_SETTINGS
) -> DataFrame:
    """Compare test predictions and RMSE with and without leaf regularization."""
    named_settings = {
        "plain": replace(settings, penalties=None),
        "penalized": settings.penalized(),
    }
    test_df = read_table(spark, data_dir, "ratings_test")
    comparison_df = compare_settings(
        TrainingSet.from_tables(spark, data_dir), test_df, named_settings
    )
    return comparison_df.select(
        "setting_name", *RATINGS_SCHEMA, "prediction", "rmse", "is_best"
    )


def blended_predictions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = FULL_SETTINGS
) -> DataFrame:
    """Blend the tree and baseline test predictions using a weight learned on held-out training ratings."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("ratings_train", "ratings_test")
    )
    return blend_predictions(
        TrainingSet.from_tables(spark, data_dir), train_df, test_df, settings
    )


def leak_free_predictions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = FULL_SETTINGS
) -> DataFrame:
    """Return test predictions with and without the profiles' average ratings to measure target leakage."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("ratings_train", "ratings_test")
    )
    return predict_without_profile_averages(
        TrainingSet.from_tables(spark, data_dir), train_df, test_df, settings
    )


def alternating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating bias of each user and business."""
    return fit_biases(read_table(spark, data_dir, "ratings_train"))


def latent_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict training and test ratings from the baseline plus latent factors, saving the factors under ``output``."""
    model = FactorModel.fit(
        read_table(spark, data_dir, "ratings_train"),
        output or new_scratch_path(spark, "factors"),
    )
    return model.predict(read_all_ratings(spark, data_dir))
