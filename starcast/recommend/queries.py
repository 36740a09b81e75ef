"""Similarity and recommendation queries over a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.models.rating_model import stored_or_trained
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.recommend.audiences import find_similar_audiences
from starcast.recommend.hits import compute_hit_rates
from starcast.recommend.shortlists import SHORTLIST_SIZE, best_unrated, rerank
from starcast.recommend.similarity import (
    find_nearest_neighbours,
    predict_from_neighbours,
)
from starcast.session import run_concurrently
from starcast.sources.tables import read_table


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 20 nearest neighbours by rating similarity."""
    return find_nearest_neighbours(read_table(spark, data_dir, "ratings_train"))


def neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the same user's ratings of similar businesses."""
    pairs = read_table(spark, data_dir, "ratings_test").drop("stars")
    return predict_from_neighbours(pairs, read_table(spark, data_dir, "ratings_train"))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs whose sets of raters have a Jaccard similarity of at least 0.5."""
    return find_similar_audiences(read_table(spark, data_dir, "ratings_train"))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 open businesses in each user's home state that the user has not rated."""
    return best_unrated(
        read_table(spark, data_dir, "ratings_train"),
        read_table(spark, data_dir, "businesses"),
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test-set hit rate and business coverage of the top 10 recommendations for each state."""
    train, test, businesses = (
        read_table(spark, data_dir, name)
        for name in ("ratings_train", "ratings_test", "businesses")
    )
    return compute_hit_rates(best_unrated(train, businesses), train, test, businesses)


def model_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Rerank each user's top 50 candidates with the boosted model and return the top 10."""
    ratings, businesses = (
        read_table(spark, data_dir, name) for name in ("ratings_train", "businesses")
    )
    build_shortlists = partial(best_unrated, ratings, businesses, SHORTLIST_SIZE)
    load_or_train_model = partial(
        stored_or_trained, spark, data_dir, model_path, settings
    )
    shortlists, (model, feature_store) = run_concurrently(
        spark, [build_shortlists, load_or_train_model]
    )
    return rerank(shortlists, model, feature_store)
