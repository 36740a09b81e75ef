"""Feature queries over a directory of source tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starcast.features import activity, profiles
from starcast.features.history import build_prior_review_features
from starcast.features.pairs import FeatureStore
from starcast.features.profiles import DEFAULT_AS_OF
from starcast.features.tastes import compute_category_affinities, with_friend_ratings
from starcast.sources.files import replace_table
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_site, read_table


def user_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the twelve features for every user and write them to ``output``, overwriting any existing table."""
    features_df = profiles.user_features(
        read_table(spark, data_dir, "users"), read_table(spark, data_dir, "tips"), as_of
    )
    return replace_table(
        features_df, output or new_scratch_path(spark, "user-features")
    )


def business_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 25 features for every business and write them to ``output``, overwriting any existing table."""
    features_df = profiles.business_features(read_site(spark, data_dir))
    return replace_table(
        features_df, output or new_scratch_path(spark, "business-features")
    )


def training_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training rating with its 42 features."""
    return FeatureStore.build(read_site(spark, data_dir)).attach(
        read_table(spark, data_dir, "ratings_train")
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile features: numeric fields, list lengths, compliments and membership duration."""
    return profiles.build_user_profile_features(read_table(spark, data_dir, "users"))


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile features for each business."""
    return profiles.build_business_profile_features(
        read_table(spark, data_dir, "businesses")
    )


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category count and the seven category flags for each business."""
    return profiles.build_category_features(read_table(spark, data_dir, "businesses"))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total visits for each business from its latest check-in record."""
    return activity.aggregate_checkins(read_table(spark, data_dir, "checkins"))


def review_vote_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review votes for each business."""
    return activity.compute_review_vote_means(read_table(spark, data_dir, "reviews"))


def photo_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photo count and label distribution for each business."""
    return activity.compute_photo_label_shares(read_table(spark, data_dir, "photos"))


def business_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean likes and mean length of tips for each business."""
    return activity.compute_business_tip_stats(read_table(spark, data_dir, "tips"))


def user_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean length of tips for each user."""
    return activity.compute_user_tip_stats(read_table(spark, data_dir, "tips"))


def point_in_time_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and business averages for each review, computed from earlier reviews only."""
    return build_prior_review_features(read_table(spark, data_dir, "reviews"))


def friend_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair with statistics on how the user's friends rated the business."""
    test_ratings, users, train_ratings = (
        read_table(spark, data_dir, name)
        for name in ("ratings_test", "users", "ratings_train")
    )
    return with_friend_ratings(test_ratings.drop("stars"), users, train_ratings)


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's smoothed mean rating for each flagged category they have rated."""
    return compute_category_affinities(
        read_table(spark, data_dir, "ratings_train"),
        read_table(spark, data_dir, "businesses"),
    )
