"""Rating statistics over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.ratings.audience import estimate_audience_sizes
from starcast.ratings.matrix import (
    build_rating_matrix,
    collect_partner_lists,
    collect_partner_pages,
)
from starcast.ratings.out_of_fold import (
    cross_validate_prior_weights,
    with_out_of_fold_means,
)
from starcast.ratings.statistics import rating_statistics
from starcast.sources.tables import read_table


def rating_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each user and business, both raw and smoothed toward the global mean."""
    return rating_statistics(read_table(spark, data_dir, "ratings_train"))


def users_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who rated each business, as a sorted array."""
    return collect_partner_lists(
        read_table(spark, data_dir, "ratings_train"), "business", "user"
    )


def businesses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct businesses that each user rated, as a sorted array."""
    return collect_partner_lists(
        read_table(spark, data_dir, "ratings_train"), "user", "business"
    )


def business_rater_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who rated each business, in sorted pages of 1,000 to support any audience size."""
    return collect_partner_pages(
        read_table(spark, data_dir, "ratings_train"), "business", "user"
    )


def business_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the sparse business-by-user matrix, with the latest rating for each pair."""
    return build_rating_matrix(read_table(spark, data_dir, "ratings_train"))


def out_of_fold_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed user and business means for each training row, computed out of fold to avoid target leakage."""
    return with_out_of_fold_means(read_table(spark, data_dir, "ratings_train")).drop(
        "stars"
    )


def prior_weight_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate prior weights for mean smoothing with three-fold cross-validation."""
    return cross_validate_prior_weights(read_table(spark, data_dir, "ratings_train"))


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters for each business, each state and the whole site."""
    return estimate_audience_sizes(
        read_table(spark, data_dir, "ratings_train"),
        read_table(spark, data_dir, "businesses"),
    )
