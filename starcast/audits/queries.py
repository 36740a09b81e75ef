"""Audit jobs that run on a directory of source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.audits import distributions, repairs, tables
from starcast.audits.correlation import compute_correlations
from starcast.audits.fields import profile_field_usage
from starcast.features.columns import NUMERIC_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.geo.clusters import NO_CLUSTERS
from starcast.operators.joins import stack
from starcast.sources.tables import read_all_ratings, read_site, read_table

# Field names that are uppercase in some source files.
UPPER_CASE_FIELDS = {"USER_ID": "user_id", "BUSINESS_ID": "business_id", "TIME": "time"}


def _read_ratings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: read_table(spark, data_dir, f"ratings_{dataset}")
        for dataset in ("train", "test")
    }


def _build_unclustered_feature_store(
    spark: SparkSession, data_dir: str
) -> FeatureStore:
    """Build the feature store without clustering, which no audit needs."""
    return FeatureStore.build(read_site(spark, data_dir), NO_CLUSTERS)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test pairs that fall back to default features, per source."""
    return tables.compute_lookup_coverage(
        read_site(spark, data_dir), **_read_ratings(spark, data_dir)
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate profile and check-in ids, and whether keeping only the latest row loses data."""
    key_by_table = {
        "users": "user_id",
        "businesses": "business_id",
        "checkins": "business_id",
    }
    return stack(
        [
            tables.find_duplicate_keys(
                read_table(spark, data_dir, name), key
            ).selectExpr(f"'{name}' AS source_name", "*")
            for name, key in key_by_table.items()
        ]
    )


def unmatched_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the ratings that have no matching profile, and suggest a likely match."""
    ratings = read_all_ratings(spark, data_dir)
    users = repairs.find_unmatched_ids(
        ratings, read_table(spark, data_dir, "users"), "user_id"
    )
    businesses = repairs.find_unmatched_ids(
        ratings, read_table(spark, data_dir, "businesses"), "business_id"
    )
    return users.selectExpr("'user' AS side", "*").union(
        businesses.selectExpr("'business' AS side", "*")
    )


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business rows whose coordinates are invalid, swapped or far from their state, which can distort clusters."""
    return repairs.find_location_anomalies(read_table(spark, data_dir, "businesses"))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test pairs whose rating leaks into the training data, making the reported error optimistic."""
    return tables.find_leaked_pairs(
        **_read_ratings(spark, data_dir), reviews=read_table(spark, data_dir, "reviews")
    )


def profile_rating_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profile star averages that the model relies on with the training ratings."""
    ratings = read_table(spark, data_dir, "ratings_train")
    users = tables.check_profile_consistency(
        read_table(spark, data_dir, "users"), "user_id", "average_stars", ratings
    )
    businesses = tables.check_profile_consistency(
        read_table(spark, data_dir, "businesses"), "business_id", "stars", ratings
    )
    return users.selectExpr("'user' AS side", "*").union(
        businesses.selectExpr("'business' AS side", "*")
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's coverage and mean rating, to help select category flags."""
    businesses, ratings = (
        read_table(spark, data_dir, name) for name in ("businesses", "ratings_train")
    )
    return tables.compute_category_coverage(businesses, ratings)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the features over the training rows to spot constant, mostly defaulted or heavy-tailed ones."""
    return distributions.summarize_features(
        _build_unclustered_feature_store(spark, data_dir),
        read_table(spark, data_dir, "ratings_train"),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the features with each other and with the star rating to find redundant and informative ones."""
    features_df = _build_unclustered_feature_store(spark, data_dir).attach(
        read_table(spark, data_dir, "ratings_train")
    )
    return compute_correlations(features_df, ["stars", *NUMERIC_FEATURES])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's train/test drift and count the test values outside the training range."""
    return distributions.compute_feature_drift(
        _build_unclustered_feature_store(spark, data_dir),
        **_read_ratings(spark, data_dir),
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cut points that split each feature into 256 equal-frequency bins."""
    return distributions.compute_quantile_boundaries(
        _build_unclustered_feature_store(spark, data_dir),
        read_table(spark, data_dir, "ratings_train"),
    )


def raw_field_mapping(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = UPPER_CASE_FIELDS
) -> DataFrame:
    """Report unmapped raw JSON fields and unpopulated columns for a given field mapping."""
    return profile_field_usage(read_table(spark, data_dir, "json_lines"), mapping)
