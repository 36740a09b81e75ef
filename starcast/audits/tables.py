"""Source table checks for missing keys, duplicates, data leakage and inconsistencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    sort_array,
)

from starcast.features.columns import FLAGGED_CATEGORIES
from starcast.features.profiles import get_latest_profiles
from starcast.functions.numeric import nan_as_null
from starcast.functions.text import parse_name_list
from starcast.geo.locations import filter_valid_locations
from starcast.operators.joins import lookup_join, stack
from starcast.ratings.matrix import build_rating_matrix
from starcast.ratings.statistics import PAIR_KEYS, rating_totals
from starcast.sources.tables import SiteTables


def compute_lookup_coverage(site: SiteTables, **datasets: DataFrame) -> DataFrame:
    """Count each dataset's rows and distinct ids that have no match, per feature source."""
    sources_by_key = {
        "user_id": {"user_profile": site.users, "user_tips": site.tips},
        "business_id": {
            "business_profile": site.businesses,
            "business_tips": site.tips,
            "reviews": site.reviews,
            "checkins": site.checkins,
            "photos": site.photos,
            "location": filter_valid_locations(site.businesses),
        },
    }
    reports = []
    for key, sources in sources_by_key.items():
        tables = datasets | sources
        tagged_ids = stack(
            [df.select(key, lit(name).alias("origin")) for name, df in tables.items()]
        )
        id_counts = tagged_ids.groupBy(key).agg(
            *(expr(f"count_if(origin = '{name}') AS in_{name}") for name in tables)
        )
        coverage_exprs = (
            f"""struct('{dataset}' AS dataset, '{source}' AS source_name, coalesce(sum(in_{dataset}), 0) AS row_count,
                       coalesce(sum(in_{dataset}) FILTER (WHERE in_{source} = 0), 0) AS missing_rows,
                       count_if(in_{dataset} > 0 AND in_{source} = 0) AS missing_ids)"""
            for dataset in datasets
            for source in sources
        )
        reports.append(
            id_counts.selectExpr(f"array({', '.join(coverage_exprs)}) AS lines").select(
                inline("lines")
            )
        )
    return stack(reports)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key's row count, distinct version count, and first and last (retained) ``line_no``."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    content_cols = (
        sort_array(map_entries(name)) if data_type.startswith("map") else name
        for name, data_type in df.dtypes
        if name != "line_no"
    )
    versions = (
        lookup_join(df, duplicate_keys, key, how="left_semi")
        .groupBy(*content_cols)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    return versions.groupBy(col(key).alias("entity_id")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("kept_line_no"),
    )


def find_leaked_pairs(
    test: DataFrame, train: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return test pairs that also appear in the training ratings or reviews, and whether train and test stars match."""
    # All three inputs are grouped by the join keys in the same order, so the joins need no extra shuffle.
    join_keys = ["business_id", "user_id"]
    count_cols = ["test_rows", "train_rows", "review_count"]
    test_pairs = build_rating_matrix(test).toDF(*join_keys, "test_stars", "test_rows")
    train_pairs = build_rating_matrix(train).toDF(
        *join_keys, "train_stars", "train_rows"
    )
    review_counts = reviews.groupBy(*join_keys).agg(
        count_distinct("review_id").alias("review_count")
    )
    joined_df = test_pairs.join(train_pairs, join_keys, "left").join(
        review_counts, join_keys, "left"
    )
    leaked_pairs = joined_df.fillna(0, count_cols).filter(
        "train_rows + review_count > 0"
    )
    return leaked_pairs.selectExpr(
        *PAIR_KEYS,
        *count_cols,
        "test_stars",
        "train_stars",
        "test_stars <=> train_stars AS same_stars",
    )


def check_profile_consistency(
    profiles: DataFrame, key: str, stars_col: str, ratings: DataFrame
) -> DataFrame:
    """Compare ``stars_col`` and the review count of each id's latest profile with the observed ratings."""
    profile_cols = {
        "profile_stars": nan_as_null(stars_col),
        "profile_count": col("review_count"),
    }
    joined_df = get_latest_profiles(profiles, key, profile_cols).join(
        rating_totals(ratings, key), key, "left"
    )
    return joined_df.selectExpr(
        f"{key} AS entity_id",
        *profile_cols,
        "coalesce(rating_count, 0) AS train_count",
        "star_sum / rating_count AS train_mean",
        "profile_stars - train_mean AS star_gap",
        "coalesce(train_count > profile_count, false) AS count_exceeded",
    )


def compute_category_coverage(businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each category's business count, rating count and mean stars, and whether the model has a flag for it."""
    business_categories = get_latest_profiles(
        businesses, "business_id", {"categories": col("categories")}
    )
    return (
        business_categories.join(
            rating_totals(ratings, "business_id"), "business_id", "left"
        )
        .withColumn("category", explode(parse_name_list(col("categories"))))
        .groupBy("category")
        .agg(
            count("*").alias("business_count"),
            expr("coalesce(sum(rating_count), 0) AS rating_count"),
            expr("sum(star_sum) / sum(rating_count) AS mean_stars"),
        )
        .withColumn("is_flagged", col("category").isin(*FLAGGED_CATEGORIES.values()))
    )
