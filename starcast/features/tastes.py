"""User preference features: friends' ratings of a business and category affinities."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from starcast.features.columns import FLAGGED_CATEGORIES
from starcast.features.profiles import get_latest_profiles
from starcast.functions.numeric import smoothed_mean
from starcast.functions.text import parse_name_list
from starcast.operators.joins import intersect_members, lookup_join
from starcast.ratings.matrix import build_rating_matrix
from starcast.ratings.statistics import PAIR_KEYS, PRIOR_WEIGHT
from starcast.sources.scratch import materialize_all

# Placeholder that profiles use for an empty friend list.
NO_FRIENDS_SENTINEL = "None"


def explode_friends(users: DataFrame) -> DataFrame:
    """Return one row per user and distinct ``friend_id`` in their latest profile. Friendships need not be mutual."""
    friend_lists_df = get_latest_profiles(users, "user_id", {"friends": col("friends")})
    edges_df = friend_lists_df.select(
        "user_id", explode(parse_name_list(col("friends"))).alias("friend_id")
    )
    return edges_df.filter(
        (col("friend_id") != NO_FRIENDS_SENTINEL) & (col("friend_id") != col("user_id"))
    )


def with_friend_ratings(
    pairs_df: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add the user's friend count, and the count and mean of those friends' latest ratings of the business."""
    raters_df = build_rating_matrix(ratings).selectExpr(
        "business_id", "user_id AS friend_id", "stars"
    )
    friends_df, raters_df = materialize_all(
        friends=explode_friends(users), raters=raters_df
    )
    friend_ratings_df = (
        intersect_members(
            pairs_df.select(*PAIR_KEYS).distinct(), friends_df, raters_df, "friend_id"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("rating_friend_count"),
            avg("stars").alias("friend_mean_stars"),
        )
    )
    friend_counts_df = friends_df.groupBy("user_id").agg(
        count("*").alias("friend_count")
    )
    joined_df = lookup_join(
        lookup_join(pairs_df, friend_counts_df, "user_id"),
        friend_ratings_df,
        *PAIR_KEYS,
    )
    count_cols = ["friend_count", "rating_friend_count"]
    return joined_df.select(*pairs_df.columns, *count_cols, "friend_mean_stars").fillna(
        0, count_cols
    )


def compute_category_affinities(
    ratings: DataFrame,
    businesses: DataFrame,
    categories: Iterable[str] = tuple(FLAGGED_CATEGORIES.values()),
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Compute the mean rating per user and rated category, smoothed toward the user's overall mean."""
    flagged_categories = {f"in_{i}": name for i, name in enumerate(categories)}
    parsed_df = businesses.withColumn("names", parse_name_list(col("categories")))
    flags_df = get_latest_profiles(
        parsed_df,
        "business_id",
        {
            flag: array_contains("names", name)
            for flag, name in flagged_categories.items()
        },
    )

    category_structs = (
        struct(
            lit(name).alias("category"),
            count_if(flag).alias("rating_count"),
            expr(f"sum(stars) FILTER (WHERE {flag}) AS star_sum"),
        )
        for flag, name in flagged_categories.items()
    )
    user_totals_df = (
        lookup_join(ratings, flags_df, "business_id")
        .groupBy("user_id")
        .agg(avg("stars").alias("user_mean"), array(*category_structs).alias("totals"))
    )
    category_totals_df = user_totals_df.select(
        "user_id", "user_mean", inline("totals")
    ).filter("rating_count > 0")
    category_mean = smoothed_mean(
        col("star_sum"), col("rating_count"), col("user_mean"), prior_weight
    )
    return category_totals_df.select(
        "user_id",
        "category",
        "rating_count",
        "user_mean",
        category_mean.alias("category_mean"),
    )
