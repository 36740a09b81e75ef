"""Evaluate recommendations against the businesses that users liked in the test set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from starcast.features.profiles import get_latest_profiles
from starcast.operators.joins import lookup_join, merge_on_key
from starcast.ratings.matrix import build_rating_matrix
from starcast.ratings.statistics import PAIR_KEYS
from starcast.sources.scratch import materialize

MIN_LIKED_STARS = 4


def compute_hit_rates(
    recommendations: DataFrame, train: DataFrame, test: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute the hit rate, mean recall and business coverage of ``recommendations`` for each state.

    A user's targets are the businesses that they last rated ``MIN_LIKED_STARS`` or higher in ``test`` and never rated
    in ``train``. Users without a target are excluded from hit rate and recall.
    """
    recommendations = materialize(
        recommendations.select(*PAIR_KEYS, "state"), "recommendations"
    )
    liked = build_rating_matrix(test).filter(col("stars") >= MIN_LIKED_STARS)
    targets = lookup_join(
        lookup_join(
            liked, train.select(*PAIR_KEYS).distinct(), *PAIR_KEYS, how="left_anti"
        ),
        recommendations,
        *PAIR_KEYS
    )
    user_hits = targets.groupBy("user_id").agg(
        count("*").alias("targets"), count("state").alias("hits")
    )

    users = (
        recommendations.select("user_id", "state")
        .distinct()
        .join(user_hits, "user_id", "left")
    )
    accuracy = users.groupBy("state").agg(
        count("*").alias("user_count"),
        count("targets").alias("judged_users"),
        expr("coalesce(sum(hits), 0) AS hit_count"),
        expr("avg(double(hits > 0)) AS hit_rate"),
        expr("avg(hits / targets) AS mean_recall"),
    )
    profiles = get_latest_profiles(
        businesses, "business_id", {"state": col("state"), "is_open": col("is_open")}
    )
    open_counts = (
        profiles.filter("is_open = 1")
        .groupBy("state")
        .agg(count("*").alias("open_businesses"))
    )
    coverage = recommendations.groupBy("state").agg(
        count_distinct("business_id").alias("recommended_businesses")
    )
    return merge_on_key([accuracy, open_counts, coverage], "state").filter(
        "user_count > 0"
    )
