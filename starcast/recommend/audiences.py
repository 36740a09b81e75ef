"""Jaccard similarity between business audiences (the sets of users who rated them)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least

from starcast.operators.joins import intersect_members, lookup_join, tiled_join
from starcast.recommend.similarity import materialize_cells, compute_user_activity
from starcast.sources.scratch import materialize

MIN_JACCARD = 0.5
MIN_AUDIENCE_SIZE = 5

# Users with the same activity are hashed into this many tiers.
TIERS_PER_ACTIVITY = 16

# Floating-point tolerance, so that pairs exactly on the threshold are not pruned.
EPSILON = 1e-9


def find_similar_audiences(
    ratings: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    min_audience_size: int = MIN_AUDIENCE_SIZE,
) -> DataFrame:
    """Return all business pairs whose audiences meet the minimum size and Jaccard similarity.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). With each
    audience sorted by ascending user activity, two similar audiences must share a user in their prefixes. Candidate
    pairs are generated from the prefixes only, so the most active users generate almost none, and no pair is missed.
    """
    raters = materialize_cells(ratings).select("business_id", "user_id")
    tier_expr = f"activity * {TIERS_PER_ACTIVITY} + pmod(hash(user_id), {TIERS_PER_ACTIVITY}) AS tier"
    members = materialize(
        lookup_join(
            raters,
            compute_user_activity(raters).selectExpr("user_id", tier_expr),
            "user_id",
        ),
        "audiences",
    )
    # Compute positions by tier, so each window partition holds one row per activity tier rather than one per rater.
    business_window = Window.partitionBy("business_id")
    tiers = (
        members.groupBy("business_id", "tier")
        .count()
        .select(
            "business_id",
            "tier",
            F.sum("count").over(business_window).alias("size"),
            F.sum("count").over(business_window.orderBy(desc("tier"))).alias("rest"),
        )
    )
    threshold = min_jaccard - EPSILON
    prefix_tiers = tiers.filter(
        (col("size") >= min_audience_size) & (col("rest") >= threshold * col("size"))
    )
    prefixes = lookup_join(members, prefix_tiers, "business_id", "tier", how="inner")
    prefixes = materialize(
        prefixes.select("user_id", "business_id", "size", "rest"), "audience-fronts"
    )

    # Positional filter: from the first shared user on, both audiences need enough users to reach the minimum overlap.
    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        col("rest") >= 2 * overlap_ratio * col("size")
    ).toDF("user_id", "a", "size_a", "rest_a")
    candidates = (
        tiled_join(
            index_prefixes, prefixes.toDF("user_id", "b", "size_b", "rest_b"), "user_id"
        )
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(
            least("rest_a", "rest_b") >= overlap_ratio * (col("size_a") + col("size_b"))
        )
        .select("a", "b")
        .distinct()
    )

    shared_users = intersect_members(
        candidates, raters.toDF("a", "user_id"), raters.toDF("b", "user_id"), "user_id"
    )
    overlaps = shared_users.groupBy("a", "b").agg(count("*").alias("shared_users"))
    sizes = raters.groupBy("business_id").count()
    scored = lookup_join(
        lookup_join(overlaps, sizes.toDF("a", "size_a"), "a"),
        sizes.toDF("b", "size_b"),
        "b",
    ).selectExpr(
        "least(a, b) AS business_a",
        "greatest(a, b) AS business_b",
        "shared_users",
        "shared_users / (size_a + size_b - shared_users) AS jaccard",
    )
    return scored.filter(col("jaccard") >= min_jaccard)
