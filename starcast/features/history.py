"""Point-in-time user and business averages for each review. Unlike profile averages, they do not leak future ratings.

These are running totals over time. A window partitioned by ID would send all rows for a hot key to one task, so reviews
are pre-aggregated by ID and timestamp, and prefix sums are computed over balanced range partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_exclusive_prefix_sums
from starcast.ratings.statistics import PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize

AGG_EXPRS = {
    "reviews": "count(*)",
    "rated": "count(stars)",
    "star_sum": "sum(stars)",
    "useful_sum": "sum(useful)",
}


def build_prior_review_features(reviews: DataFrame) -> DataFrame:
    """For each timestamped review, compute the count and means of strictly earlier reviews for its business and user.

    Duplicate reviews are dropped, and reviews with the same timestamp are excluded from each other's history.
    """
    dated_df = reviews.filter("posted_at IS NOT NULL").selectExpr(
        "review_id",
        *PAIR_KEYS,
        "posted_at",
        "nanvl(stars, NULL) AS stars",
        "coalesce(useful, 0D) AS useful",
    )
    dated_df = materialize(dated_df.distinct(), "reviews")
    user_history_df, business_history_df = run_concurrently(
        dated_df.sparkSession,
        (partial(_aggregate_prior_reviews, dated_df, key) for key in PAIR_KEYS),
    )
    enriched_df = lookup_join(
        dated_df.drop("stars", "useful"),
        business_history_df,
        "business_id",
        "posted_at",
    ).selectExpr(
        "review_id",
        *PAIR_KEYS,
        "posted_at",
        "reviews AS business_prior_count",
        "try_divide(star_sum, rated) AS business_prior_stars",
        "try_divide(useful_sum, reviews) AS business_prior_useful",
    )
    return lookup_join(enriched_df, user_history_df, "user_id", "posted_at").selectExpr(
        *enriched_df.drop("posted_at").columns,
        "reviews AS user_prior_count",
        "try_divide(star_sum, rated) AS user_prior_stars",
    )


def _aggregate_prior_reviews(reviews: DataFrame, key: str) -> DataFrame:
    """Compute ``AGG_EXPRS`` over all earlier reviews for each ``key`` and review timestamp."""
    totals_df = reviews.groupBy(key, "posted_at").agg(
        *(expr(f"{sql} AS own_{name}") for name, sql in AGG_EXPRS.items())
    )
    prior_totals_df = with_exclusive_prefix_sums(
        totals_df,
        [key],
        ["posted_at"],
        {name: col(f"own_{name}") for name in AGG_EXPRS},
    )
    return prior_totals_df.select(key, "posted_at", *AGG_EXPRS)
