"""Features from reviews, tips, photos and check-ins.

Reviews, tips and photos are first aggregated into counts and sums, from which the features are derived. These totals
are additive across batches and can be kept as streaming state, so batch, incremental and streaming jobs share them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by

from starcast.features.columns import (
    BUSINESS_TIP_FEATURES,
    PHOTO_LABELS,
    PHOTO_FEATURES,
    REVIEW_VOTE_FEATURES,
    USER_TIP_FEATURES,
    VOTES,
)

# SQL expressions that derive each feature from the aggregated totals.
FEATURE_EXPRS = {
    **{f"review_{vote}_avg": f"{vote}_sum / review_count" for vote in VOTES},
    "checkin_total": "checkin_total",
    "biz_tip_likes_avg": "likes_sum / tip_count",
    "biz_tip_length_avg": "length_sum / tip_count",
    "biz_tip_count": "tip_count",
    "user_tip_length_avg": "length_sum / tip_count",
    "user_tip_count": "tip_count",
    "photo_count": "photo_count",
    **{
        f"photo_{label}_share": f"{label}_count / photo_count" for label in PHOTO_LABELS
    },
}


def build_feature_exprs(features: Sequence[str]) -> list[str]:
    """Build SQL expressions that derive ``features`` from aggregated totals, defaulting to 0 without source rows."""
    return [f"coalesce({FEATURE_EXPRS[name]}, 0) AS {name}" for name in features]


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Count reviews and sum each vote type per business. Null votes count as 0."""
    vote_sums = (expr(f"sum(coalesce({vote}, 0D)) AS {vote}_sum") for vote in VOTES)
    return reviews.groupBy("business_id").agg(
        count("*").alias("review_count"), *vote_sums
    )


def aggregate_tips(tips: DataFrame, *keys: str) -> DataFrame:
    """Count tips and sum their likes and text length (in code points) per key. Nulls count as 0."""
    return tips.groupBy(*keys).agg(
        count("*").alias("tip_count"),
        expr("sum(coalesce(likes, 0D)) AS likes_sum"),
        expr("sum(coalesce(length(text), 0)) AS length_sum"),
    )


def aggregate_photos(photos: DataFrame) -> DataFrame:
    """Count photos per business, in total and for each known label (exact match)."""
    label_counts = (
        expr(f"count_if(label = '{label}') AS {label}_count") for label in PHOTO_LABELS
    )
    return photos.groupBy("business_id").agg(
        count("*").alias("photo_count"), *label_counts
    )


def aggregate_checkins(checkins: DataFrame) -> DataFrame:
    """Count check-in records per business and sum the visits in the latest one, since each is a full snapshot."""
    visits = expr(
        "aggregate(map_values(time), 0L, (total, visits) -> total + coalesce(visits, 0))"
    )
    return (
        checkins.withColumn("visits", visits)
        .groupBy("business_id")
        .agg(
            count("*").alias("checkin_count"),
            max_by("visits", "line_no").alias("checkin_total"),
        )
    )


def compute_review_vote_means(reviews: DataFrame) -> DataFrame:
    """Compute the mean useful, funny and cool review votes per business."""
    return aggregate_reviews(reviews).selectExpr(
        "business_id", *build_feature_exprs(REVIEW_VOTE_FEATURES)
    )


def compute_business_tip_stats(tips: DataFrame) -> DataFrame:
    """Compute the mean likes, mean length and count of tips per business."""
    return aggregate_tips(tips, "business_id").selectExpr(
        "business_id", *build_feature_exprs(BUSINESS_TIP_FEATURES)
    )


def compute_user_tip_stats(tips: DataFrame) -> DataFrame:
    """Compute the mean length and count of tips per user."""
    return aggregate_tips(tips, "user_id").selectExpr(
        "user_id", *build_feature_exprs(USER_TIP_FEATURES)
    )


def compute_photo_label_shares(photos: DataFrame) -> DataFrame:
    """Compute the photo count and each known label's share per business. Other labels count only toward the total."""
    return aggregate_photos(photos).selectExpr(
        "business_id", *build_feature_exprs(PHOTO_FEATURES)
    )
