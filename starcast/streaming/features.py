"""Feature tables maintained incrementally from streams.

``follow`` starts or resumes a table's streaming query, and ``read`` returns its current contents, even while the
query is running. No watermark is set, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, max_by
from pyspark.sql.streaming import StreamingQuery

from starcast.features import activity
from starcast.features.columns import REVIEW_VOTE_FEATURES, VOTES
from starcast.features.profiles import user_numeric_exprs
from starcast.operators.joins import stack
from starcast.ratings.statistics import (
    PRIOR_WEIGHT,
    global_mean_of_totals,
    explode_by_side,
    rating_totals,
    with_smoothed_mean,
)
from starcast.sources.keyed_table import MERGE_SUM, KeyedTable
from starcast.streaming.runtime import deduplicate_stream, start_upsert_stream


class BusinessMeans:
    """Smoothed mean rating per business."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("business_id",))

    def follow(self, ratings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Maintain a running count and sum of stars per business."""
        return start_upsert_stream(
            self.table, rating_totals(ratings, "business_id"), every
        )

    def read(self, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
        """Compute smoothed means on read, since each new rating changes the global mean that they all depend on."""
        totals = self.table.read()
        return with_smoothed_mean(totals, global_mean_of_totals(totals), prior_weight)


class ReviewVotes:
    """Mean review votes per business, from a stream with at-least-once delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("business_id",), MERGE_SUM)

    def follow(self, reviews: DataFrame, every: str | None = None) -> StreamingQuery:
        """Deduplicate reviews and add their votes to the running totals."""
        new_reviews = deduplicate_stream(
            reviews.select("review_id", "business_id", *VOTES)
        )
        return start_upsert_stream(
            self.table,
            new_reviews,
            every,
            lambda batch, _: activity.aggregate_reviews(batch),
        )

    def read(self) -> DataFrame:
        """Return the distinct review count and mean votes per business."""
        return self.table.read().selectExpr(
            "business_id",
            "review_count",
            *activity.build_feature_exprs(REVIEW_VOTE_FEATURES)
        )


class TipStatistics:
    """Tip features per business and per user."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("side", "entity_id"))

    def follow(self, tips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Maintain user and business totals from one stream. Tips have no ID, so duplicates are counted."""
        return start_upsert_stream(
            self.table,
            activity.aggregate_tips(
                explode_by_side(tips, "likes", "text"), *self.table.keys
            ),
            every,
        )

    def read(self) -> DataFrame:
        """Return the tip count, mean likes and mean length for each user and each business."""
        return self.table.read().selectExpr(
            *self.table.keys,
            "tip_count",
            "likes_sum / tip_count AS likes_avg",
            "length_sum / tip_count AS length_avg"
        )


class MonthlyActivity:
    """Review and tip activity per business and calendar month. Late rows update the month they were posted in."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("business_id", "month_start"), MERGE_SUM)

    def follow(
        self, reviews: DataFrame, tips: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate deduplicated reviews and all tips, skipping rows with a null ``posted_at``."""
        month_expr = "trunc(date(posted_at), 'month') AS month_start"
        reviews, tips = (df.filter("posted_at IS NOT NULL") for df in (reviews, tips))
        reviews = deduplicate_stream(
            reviews.selectExpr(
                "review_id", "business_id", month_expr, "nanvl(stars, NULL) AS stars"
            )
        )
        events = stack([reviews, tips.selectExpr("business_id", month_expr)])
        return start_upsert_stream(
            self.table, events, every, lambda batch, _: self._totals(batch)
        )

    def read(self) -> DataFrame:
        """Return the review count, tip count and mean stars of rated reviews per business and month."""
        return self.table.read().selectExpr(
            *self.table.keys,
            "review_count",
            "tip_count",
            "try_divide(star_sum, rated_count) AS mean_stars"
        )

    def _totals(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.table.keys).agg(
            count("review_id").alias("review_count"),
            count_if(isnull("review_id")).alias("tip_count"),
            count("stars").alias("rated_count"),
            F.sum("stars").alias("star_sum"),
        )


class UserProfiles:
    """Numeric features of each user's latest profile, from records that may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("user_id",))

    def follow(self, users: DataFrame, every: str | None = None) -> StreamingQuery:
        """Maintain each user's record count and the numeric features of the record with the highest ``line_no``."""
        feature_exprs = (
            max_by(expr, "line_no").alias(name)
            for name, expr in user_numeric_exprs().items()
        )
        profiles = users.groupBy("user_id").agg(
            F.max("line_no").alias("line_no"),
            count("*").alias("record_count"),
            *feature_exprs
        )
        return start_upsert_stream(self.table, profiles, every)

    def read(self) -> DataFrame:
        """Return the latest profile features, one row per user."""
        return self.table.read()
