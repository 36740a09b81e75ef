"""Streaming jobs that process all available source data in a directory and return the resulting table.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new files. If ``every`` is
set to a trigger interval, such as '5 minutes', the job keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.baseline import Baseline
from starcast.models.rating_model import TrainingSet, stored_or_trained
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_site, read_table
from starcast.streaming.features import (
    BusinessMeans,
    MonthlyActivity,
    ReviewVotes,
    TipStatistics,
    UserProfiles,
)
from starcast.streaming.ingest import ReviewIngest
from starcast.streaming.refresh import ModelRefresh
from starcast.streaming.runtime import stream_table
from starcast.streaming.serving import ErrorMonitor, LiveScoring


def stream_review_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming JSON reviews and upsert them into a typed table."""
    reviews = ReviewIngest(spark, output or new_scratch_path(spark, "reviews"))
    reviews.follow(
        stream_table(spark, data_dir, "json_lines"), every
    ).awaitTermination()
    return reviews.read()


def stream_business_smoothed_mean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each business's smoothed mean rating as ratings arrive."""
    means = BusinessMeans(spark, output or new_scratch_path(spark, "business-means"))
    means.follow(
        stream_table(spark, data_dir, "ratings_train"), every
    ).awaitTermination()
    return means.read()


def stream_review_vote_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each business's mean review votes from deduplicated reviews."""
    votes = ReviewVotes(spark, output or new_scratch_path(spark, "review-votes"))
    votes.follow(stream_table(spark, data_dir, "reviews"), every).awaitTermination()
    return votes.read()


def stream_tip_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update business and user tip features as tips arrive."""
    statistics = TipStatistics(
        spark, output or new_scratch_path(spark, "tip-statistics")
    )
    statistics.follow(stream_table(spark, data_dir, "tips"), every).awaitTermination()
    return statistics.read()


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate reviews and tips per business and calendar month, updating past months when late data arrives."""
    activity = MonthlyActivity(
        spark, output or new_scratch_path(spark, "monthly-activity")
    )
    reviews, tips = (
        stream_table(spark, data_dir, name) for name in ("reviews", "tips")
    )
    activity.follow(reviews, tips, every).awaitTermination()
    return activity.read()


def stream_user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the numeric features of each user's latest profile."""
    profiles = UserProfiles(spark, output or new_scratch_path(spark, "user-profiles"))
    profiles.follow(stream_table(spark, data_dir, "users"), every).awaitTermination()
    return profiles.read()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Score the test pairs as they arrive. The first run loads or trains the model, and later runs reuse it."""
    scoring = LiveScoring(spark, output or new_scratch_path(spark, "live-scoring"))
    if not scoring.is_deployed():
        scoring.deploy(*stored_or_trained(spark, data_dir, model_path, settings))
    scoring.follow(
        stream_table(spark, data_dir, "ratings_test"), every
    ).awaitTermination()
    return scoring.read()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the baseline's error per business as ground-truth test ratings arrive."""
    baseline = Baseline.fit(read_table(spark, data_dir, "ratings_train"))
    monitor = ErrorMonitor(spark, output or new_scratch_path(spark, "error-monitor"))
    ratings = stream_table(spark, data_dir, "ratings_test")
    monitor.follow(
        ratings, lambda batch: baseline.narrowed_to(batch).predict(batch), every
    ).awaitTermination()
    return monitor.read()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    settings: TreeSettings = FULL_SETTINGS,
) -> DataFrame:
    """Retrain as training ratings arrive, and replace the serving model only if the test error improves."""
    holdout = TrainingSet.prepare(
        read_site(spark, data_dir), read_table(spark, data_dir, "ratings_test")
    )
    refresh = ModelRefresh(
        spark, output or new_scratch_path(spark, "model-refresh"), settings
    )
    refresh.follow(
        stream_table(spark, data_dir, "ratings_train"), holdout, every
    ).awaitTermination()
    return refresh.read()
