"""Jobs that run an initial load from the source tables, then apply the incoming batch from the same directory.

Each job is idempotent: rerunning it with the same ``output`` skips completed work and returns the same result.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.incremental.totals import ActivityFeatures, RatingStatistics
from starcast.incremental.upserts import BusinessProfiles, RatingMatrix
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_record_lines, read_table
from starcast.sources.text_lines import compute_fingerprint


def business_profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming business records into the stored profiles, keeping the latest record per business."""
    profiles = BusinessProfiles(
        spark, output or new_scratch_path(spark, "business-profiles")
    )
    profiles.store(read_table(spark, data_dir, "businesses"))
    batch_df = read_table(spark, data_dir, "json_lines")
    return profiles.merge(compute_fingerprint(batch_df), batch_df).select(
        "business_id",
        "outcome",
        "name",
        "stars",
        "review_count",
        "is_open",
        "categories",
        "state",
        "postal_code",
    )


def rating_matrix_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming rating files into the stored matrix, keeping the latest rating per user-business pair."""
    matrix = RatingMatrix(spark, output or new_scratch_path(spark, "rating-matrix"))
    matrix.store(read_table(spark, data_dir, "ratings_train"))
    batch_df = read_table(spark, data_dir, "rating_lines")
    return matrix.merge(compute_fingerprint(batch_df), batch_df)


def rating_statistics_increment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored statistics from incoming rating files, processing each file only once."""
    statistics = RatingStatistics(
        spark, output or new_scratch_path(spark, "rating-statistics")
    )
    statistics.store(read_table(spark, data_dir, "ratings_train"))
    statistics.add(read_table(spark, data_dir, "rating_lines"))
    return statistics.read()


def activity_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored review, tip, photo and check-in features from an incoming batch."""
    features = ActivityFeatures(
        spark, output or new_scratch_path(spark, "activity-features")
    )
    features.store(
        *(
            read_table(spark, data_dir, name)
            for name in ("reviews", "tips", "photos", "checkins")
        )
    )
    features.add(read_record_lines(spark, data_dir))
    return features.read()
