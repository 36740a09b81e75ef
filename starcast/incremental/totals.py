"""Statistics and features stored as counts and sums, so batches can be applied without rereading historical rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.features import activity
from starcast.features.columns import (
    BUSINESS_TIP_FEATURES,
    CHECKIN_FEATURES,
    PHOTO_FEATURES,
    REVIEW_VOTE_FEATURES,
    VOTES,
)
from starcast.operators.joins import merge_on_key, stack
from starcast.ratings.statistics import (
    PRIOR_WEIGHT,
    SIDES,
    global_mean_of_totals,
    explode_by_side,
    rating_totals,
    with_smoothed_mean,
)
from starcast.sources.json_records import parse_records_of_kind
from starcast.sources.keyed_table import (
    INITIAL_LOAD,
    MERGE_LAST_NON_NULL,
    MERGE_SUM,
    KeyedTable,
)
from starcast.sources.rating_csv import parse_ratings
from starcast.sources.text_lines import accepted, filter_unprocessed_files


class RatingStatistics:
    """Incrementally maintained rating totals for every user and business.

    Processed files are tracked in the same table with ``side = 'file'``, so they are committed atomically with
    their rating totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("side", "entity_id"), MERGE_SUM)

    def store(self, ratings: DataFrame) -> None:
        """Run the initial load from a ratings table, unless it has already been applied."""
        totals = rating_totals(explode_by_side(ratings, "stars"), *self.table.keys)
        self.table.update(INITIAL_LOAD, totals.selectExpr("*", "0L AS added_count"))

    def add(self, lines: DataFrame) -> None:
        """Add valid ratings from unprocessed files to the totals. Files are identified by name and content."""
        processed_files = (
            self.table.read().filter("side = 'file'").selectExpr("entity_id AS file_id")
        )
        lines, new_files = filter_unprocessed_files(lines, processed_files)
        if not new_files.isEmpty():
            totals = rating_totals(
                explode_by_side(accepted(parse_ratings(lines)), "stars"),
                *self.table.keys,
            )
            file_markers = new_files.selectExpr(
                "'file' AS side", "file_id AS entity_id"
            )
            updates = stack(
                [totals.selectExpr("*", "rating_count AS added_count"), file_markers]
            )
            self.table.update(f"files-{self.table.step_count()}", updates)

    def read(self, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
        """Return the rating count, incrementally added count and smoothed mean for each user and business."""
        totals = self.table.read()
        global_mean = global_mean_of_totals(totals.filter("side = 'business'"))
        return with_smoothed_mean(
            totals.filter(col("side").isin(*SIDES)), global_mean, prior_weight
        ).drop("star_sum")


class ActivityFeatures:
    """Incrementally maintained review, tip, photo and check-in totals for every business.

    Processed files are tracked in the same table as rows with a ``file_id`` and a null ``business_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            ("business_id", "file_id"),
            MERGE_SUM,
            {"checkin_total": MERGE_LAST_NON_NULL},
        )

    def store(
        self,
        reviews: DataFrame,
        tips: DataFrame,
        photos: DataFrame,
        checkins: DataFrame,
    ) -> None:
        """Run the initial load from the four activity tables, unless it has already been applied."""
        self.table.update(
            INITIAL_LOAD,
            _aggregate_activity(reviews, tips, photos, checkins, added_count="0L"),
        )

    def add(self, batch_df: DataFrame) -> None:
        """Add valid activity records from unprocessed files to the totals. Files are identified by name and content."""
        lines, new_files = filter_unprocessed_files(
            batch_df, self.table.read().select("file_id").dropna()
        )
        if new_files.isEmpty():
            return
        records = (
            parse_records_of_kind(
                lines,
                "review",
                ["review_id", "user_id", "text", "posted_at"],
                fractional=VOTES,
            ),
            parse_records_of_kind(lines, "tip", ["posted_at"], fractional=["likes"]),
            parse_records_of_kind(lines, "photo", ["photo_id", "caption"]),
            parse_records_of_kind(lines, "checkin"),
        )
        added_count = " + ".join(
            f"coalesce({kind}_count, 0)"
            for kind in ("review", "tip", "photo", "checkin")
        )
        totals = _aggregate_activity(*map(accepted, records), added_count=added_count)
        self.table.update(
            f"files-{self.table.step_count()}", stack([totals, new_files])
        )

    def read(self) -> DataFrame:
        """Return the count of incrementally added records and the thirteen activity features for each business."""
        feature_exprs = activity.build_feature_exprs(
            [
                *REVIEW_VOTE_FEATURES,
                *CHECKIN_FEATURES,
                *BUSINESS_TIP_FEATURES,
                *PHOTO_FEATURES,
            ]
        )
        return (
            self.table.read()
            .filter("file_id IS NULL")
            .selectExpr("business_id", "added_count", *feature_exprs)
        )


def _aggregate_activity(
    reviews: DataFrame,
    tips: DataFrame,
    photos: DataFrame,
    checkins: DataFrame,
    added_count: str,
) -> DataFrame:
    aggregates = [
        activity.aggregate_reviews(reviews),
        activity.aggregate_tips(tips, "business_id"),
        activity.aggregate_photos(photos),
        activity.aggregate_checkins(checkins),
    ]
    totals = merge_on_key(aggregates, "business_id")
    return totals.selectExpr(
        "*", f"{added_count} AS added_count", "string(NULL) AS file_id"
    )
