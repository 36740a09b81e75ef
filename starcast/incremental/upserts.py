"""Upsert batches into the business profile and rating matrix tables, with last-write-wins semantics per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from starcast.operators.ordering import get_latest_records
from starcast.ratings.matrix import build_rating_matrix
from starcast.sources.files import replace_table
from starcast.sources.json_records import parse_records_of_kind
from starcast.sources.keyed_table import INITIAL_LOAD, KeyedTable
from starcast.sources.rating_csv import parse_ratings
from starcast.sources.scratch import materialize
from starcast.sources.text_lines import accepted, rejected


class BusinessProfiles:
    """The stored table of business profiles, one row per business."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/profiles", ("business_id",))
        self.quarantine = f"{path}/quarantine"

    def store(self, businesses: DataFrame) -> None:
        """Load the latest profile of each business, unless the initial load has already run."""
        self.table.update(INITIAL_LOAD, get_latest_records(businesses, "business_id"))

    def merge(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Upsert the business records of a batch and quarantine invalid lines.

        A record replaces the whole stored row. Returns every profile after the merge with its ``outcome``: 'kept',
        'inserted' or 'replaced'. The merge is idempotent: replaying a batch returns the same result.
        """
        if not self.table.has(batch_name):
            parsed = materialize(parse_records_of_kind(lines, "business"), "businesses")
            replace_table(rejected(parsed), f"{self.quarantine}/delivery={batch_name}")
            self.table.update(
                batch_name, get_latest_records(accepted(parsed), "business_id")
            )

        existing, incoming = (
            df.selectExpr("business_id", f"struct(* EXCEPT (business_id)) AS {alias}")
            for df, alias in zip(
                self.table.read_around(batch_name), ("stored", "delivered")
            )
        )
        merged = existing.join(incoming, "business_id", "full").selectExpr(
            "business_id",
            "CASE WHEN delivered IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END outcome",
            "coalesce(delivered, stored) AS profile",
        )
        return merged.select("business_id", "outcome", "profile.*")


class RatingMatrix:
    """The stored rating matrix, one row per rated (business, user) pair."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ("business_id", "user_id"))

    def store(self, ratings: DataFrame) -> None:
        """Load the latest rating of each pair, unless the initial load has already run."""
        self.table.update(
            INITIAL_LOAD, build_rating_matrix(ratings).drop("rating_count")
        )

    def merge(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Upsert the valid ratings of a batch.

        Returns every cell after the merge with its ``previous_stars`` and ``outcome``: 'kept', 'inserted',
        'unchanged' or 'updated'. The merge is idempotent: replaying a batch returns the same result.
        """
        if not self.table.has(batch_name):
            self.table.update(
                batch_name,
                build_rating_matrix(accepted(parse_ratings(lines))).drop(
                    "rating_count"
                ),
            )

        existing, incoming = self.table.read_around(batch_name)
        outcome = (
            when(isnull("stars"), "kept")
            .when(isnull("previous_stars"), "inserted")
            .when(col("stars") == col("previous_stars"), "unchanged")
            .otherwise("updated")
        )
        merged = existing.withColumnRenamed("stars", "previous_stars").join(
            incoming, list(self.table.keys), "full"
        )
        stars = coalesce("stars", "previous_stars")
        return merged.select(
            *self.table.keys,
            stars.alias("stars"),
            "previous_stars",
            outcome.alias("outcome"),
        )
