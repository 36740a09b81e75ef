"""Smoothed-mean baseline predictor, used as a benchmark for the learned models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from starcast.operators.joins import lookup_join, filter_to_referenced_keys
from starcast.ratings.statistics import (
    PRIOR_WEIGHT,
    SIDES,
    global_mean_of_totals,
    explode_by_side,
    rating_totals,
    with_smoothed_mean,
)
from starcast.sources.scratch import materialize


@dataclass(frozen=True)
class Baseline:
    """Predicts user mean + business mean - global mean. Unseen ids fall back to the global mean."""

    global_mean: Column
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> "Baseline":
        """Compute the means in one scan of ``ratings``. Totals are materialized to avoid a rescan when predicting."""
        totals = rating_totals(explode_by_side(ratings, "stars"), "side", "entity_id")
        totals = materialize(totals, "rating-totals", split_by="side")
        mean = global_mean_of_totals(totals.filter("side = 'business'"))
        users, businesses = (
            with_smoothed_mean(
                totals.filter(col("side") == side), mean, prior_weight
            ).selectExpr(
                f"entity_id AS {side}_id",
                f"rating_count AS {side}_count",
                f"smoothed_mean AS {side}_mean",
            )
            for side in SIDES
        )
        return cls(mean, users, businesses)

    def narrowed_to(self, pairs: DataFrame) -> "Baseline":
        """Return a baseline filtered to the ids in ``pairs``, for scoring a small batch against large tables."""
        users = filter_to_referenced_keys(self.users, pairs, "user_id")
        businesses = filter_to_referenced_keys(self.businesses, pairs, "business_id")
        return Baseline(self.global_mean, users, businesses)

    def predict(self, pairs: DataFrame, *extra_columns: str) -> DataFrame:
        """Add the unclipped ``prediction``, and the training count and mean of each row's user and business.

        ``extra_columns`` lists additional columns to select from the user and business tables.
        """
        joined = lookup_join(
            lookup_join(pairs, self.users, "user_id"), self.businesses, "business_id"
        )
        user_mean, business_mean = (
            coalesce(f"{side}_mean", self.global_mean) for side in SIDES
        )
        return joined.select(
            *pairs.columns,
            *(expr(f"coalesce({side}_count, 0) AS {side}_count") for side in SIDES),
            user_mean.alias("user_mean"),
            business_mean.alias("business_mean"),
            (user_mean + business_mean - self.global_mean).alias("prediction"),
            *extra_columns,
        )

    def parts(self) -> dict[str, Column]:
        """Return the baseline and its three terms as separate predictor columns over the output of :meth:`predict`."""
        return {
            "global_mean": self.global_mean,
            "user_mean": col("user_mean"),
            "business_mean": col("business_mean"),
            "baseline": col("prediction"),
        }
