"""Monthly walk-forward backtesting, which measures error on ratings strictly later than all training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, trunc

from starcast.functions.numeric import rmse, smoothed_mean
from starcast.operators.joins import lookup_join
from starcast.ratings.statistics import PAIR_KEYS, PRIOR_WEIGHT, SIDES, rating_totals
from starcast.sources.scratch import materialize


def compute_monthly_errors(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return each calendar month's RMSE for the smoothed-mean baseline fitted on all prior months.

    Months with no prior data are skipped. Reviews are deduplicated, and those without a timestamp or finite stars
    are dropped. All months share one set of running totals, whose windows hold one row per month regardless of how
    many reviews an id has.
    """
    valid_reviews = reviews.filter(
        "posted_at IS NOT NULL AND abs(stars) < double('inf')"
    )
    reviews_with_month = valid_reviews.select(
        "review_id",
        *PAIR_KEYS,
        "stars",
        trunc(to_date("posted_at"), "month").alias("month_start"),
    )
    df = ratings = materialize(
        reviews_with_month.distinct().drop("review_id"), "reviews"
    )

    df = lookup_join(
        df,
        _aggregate_prior_months(ratings, "history").filter("history_count > 0"),
        "month_start",
        how="inner",
    )
    for side in SIDES:
        df = lookup_join(
            df,
            _aggregate_prior_months(ratings, side, f"{side}_id"),
            f"{side}_id",
            "month_start",
        )

    global_mean = col("history_sum") / col("history_count")
    user_mean, business_mean = (
        smoothed_mean(
            col(f"{side}_sum"), col(f"{side}_count"), global_mean, prior_weight
        )
        for side in SIDES
    )
    return df.groupBy("month_start").agg(
        count("*").alias("review_count"),
        F.max("history_count").alias("history_count"),
        *(
            count_if(col(f"{side}_count").isNull()).alias(f"cold_{side}_rows")
            for side in SIDES
        ),
        rmse(user_mean + business_mean - global_mean, col("stars")).alias("rmse"),
        rmse(global_mean, col("stars")).alias("global_mean_rmse"),
    )


def _aggregate_prior_months(ratings: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """For each key and month with ratings, return the rating count and star sum of prior months, or null if none."""
    prior_months_window = (
        Window.partitionBy(*keys)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rating_totals(ratings, *keys, "month_start").select(
        *keys,
        "month_start",
        F.sum("rating_count").over(prior_months_window).alias(f"{prefix}_count"),
        F.sum("star_sum").over(prior_months_window).alias(f"{prefix}_sum"),
    )
