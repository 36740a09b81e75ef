"""Review volume and star rating trends by state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, year

from starcast.features.profiles import with_state
from starcast.ratings.statistics import rating_totals


def compute_monthly_state_trends(
    reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute the review count and mean stars per state and calendar month.

    Also returns both metrics over the trailing twelve months, and the mean for the same month a year earlier.
    Reviews are deduplicated, and those without a timestamp or star rating are excluded.
    """
    valid_reviews = (
        reviews.filter(
            "posted_at IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)"
        )
        .selectExpr(
            "review_id",
            "business_id",
            "stars",
            "trunc(date(posted_at), 'month') AS month_start",
        )
        .distinct()
    )
    monthly_totals = (
        with_state(
            rating_totals(valid_reviews, "business_id", "month_start"), businesses
        )
        .groupBy("state", "month_start")
        .agg(
            F.sum("rating_count").alias("review_count"),
            F.sum("star_sum").alias("star_sum"),
        )
    )

    # Each window partition holds one row per month, regardless of the state's review volume.
    state_window = Window.partitionBy("state").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    trailing_window = state_window.rangeBetween(-11, 0)
    year_ago_window = state_window.rangeBetween(-12, -12)
    review_count = F.sum("review_count")
    star_sum = F.sum("star_sum")
    return monthly_totals.select(
        "state",
        "month_start",
        "review_count",
        expr("star_sum / review_count AS mean_stars"),
        review_count.over(trailing_window).alias("trailing_count"),
        (star_sum.over(trailing_window) / review_count.over(trailing_window)).alias(
            "trailing_mean_stars"
        ),
        (star_sum.over(year_ago_window) / review_count.over(year_ago_window)).alias(
            "year_ago_mean_stars"
        ),
    )
