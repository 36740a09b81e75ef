"""Rating counts and means per user and business. All rows are counted, including duplicate user-business pairs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, row_number, when

from starcast.functions.numeric import smoothed_mean
from starcast.operators.hot_keys import find_hot_keys

PAIR_KEYS = ("user_id", "business_id")
SIDES = ("user", "business")

# Weight of the global mean in a smoothed mean, expressed as a number of pseudo-ratings.
PRIOR_WEIGHT = 5

# Sorting and summing this many ratings takes under 100 MB. Compressed size is not a reliable estimate of memory use.
RATINGS_PER_TASK = 200_000


def global_mean(ratings: DataFrame) -> Column:
    """Eagerly compute the mean of all ratings and return it as a literal column."""
    return lit(ratings.agg(avg("stars")).first()[0]).cast("double")


def global_mean_of_totals(totals: DataFrame) -> Column:
    """Compute :func:`global_mean` from :func:`rating_totals` output that counts each rating exactly once."""
    return lit(
        totals.selectExpr("try_divide(sum(star_sum), sum(rating_count))").first()[0]
    ).cast("double")


def explode_by_side(rows: DataFrame, *columns: str) -> DataFrame:
    """Emit each row twice, keyed by user and by business, so that a single aggregation covers both."""
    return rows.selectExpr(
        "stack(2, 'user', user_id, 'business', business_id) AS (side, entity_id)",
        *columns,
    )


def rating_totals(
    ratings: DataFrame, *keys: str, together: str | None = None
) -> DataFrame:
    """Aggregate ``rating_count`` and ``star_sum`` by ``keys``.

    ``together`` names one of the ``keys`` to partition by. Totals with the same value are co-located unless it is a hot
    key, so a later aggregation on it shuffles little data. This suits mostly single-row groups, such as pairs.
    """
    aggregations = {"rating_count": count("*"), "star_sum": F.sum("stars")}
    if together is None:
        return ratings.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregations.items())
        )

    # Distribute a hot key's groups across all partitions. Groups that are hot themselves are pre-aggregated map-side.
    is_hot_key, row_count = find_hot_keys(ratings, together)
    is_hot_group, _ = find_hot_keys(ratings.filter(is_hot_key), *keys)
    partition_key = when(is_hot_key, F.hash(*keys)).otherwise(F.hash(together))
    num_partitions = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / RATINGS_PER_TASK),
    )
    # Sorting makes equal ids adjacent, which improves shuffle compression.
    partitioned = (
        ratings.filter(~is_hot_group)
        .sortWithinPartitions(together, *keys)
        .repartition(num_partitions, partition_key)
    )

    # A window needs one sort, whereas groupBy would hold these rows in two hash tables in the same task.
    window = Window.partitionBy(*keys, partition_key).orderBy("stars")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_columns = (
        agg.over(unbounded_window).alias(name) for name, agg in aggregations.items()
    )
    totals = partitioned.select(
        *keys, *total_columns, row_number().over(window).alias("_place")
    ).filter("_place = 1")
    return totals.drop("_place").unionByName(
        rating_totals(ratings.filter(is_hot_group), *keys)
    )


def with_smoothed_mean(
    totals: DataFrame, prior_mean: Column, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Add ``global_mean`` and ``smoothed_mean`` columns to the output of :func:`rating_totals`."""
    smoothed = smoothed_mean(
        col("star_sum"), col("rating_count"), prior_mean, prior_weight
    )
    return totals.withColumns({"global_mean": prior_mean, "smoothed_mean": smoothed})


def rating_statistics(
    ratings: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Compute the rating count, distinct partner count, and raw and smoothed means for each user and business."""
    pair_totals = explode_by_side(
        rating_totals(ratings, *PAIR_KEYS, together="user_id"),
        "rating_count",
        "star_sum",
    )
    totals = pair_totals.groupBy("side", "entity_id").agg(
        F.sum("rating_count").alias("rating_count"),
        count("*").alias("partner_count"),
        F.sum("star_sum").alias("star_sum"),
    )
    totals = totals.withColumn("raw_mean", expr("star_sum / rating_count"))
    return with_smoothed_mean(totals, global_mean(ratings), prior_weight).drop(
        "star_sum"
    )
