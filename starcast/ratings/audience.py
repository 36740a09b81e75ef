"""Approximate distinct counts of raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from starcast.features.profiles import with_state
from starcast.operators.joins import stack
from starcast.sources.scratch import materialize

# A sketch keeps 2 ** 14 hashes: it is exact up to that many users, and has a standard error of 0.8% beyond that.
SKETCH_BITS = 14


def estimate_audience_sizes(
    ratings: DataFrame, businesses: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the rating count and approximate distinct user count for each business, each state and the whole site.

    Ratings are scanned once to build a sketch per business; coarser grains are unions of those sketches. Theta sketches
    are used because their estimate depends only on the set of users, not on row order or duplicates.
    """
    # Hash the IDs first, because a sketch would skip empty strings.
    sketch = theta_sketch_agg(xxhash64("user_id"), sketch_bits)
    sketches = ratings.groupBy("business_id").agg(
        count("*").alias("rating_count"), sketch.alias("sketch")
    )
    by_business = materialize(with_state(sketches, businesses), "audiences")

    rollups = (
        by_business.selectExpr(
            "stack(2, 'state', state, 'all', '') AS (grain, group_id)",
            "rating_count",
            "sketch",
        )
        .groupBy("grain", "group_id")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            theta_union_agg("sketch", sketch_bits).alias("sketch"),
        )
    )
    groups = stack(
        [
            by_business.selectExpr(
                "'business' AS grain", "business_id AS group_id", "*"
            ),
            rollups,
        ]
    )
    return groups.select(
        "grain",
        "group_id",
        "rating_count",
        theta_sketch_estimate("sketch").alias("user_estimate"),
    )
