"""Bias model: stars = global mean + user bias + business bias, fitted by alternating updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from starcast.operators.joins import lookup_join, stack
from starcast.ratings.statistics import PRIOR_WEIGHT, SIDES, global_mean
from starcast.sources.scratch import materialize, materialize_all

ITERATIONS = 10

# Iterations within one query plan reuse the ratings shuffles; materializing the biases truncates the lineage.
ITERATIONS_PER_PLAN = 2


def fit_biases(
    ratings: DataFrame, iterations: int = ITERATIONS, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return the ``rating_count`` and ``bias`` of every user and business.

    Biases start at 0. Each iteration sets the business biases, then the user biases, to the mean residual after
    subtracting the other side's bias, shrunk toward 0 with a pseudo-count of ``prior_weight``.
    """
    # The ratings are scanned many times, so replace their ids with compact integer surrogate keys.
    user_ids, business_ids = materialize_all(
        **{side: _assign_surrogate_keys(ratings, side) for side in SIDES}
    )
    keyed_ratings = lookup_join(
        lookup_join(ratings, user_ids, "user_id"), business_ids, "business_id"
    )
    centered_stars = col("stars") - global_mean(ratings)
    centered_df = materialize(
        keyed_ratings.select("user_no", "business_no", centered_stars.alias("excess")),
        "ratings",
    )

    def update_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        bias = expr("sum(excess - bias)") / (count("*") + prior_weight)
        return with_other_bias.groupBy(key).agg(
            count("*").alias("rating_count"), bias.alias("bias")
        )

    with_user_bias = centered_df.withColumn("bias", lit(0.0))
    for iteration in range(1, iterations + 1):
        businesses = update_biases("business_no", with_user_bias)
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            businesses = materialize(businesses, "biases")
        users = update_biases(
            "user_no", lookup_join(centered_df, businesses, "business_no")
        )
        with_user_bias = lookup_join(centered_df, users, "user_no")
    return stack(
        [
            _restore_entity_ids(users, user_ids, "user"),
            _restore_entity_ids(businesses, business_ids, "business"),
        ]
    )


def _assign_surrogate_keys(ratings: DataFrame, side: str) -> DataFrame:
    return (
        ratings.select(f"{side}_id")
        .distinct()
        .withColumn(f"{side}_no", monotonically_increasing_id())
    )


def _restore_entity_ids(
    biases: DataFrame, id_mapping: DataFrame, side: str
) -> DataFrame:
    joined = biases.join(id_mapping, f"{side}_no")
    return joined.selectExpr(
        f"'{side}' AS side", f"{side}_id AS entity_id", "rating_count", "bias"
    )
