"""Recommend open businesses in a user's home state that the user has not rated."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    posexplode,
    sort_array,
)

from starcast.features.pairs import FeatureStore
from starcast.features.profiles import get_latest_profiles
from starcast.functions.numeric import round_for_comparison
from starcast.models.baseline import Baseline
from starcast.models.rating_model import RatingModel
from starcast.operators.joins import lookup_join, spread
from starcast.operators.ordering import top_k_per_group, with_rank
from starcast.ratings.statistics import PAIR_KEYS
from starcast.sources.scratch import materialize, materialize_all

NUM_RECOMMENDATIONS = 10
SHORTLIST_SIZE = 50


def best_unrated(
    ratings: DataFrame, businesses: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``count`` unrated candidates by smoothed business mean, with the baseline prediction.

    All users in a state share one ranking and differ only in the businesses they have already rated. Each state is
    therefore ranked once, and each user gets the first ranks not occupied by a business they rated. This avoids
    joining users to every business in their state.
    """
    baseline = Baseline.fit(ratings)
    profiles = get_latest_profiles(
        businesses, "business_id", {"state": col("state"), "is_open": col("is_open")}
    )
    profiles = profiles.filter("state != ''")

    candidates = profiles.filter("is_open = 1").join(
        baseline.businesses, "business_id", "left"
    )
    business_mean = coalesce("business_mean", baseline.global_mean)
    candidates = candidates.select("business_id", "state", business_mean.alias("mean"))
    ranking = with_rank(
        candidates,
        ["state"],
        [round_for_comparison("mean").desc(), "business_id"],
        "place",
    )
    home_states = infer_home_states(ratings, profiles).join(baseline.users, "user_id")
    ranking, home_states = materialize_all(ranking=ranking, homes=home_states)

    # Only rated businesses near the top of the ranking affect a user's recommendations, and most users have none.
    rated = lookup_join(ratings.select(*PAIR_KEYS), ranking, "business_id", how="inner")
    used_ranks = lookup_join(
        rated, home_states, "user_id", "state", how="inner"
    ).filter(col("place") < col("user_count") + count)
    unused_ranks = _find_first_unused_ranks(
        used_ranks.select("user_id", "place").distinct(), count
    )
    user_ranks = home_states.join(
        materialize(unused_ranks, "free-places"), "user_id", "left"
    )
    user_ranks = user_ranks.withColumn(
        "places", expr(f"coalesce(places, sequence(1L, {count}))")
    )

    # Only the top of each ranking is needed. Materialized separately, it is usually small enough to broadcast.
    max_ranks = user_ranks.groupBy("state").agg(
        F.max(array_max("places")).alias("reach")
    )
    top_ranked = materialize(
        lookup_join(ranking, max_ranks, "state").filter("place <= reach"),
        "ranking-heads",
    )
    exploded_ranks = spread(user_ranks, "user_id").select(
        "*", posexplode("places").alias("index", "place")
    )
    return lookup_join(
        exploded_ranks, top_ranked, "state", "place", how="inner"
    ).select(
        "user_id",
        (col("index") + 1).alias("rank_no"),
        "business_id",
        "state",
        (col("user_mean") + col("mean") - baseline.global_mean).alias("prediction"),
    )


def rerank(
    shortlists: DataFrame,
    model: RatingModel,
    feature_store: FeatureStore,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Rerank the output of :func:`best_unrated` by ``model`` prediction and return the top ``count`` per user."""
    # Few businesses are shortlisted. Materializing them lets Spark see their size and avoid a shuffle by business.
    filtered_store = replace(
        feature_store,
        businesses=materialize(
            feature_store.narrowed_to(shortlists).businesses, "business-features"
        ),
    )
    scored = model.predict(
        shortlists.selectExpr(*PAIR_KEYS, "rank_no AS shortlist_rank"), filtered_store
    )
    return top_k_per_group(
        scored, ["user_id"], [desc("prediction"), "business_id"], count, "rank_no"
    ).select("user_id", "rank_no", "business_id", "shortlist_rank", "prediction")


def infer_home_states(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the state in which each user has the most ratings, breaking ties by ascending code point order."""
    state_counts = (
        lookup_join(ratings, profiles, "business_id", how="inner")
        .groupBy("user_id", "state")
        .count()
    )
    return state_counts.groupBy("user_id").agg(
        expr("min(struct(-count, state)).state AS state")
    )


def _find_first_unused_ranks(used_ranks: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` unused 1-based ranks as ``places`` for each user in ``used_ranks``."""
    # A gap of unused ranks starts (+1) at rank 1 and after each used rank, and ends (-1) at each used rank. Deltas at
    # the same rank cancel, leaving alternating starts and ends, of which the first 2 * count cover enough unused ranks.
    deltas = used_ranks.selectExpr(
        "user_id", "stack(2, place, -1, place + 1, 1) AS (place, step)"
    )
    deltas = deltas.union(
        used_ranks.selectExpr("user_id", "1L AS place", "1 AS step").distinct()
    )
    bounds = (
        deltas.groupBy("user_id", "place")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    first_bounds = (
        top_k_per_group(bounds, ["user_id"], ["place"], 2 * count, "number")
        .groupBy("user_id")
        .agg(sort_array(collect_list("place")).alias("bounds"))
    )
    gap_expr = (
        f"sequence(bounds[i], least(get(bounds, i + 1), bounds[i] + {count}) - 1)"
    )
    all_gaps_expr = f"transform(sequence(0, size(bounds) - 1, 2), i -> {gap_expr})"
    return first_bounds.selectExpr(
        "user_id", f"slice(flatten({all_gaps_expr}), 1, {count}) AS places"
    )
