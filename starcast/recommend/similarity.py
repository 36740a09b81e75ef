"""Item-based collaborative filtering: Pearson similarity between businesses and neighbour-based predictions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
)

from starcast.functions.numeric import round_for_comparison
from starcast.operators.joins import (
    intersect_members,
    lookup_join,
    filter_to_referenced_keys,
    stack,
    tiled_join,
)
from starcast.operators.ordering import top_k_per_group
from starcast.ratings.matrix import build_rating_matrix, with_numeric_ids
from starcast.ratings.statistics import (
    PAIR_KEYS,
    SIDES,
    global_mean,
    rating_totals,
    with_smoothed_mean,
)
from starcast.sources.scratch import materialize

MIN_SHARED_USERS = 3
NUM_NEIGHBOURS = 20

# Minimum number of rated businesses for a user to count as a heavy user.
HIGH_ACTIVITY_THRESHOLD = 500

# Minimum number of raters for a business to count as popular.
POPULAR_FROM = 1_000

# Target number of co-ratings (one user's ratings of two businesses) aggregated per task.
CO_RATINGS_PER_TASK = 1_000_000

CELL_COLUMNS = ("user_id", "business_id", "stars")
FLAG_COLUMNS = ("is_wanted", "is_popular")

# The terms that each co-rating (x, y) contributes to the sums for a Pearson correlation.
MOMENTS = {
    "n": "1",
    "sx": "x",
    "sy": "y",
    "sxx": "x * x",
    "syy": "y * y",
    "sxy": "x * y",
}

# A variance this small relative to the mean square is treated as floating-point error.
ZERO_VARIANCE_TOLERANCE = 1e-12


def materialize_cells(ratings: DataFrame) -> DataFrame:
    """Materialize the latest rating of each user-business pair, since computing similarities takes several passes."""
    return materialize(build_rating_matrix(ratings).select(*CELL_COLUMNS), "cells")


def _encode_ids(rows: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace the ids in ``rows`` with the numeric ids from ``users`` and ``businesses``."""
    for id_lookup, side in ((businesses, "business"), (users, "user")):
        joined = lookup_join(rows, id_lookup, f"{side}_id")
        rows = joined.withColumn(f"{side}_id", col(f"{side}_no")).select(*rows.columns)
    return rows


def compute_user_activity(cells: DataFrame) -> DataFrame:
    """Count the businesses rated by each user as ``activity``."""
    return cells.groupBy("user_id").agg(count("*").alias("activity"))


def similarities(
    cells: DataFrame,
    min_shared: int = MIN_SHARED_USERS,
    busy_from: int = HIGH_ACTIVITY_THRESHOLD,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return all positive Pearson correlations between businesses with at least ``min_shared`` shared raters.

    Each pair appears in both directions. If ``wanted`` is given, only pairs including a business in it are generated.
    """
    if min_shared < 2:
        raise ValueError("a correlation needs at least two shared users")
    moments = _aggregate_pair_moments(
        _filter_comparable_cells(cells, min_shared, wanted), min_shared, busy_from
    )
    variances = moments.selectExpr(
        "*", "n * sxx - sx * sx AS vx", "n * syy - sy * sy AS vy"
    )
    valid_pairs = variances.filter(
        f"vx > {ZERO_VARIANCE_TOLERANCE} * n * sxx AND vy > {ZERO_VARIANCE_TOLERANCE} * n * syy"
    )
    scored = valid_pairs.withColumn(
        "similarity",
        round_for_comparison(expr("try_divide(n * sxy - sx * sy, sqrt(vx * vy))")),
    )
    return scored.filter("similarity > 0").selectExpr(
        "stack(2, a, b, b, a) AS (business_id, neighbour_id)",
        "n AS shared_users",
        "similarity",
    )


def _filter_comparable_cells(
    cells: DataFrame, min_shared: int, wanted: DataFrame | None
) -> DataFrame:
    """Keep the cells of businesses with enough raters and non-zero rating variance, and add ``FLAG_COLUMNS``."""
    eligible = (
        cells.groupBy("business_id")
        .agg(count("*").alias("raters"), expr("min(stars) < max(stars) AS varies"))
        .filter(f"raters >= {min_shared} AND varies")
        .selectExpr("business_id", f"raters >= {POPULAR_FROM} AS is_popular")
    )
    wanted_flags = (
        eligible if wanted is None else wanted.select("business_id").distinct()
    ).withColumn("is_wanted", lit(True))
    business_flags = (
        wanted_flags
        if wanted is None
        else eligible.join(wanted_flags, "business_id", "left").fillna(False)
    )
    return materialize(
        lookup_join(cells, business_flags, "business_id", how="inner").select(
            *CELL_COLUMNS, *FLAG_COLUMNS
        ),
        "cells",
    )


def _aggregate_pair_moments(
    cells: DataFrame, min_shared: int, busy_from: int
) -> DataFrame:
    """Sum ``MOMENTS`` for each unordered business pair (``a``, ``b``) with at least ``min_shared`` shared raters.

    Pairs come from a self-join on user, which is quadratic in user activity. To limit that cost, each business defers
    up to ``min_shared - 1`` heavy users, most active first. Any qualifying pair still shares a rater that neither
    business deferred, so no pair is missed. The deferred ratings are then joined back only for the candidate pairs
    that could reach ``min_shared`` with them.
    """
    heavy_users = materialize(
        compute_user_activity(cells).filter(col("activity") >= busy_from), "busy-users"
    )
    if heavy_users.isEmpty():
        return _aggregate_candidate_moments(
            cells.withColumn("aside", lit(0)), min_shared
        )

    heavy_user_cells = materialize(
        lookup_join(cells, heavy_users, "user_id", how="inner"), "cells"
    )
    deferred = top_k_per_group(
        heavy_user_cells,
        ["business_id"],
        [desc("activity"), "user_id"],
        min_shared - 1,
        "place",
    )
    deferred = materialize(deferred.select(*CELL_COLUMNS), "cells")
    deferred_raters = deferred.groupBy("business_id").agg(
        collect_list("user_id").alias("raters")
    )
    retained = lookup_join(cells, deferred_raters, "business_id").filter(
        "raters IS NULL OR NOT array_contains(raters, user_id)"
    )
    retained = materialize(
        retained.selectExpr(
            *CELL_COLUMNS, *FLAG_COLUMNS, "coalesce(array_size(raters), 0) AS aside"
        ),
        "cells",
    )
    candidates = materialize(
        _aggregate_candidate_moments(retained, min_shared), "pairs"
    )

    # A rater deferred by both businesses is counted only once, in deferred_a.
    deferred_a = lookup_join(
        candidates.select("a", "b"),
        deferred.toDF("user_id", "a", "x"),
        "a",
        how="inner",
    )
    deferred_a = lookup_join(
        deferred_a,
        heavy_user_cells.select(*CELL_COLUMNS).toDF("user_id", "b", "y"),
        "user_id",
        "b",
        how="inner",
    )
    deferred_b = lookup_join(
        candidates.select("a", "b"),
        deferred.toDF("user_id", "b", "y"),
        "b",
        how="inner",
    )
    retained_heavy_cells = filter_to_referenced_keys(
        retained, heavy_users, "user_id"
    ).select(*CELL_COLUMNS)
    deferred_b = lookup_join(
        deferred_b,
        retained_heavy_cells.toDF("user_id", "a", "x"),
        "user_id",
        "a",
        how="inner",
    )
    deferred_moments = stack([deferred_a, deferred_b]).selectExpr(
        "a", "b", *(f"{term} AS {name}" for name, term in MOMENTS.items())
    )
    moments = (
        stack([candidates, deferred_moments])
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in MOMENTS))
    )
    return moments.filter(col("n") >= min_shared)


def _aggregate_candidate_moments(cells: DataFrame, min_shared: int) -> DataFrame:
    """Sum ``MOMENTS`` over ``cells`` for pairs that could reach ``min_shared`` with their deferred raters (``aside``).

    Most pairs co-occur only once, so map-side aggregation would merge nothing and widen every row. Their raw ratings
    are instead repartitioned by one of the two businesses, never a popular one. Two popular businesses can co-occur
    very often, so those pairs are aggregated before the shuffle.
    """
    user_counts = cells.groupBy("user_id").agg(
        count("*").alias("rated"), count_if("is_wanted").alias("wanted")
    )
    co_rating_count = (
        user_counts.selectExpr("sum(wanted * (rated - (wanted + 1) / 2))").first()[0]
        or 0
    )
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        math.ceil(co_rating_count / CO_RATINGS_PER_TASK),
    )
    sparse_pairs = (
        _generate_co_ratings(cells)
        .filter("NOT is_popular")
        .drop("is_popular")
        .repartition(num_partitions, "a")
    )
    popular_pairs = _generate_co_ratings(cells.filter("is_popular"))
    aggregations = [expr(f"sum({term}) AS {name}") for name, term in MOMENTS.items()]
    moments = [
        co_ratings.groupBy("a", "b", "uncounted").agg(*aggregations)
        for co_ratings in (sparse_pairs, popular_pairs)
    ]
    return (
        stack(moments)
        .filter(col("n") + col("uncounted") >= min_shared)
        .drop("uncounted")
    )


def _generate_co_ratings(cells: DataFrame) -> DataFrame:
    """Return each shared rater's ratings ``x`` and ``y`` of ``a`` and ``b``, where ``a`` is popular only if ``b`` is."""
    ratings = cells.select(*CELL_COLUMNS, "is_popular", "aside", "is_wanted")
    left = (
        ratings.filter("is_wanted")
        .drop("is_wanted")
        .toDF("user_id", "a", "x", "popular_a", "aside_a")
    )
    right = ratings.toDF("user_id", "b", "y", "popular_b", "aside_b", "is_wanted")
    swap_exprs = (
        f"if(popular_a, {other}, {name}) AS {name}"
        for name, other in ("ab", "ba", "xy", "yx")
    )
    return (
        tiled_join(left, right, "user_id")
        .filter("a < b OR NOT is_wanted")
        .selectExpr(
            *swap_exprs,
            "greatest(aside_a, aside_b) AS uncounted",
            "popular_a AND popular_b AS is_popular",
        )
    )


def find_nearest_neighbours(
    ratings: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    min_shared: int = MIN_SHARED_USERS,
) -> DataFrame:
    """Return each business's top ``num_neighbours`` neighbours by similarity, breaking ties by shared users, then id."""
    sort_order = [desc("similarity"), desc("shared_users"), "neighbour_id"]
    users, businesses = (
        with_numeric_ids(ratings.select(f"{side}_id").distinct(), side)
        for side in SIDES
    )
    similar_pairs = similarities(
        materialize_cells(_encode_ids(ratings, users, businesses)), min_shared
    )
    for id_column in ("business_id", "neighbour_id"):
        encoded = similar_pairs.withColumnRenamed(id_column, "number")
        similar_pairs = lookup_join(
            encoded, businesses.toDF(id_column, "number"), "number"
        ).drop("number")
    return top_k_per_group(
        similar_pairs, ["business_id"], sort_order, num_neighbours, "neighbour_rank"
    ).select(
        "business_id", "neighbour_rank", "neighbour_id", "shared_users", "similarity"
    )


def predict_from_neighbours(
    pairs: DataFrame, ratings: DataFrame, min_shared: int = MIN_SHARED_USERS
) -> DataFrame:
    """Add ``neighbour_count`` and a ``prediction`` based on the user's own ratings of similar businesses.

    The prediction is the business's smoothed mean plus the similarity-weighted average deviation of the user's rating
    of each neighbour from that neighbour's smoothed mean.
    """
    users, businesses = (
        with_numeric_ids(ratings.select(f"{side}_id").distinct(), side)
        for side in SIDES
    )
    cells = materialize_cells(_encode_ids(ratings, users, businesses))
    query_pairs = materialize(
        lookup_join(lookup_join(pairs, users, "user_id"), businesses, "business_id"),
        "pairs",
    )
    encoded_pairs = (
        query_pairs.select("user_no", "business_no").toDF(*PAIR_KEYS).dropna()
    )
    prior_mean = global_mean(cells)
    business_means = with_smoothed_mean(
        rating_totals(cells, "business_id"), prior_mean
    ).select("business_id", "smoothed_mean")
    similar_pairs = materialize(
        similarities(cells, min_shared, wanted=encoded_pairs).drop("shared_users"),
        "similarities",
    )

    user_ratings = cells.selectExpr("user_id", "business_id AS neighbour_id", "stars")
    neighbours = intersect_members(
        encoded_pairs.distinct(), user_ratings, similar_pairs, "neighbour_id"
    )
    offsets = (
        lookup_join(
            neighbours,
            business_means.toDF("neighbour_id", "neighbour_mean"),
            "neighbour_id",
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n"),
            expr(
                "sum(similarity * (stars - neighbour_mean)) / sum(similarity) AS lift"
            ),
        )
    )
    with_means = lookup_join(
        query_pairs, business_means.toDF("business_no", "smoothed_mean"), "business_no"
    )
    return lookup_join(
        with_means,
        offsets.toDF("user_no", "business_no", "n", "lift"),
        "user_no",
        "business_no",
    ).select(
        *pairs.columns,
        expr("coalesce(n, 0) AS neighbour_count"),
        (coalesce("smoothed_mean", prior_mean) + expr("coalesce(lift, 0)")).alias(
            "prediction"
        ),
    )
