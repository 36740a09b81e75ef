"""Ranking metrics for the predicted order of each user's businesses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, min_by

from starcast.functions.numeric import round_for_comparison
from starcast.operators.joins import merge_on_key
from starcast.operators.ordering import get_latest_records, top_k_per_group
from starcast.ratings.statistics import PAIR_KEYS
from starcast.sources.scratch import materialize

NDCG_DEPTH = 10


def compute_ndcg(scored_df: DataFrame, k: int = NDCG_DEPTH) -> DataFrame:
    """Compute normalized discounted cumulative gain (NDCG@k) for each user with at least two businesses.

    User-business pairs are deduplicated, keeping the latest row.
    """
    pairs_df = materialize(
        get_latest_records(
            scored_df.select(*PAIR_KEYS, "line_no", "stars", "prediction"), *PAIR_KEYS
        ),
        "scored",
    )

    def compute_dcg(
        order_by: Sequence[Column | str], output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        ranked_df = top_k_per_group(pairs_df, ["user_id"], order_by, k, "place")
        return ranked_df.groupBy("user_id").agg(
            expr("sum(stars / log2(place + 1))").alias(output_col), *extra_aggs
        )

    top_business = min_by("business_id", "place").alias("top_business_id")
    user_metrics_df = merge_on_key(
        [
            pairs_df.groupBy("user_id").agg(count("*").alias("business_count")),
            compute_dcg(
                [round_for_comparison("prediction").desc(), "business_id"],
                "gain",
                top_business,
            ),
            compute_dcg([desc("stars")], "best_gain"),
        ],
        "user_id",
    )
    return user_metrics_df.filter("business_count >= 2").selectExpr(
        "user_id", "business_count", "top_business_id", "gain / best_gain AS ndcg"
    )
