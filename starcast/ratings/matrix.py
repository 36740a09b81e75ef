"""The sparse rating matrix, in coordinate format and as adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    substring,
)

from starcast.operators.hot_keys import split_by_hot_keys
from starcast.operators.ordering import with_rank
from starcast.sources.scratch import materialize

PAGE_SIZE = 1_000


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row per rated business-user pair, with its latest ``stars`` and its ``rating_count``."""
    return ratings.groupBy("business_id", "user_id").agg(
        max_by("stars", "line_no").alias("stars"), count("*").alias("rating_count")
    )


def with_numeric_ids(df: DataFrame, side: str) -> DataFrame:
    """Add a ``user_no`` or ``business_no`` surrogate key to a table with one row per ID, and materialize it.

    Numeric keys are much smaller to shuffle than the original IDs. They are unique but in no particular order.
    """
    return materialize(
        df.withColumn(f"{side}_no", monotonically_increasing_id()), f"{side}-numbers"
    )


def collect_partner_pages(
    ratings: DataFrame, side: str, partner: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect the distinct ``partner`` IDs of each user or business into pages numbered from 1, in code point order.

    Row and task sizes stay bounded even for hot keys, so this scales to data of any size.
    """
    key_col = f"{side}_id"
    partner_col = f"{partner}_id"
    ranked = with_rank(
        ratings.select(key_col, partner_col).distinct(),
        [key_col],
        [partner_col],
        "place",
    )
    return ranked.groupBy(
        key_col, expr(f"(place - 1) div {page_size} + 1").alias("page_no")
    ).agg(
        count("*").alias(f"{partner}_count"),
        sort_array(collect_list(partner_col)).alias(f"{partner}_ids"),
    )


def collect_partner_lists(ratings: DataFrame, side: str, partner: str) -> DataFrame:
    """Collect the distinct ``partner`` IDs of each user or business into a single array, in code point order.

    Regular keys are aggregated in one shuffle. A hot key would overload a task that way, so its partner IDs are
    bucketed by first character, deduplicated and sorted, and a second shuffle only concatenates the sorted runs.
    The array is still a single value, which Spark limits to 2 GB; beyond that, use :func:`collect_partner_pages`.
    """
    key_col = f"{side}_id"
    partner_col = f"{partner}_id"
    count_col = f"{partner}_count"
    ids_col = f"{partner}_ids"
    regular_df, hot_df = split_by_hot_keys(ratings, key_col)
    id_set = collect_set(partner_col)
    lists = regular_df.groupBy(key_col).agg(
        size(id_set).cast("bigint").alias(count_col), sort_array(id_set).alias(ids_col)
    )

    sorted_runs = hot_df.groupBy(key_col, substring(partner_col, 1, 1)).agg(
        sort_array(id_set).alias("run")
    )
    hot_lists = sorted_runs.groupBy(key_col).agg(
        F.sum(size("run")).alias(count_col),
        flatten(sort_array(collect_list("run"))).alias(ids_col),
    )
    # Put the large arrays first: if the first input of a union is empty, Spark copies the rows of the second.
    return hot_lists.unionByName(lists)
