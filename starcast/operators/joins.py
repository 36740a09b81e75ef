"""Skew-tolerant joins that distribute a hot key across many tasks."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, pmod, xxhash64

from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import materialize

TILE_SIDE = 1_000
ROWS_PER_TASK = 4_000_000
MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on the join keys, to ``lookup_df``.

    Spark broadcasts ``lookup_df`` only if it is below the session's broadcast threshold. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from the join's own shuffles and
    nothing downstream relies on their partitioning. An aggregation on the same key, before or after the join, silently
    disables this. Adding the key's hash to the join keys gives the join a partitioning that no other step shares.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise return it unchanged for a shuffle join.

    This triggers a count, so ``df`` should be materialized. The default limit is about 100 MB at a few numbers per row.
    """
    return broadcast(df) if df.count() <= max_rows else df


def filter_to_referenced_keys(
    lookup_df: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join ``lookup_df`` to the keys in ``referencing_df``. With few keys, this avoids shuffling a large table."""
    return lookup_df.join(referencing_df.select(key).distinct(), key, "left_semi")


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, since AQE would coalesce the small input into too few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_key(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must have one row per key."""
    unioned = stack(dfs)
    value_columns = (name for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}") for name in value_columns)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, *keys: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output row count.

    AQE sizes tasks by their input, which is a poor estimate when the output is far larger. This join counts the
    matches per key first, then splits each hot key into tiles of about ``tile_side`` rows from each side.
    Both inputs are read twice, so they should be cheap to scan.
    """
    tagged_keys = stack(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count("_left").alias("_left"), count("_right").alias("_right")
    )
    match_count = col("_left").cast("double") * col("_right")
    cost = match_count + col("_left") + col("_right")
    total_cost, max_matches = (
        value or 0 for value in key_counts.agg(F.sum(cost), F.max(match_count)).first()
    )

    if max_matches > tile_side**2:
        grid_exprs = [
            f"int(ceil(_left / {tile_side})) AS _rows",
            f"int(ceil(_right / {tile_side})) AS _columns",
        ]
        grids = materialize(
            key_counts.filter(match_count > tile_side**2).selectExpr(
                *keys, *grid_exprs
            ),
            "tile-grids",
        )
        left = _replicate_to_tiles(left, grids, keys, own="_row", across="_column")
        right = _replicate_to_tiles(right, grids, keys, own="_column", across="_row")
        keys = (*keys, "_row", "_column")

    num_tasks = max(
        left.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_cost / ROWS_PER_TASK),
    )
    return (
        left.repartition(num_tasks, *keys)
        .join(right.repartition(num_tasks, *keys), list(keys))
        .drop("_row", "_column")
    )


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, keys: Sequence[str], own: str, across: str
) -> DataFrame:
    """Salt each row by hash on the ``own`` axis of its key's grid, and replicate it along the ``across`` axis."""
    return lookup_join(df, grids, *keys).select(
        *df.columns,
        pmod(F.hash(*df.columns), expr(f"coalesce({own}s, 1)")).alias(own),
        explode(expr(f"sequence(0, coalesce({across}s, 1) - 1)")).alias(across),
    )


def intersect_members(
    pairs: DataFrame, first: DataFrame, second: DataFrame, member_col: str
) -> DataFrame:
    """Intersect the two member lists of each distinct key pair in ``pairs``.

    ``pairs`` has two key columns. ``first`` holds the distinct members for the first key, ``second`` for the second.
    The result has one row per pair and common member, with the other columns of both tables. Each pair expands
    its shorter list and probes the longer one, so a huge list adds no cost to its many pairs with short lists.
    Both member tables are read several times, so they should be cheap to scan.
    """
    first_key, second_key = pairs.columns
    for members, key, count_col in (
        (first, first_key, "_first"),
        (second, second_key, "_second"),
    ):
        pairs = lookup_join(
            pairs,
            members.groupBy(key).agg(count("*").alias(count_col)),
            key,
            how="inner",
        )
    pairs = materialize(
        pairs.selectExpr(first_key, second_key, "_first <= _second AS _walk_first"),
        "pairs",
    )

    first_candidates = tiled_join(pairs.filter("_walk_first"), first, first_key)
    second_candidates = tiled_join(pairs.filter("NOT _walk_first"), second, second_key)
    common_members = lookup_join(
        first_candidates, second, second_key, member_col, how="inner"
    ).unionByName(
        lookup_join(second_candidates, first, first_key, member_col, how="inner")
    )
    return common_members.drop("_walk_first")
