"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair hashes to an exponentially distributed score with a rate equal to the shard's weight, and the key
goes to the lowest-scoring shard. Scores do not depend on other shards, so adding a shard or increasing its weight only
moves records into that shard, and retiring a shard only moves its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.operators.ordering import with_rank


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key, as an index into ``weights``.

    Keys are distributed in proportion to the weights, and a weight of 0 retires a shard. Keys are hashed as strings, so
    7 and '7' map to the same shard. Null is treated as a key of its own. Ties go to the lower shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2**52
        return when(
            weight > 0,
            struct((-log(uniform) / weight).alias("wait"), shard.alias("shard")),
        )

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard in key order.

    Rows with the same key, including null, share a shard and get adjacent slots ordered by content hash. Nulls sort
    first. Existing ``shard`` and ``slot`` columns are replaced. Large shards and hot keys are ranked across many tasks.
    """
    sharded = records.select(
        shard_for_key(col(key), weights).alias("shard"),
        col(key).alias("key"),
        struct("*").alias("record"),
    )
    ranked = with_rank(
        sharded, ["shard"], ["key", xxhash64(col("record").cast("string"))], "rank"
    )
    assigned_record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", col("rank") - 1)
    )
    return ranked.select(assigned_record.alias("record")).select("record.*")


def find_reassigned_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that move to a different shard under ``new_weights``, with ``old_shard`` and ``shard``."""
    sharded = records.withColumns(
        {
            "old_shard": shard_for_key(col(key), old_weights),
            "shard": shard_for_key(col(key), new_weights),
        }
    )
    return sharded.filter("old_shard != shard")


def write_shards(
    records: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write ``records`` to a new Parquet directory partitioned by ``shard``. Large shards span multiple files."""
    sharded = records.withColumn("shard", shard_for_key(col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
