"""Order-dependent operations that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, spark_partition_id

from starcast.sources.scratch import materialize


def get_latest_records(
    df: DataFrame, *keys: str, order_col: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. ``order_col`` must be unique within a key."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(
            expr(f"max_by(`{name}`, `{order_col}`) AS `{name}`")
            for name in value_columns
        )
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies this kind of limit before the shuffle (up to ``windowGroupLimitThreshold``, 1000 by
    default), so each task shuffles only ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``sum_exprs``, summing it over the group's preceding rows (0 if none).

    ``keys`` must not be null and ``order_by`` must be unique within a group. Rows are split into balanced range
    partitions, so a hot key spans many of them. Prefix sums are computed within each partition and then offset by
    the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the rows to fix them before anything depends on them.
    ranged = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )

    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy(*keys, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .select(
            *keys,
            "_range",
            count("*").over(preceding_ranges).alias("_earlier"),
            *(
                F.sum(name).over(preceding_ranges).alias(f"_carried_{name}")
                for name in sum_exprs
            ),
        )
        .filter("_earlier > 0")
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each range is stored as one file and gets one task; hash partitioning would put several in the same task.
    by_range = ranged.repartitionById(max(1, len(ranged.inputFiles())), "_range")
    local_sums = by_range.withColumns(
        {name: F.sum(value).over(preceding_rows) for name, value in sum_exprs.items()}
    )
    # Only a range's first group can start in an earlier range, so at most one row per range is broadcast.
    return local_sums.join(broadcast(offsets), [*keys, "_range"], "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sum_exprs
        ),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. The preconditions of :func:`with_exclusive_prefix_sums` apply."""
    return with_exclusive_prefix_sums(
        df, keys, order_by, {rank_col: lit(1)}
    ).withColumn(rank_col, col(rank_col) + 1)
