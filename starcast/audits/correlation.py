"""Single-pass pairwise correlations across many columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

# One row per partition and column pair (a, b): row count, means, and centered sums of squares and cross products.
MOMENTS_SCHEMA = "name_a string, name_b string, n double, mean_a double, mean_b double, aa double, ab double, bb double"


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each pair of ``columns``, or null if either is constant.

    The columns must not contain nulls.
    """
    # Subtract the minimum partition mean to avoid catastrophic cancellation and give constant columns exactly 0.
    pair_window = Window.partitionBy("name_a", "name_b")
    moments = _compute_partition_moments(df.select(*sorted(columns))).withColumns(
        {
            mean_col: col(mean_col) - F.min(mean_col).over(pair_window)
            for mean_col in ("mean_a", "mean_b")
        }
    )

    def merge_moments(x: str, y: str) -> Column:
        between_partitions_sql = f"sum(n * mean_{x} * mean_{y}) - sum(n * mean_{x}) * sum(n * mean_{y}) / sum(n)"
        return expr(f"sum({x}{y}) + ({between_partitions_sql}) AS {x}{y}")

    totals = moments.groupBy("name_a", "name_b").agg(
        merge_moments("a", "a"), merge_moments("a", "b"), merge_moments("b", "b")
    )
    corr = expr("nanvl(try_divide(ab, sqrt(aa) * sqrt(bb)), NULL)")
    return totals.select(
        "name_a", "name_b", (corr / greatest(F.abs(corr), lit(1))).alias("correlation")
    )


def _compute_partition_moments(df: DataFrame) -> DataFrame:
    """Compute ``MOMENTS_SCHEMA`` rows per partition. One matrix product per batch replaces hundreds of aggregates."""
    column_names = np.array(df.columns)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, sums, products, offset = 0, 0.0, 0.0, None
        for batch in filter(len, batches):
            values = np.column_stack(batch.columns).astype(float)
            offset = values[0] if offset is None else offset
            values = values - offset
            count = count + len(values)
            sums = sums + values.sum(axis=0)
            products = products + values.T @ values
        if count:
            means = offset + sums / count
            comoments = products - np.outer(sums, sums) / count
            a, b = np.triu_indices(len(column_names), 1)
            pair_cols = {
                "name_a": column_names[a],
                "name_b": column_names[b],
                "n": np.full(len(a), float(count)),
            }
            comoment_cols = {
                "aa": comoments[a, a],
                "ab": comoments[a, b],
                "bb": comoments[b, b],
            }
            yield pa.record_batch(
                {**pair_cols, "mean_a": means[a], "mean_b": means[b], **comoment_cols}
            )

    return df.mapInArrow(accumulate_moments, MOMENTS_SCHEMA)
