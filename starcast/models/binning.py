"""Deterministic quantile binning of features, independent of partitioning and row order."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import as_array, to_matrix
from starcast.workers import ship_package

# Values are quantized to this many significant bits, so cardinality is bounded by feature range, not row count.
COUNTED_BITS = 12

# Most values recur in every batch, so pre-aggregating several batches leaves Spark far fewer partial counts to sum.
BATCHES_PER_COUNT = 10

# Residuals are summed in fixed point, with a unit this many bits below the range of the stars.
RESIDUAL_BITS = 24


@dataclass(frozen=True)
class Binning:
    """Bin edges per feature (``cuts``; edge b - 1 starts bin b), the mean rating and the fixed-point ``unit``."""

    cuts: dict[str, np.ndarray]
    mean_stars: float
    unit: float

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], max_bins: int) -> "Binning":
        """Fit bins on all rows. Counts and sums are exact because sketches and float sums depend on row order."""
        ship_package(df.sparkSession)
        count_values = partial(_count_values, len(features))
        features_df = df.select("stars", as_array(features))
        partial_counts = features_df.mapInArrow(
            count_values, "number bigint, value double, rows bigint"
        )
        totals = (
            partial_counts.groupBy("number", "value")
            .agg(F.sum("rows"))
            .toArrow()
            .sort_by("value")
        )
        col_indices, values, counts = (column.to_numpy() for column in totals.columns)
        (stars, star_counts), *histograms = (
            (values[col_indices == i], counts[col_indices == i])
            for i in range(len(features) + 1)
        )
        bin_edges = {
            name: _compute_bin_edges(*histogram, max_bins)
            for name, histogram in zip(features, histograms)
        }
        unit = math.ldexp(1, math.frexp(np.abs(stars).max())[1] - RESIDUAL_BITS)
        exact_sum = df.selectExpr("sum(cast(stars AS decimal(28, 12)))").first()[0]
        return cls(bin_edges, float(exact_sum / int(star_counts.sum())), unit)

    @property
    def bin_counts(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.cuts.values()])


def _count_values(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_batches = (
        [batch["stars"].to_numpy(), *to_matrix(batch["values"], width).T.copy()]
        for batch in batches
    )
    while batch_group := list(islice(column_batches, BATCHES_PER_COUNT)):
        for col_index, chunks in enumerate(zip(*batch_group)):
            mantissas, exponents = np.frexp(np.concatenate(chunks))
            quantized = np.ldexp(
                np.floor(mantissas * 2**COUNTED_BITS), exponents - COUNTED_BITS
            )
            values, counts = np.unique(quantized, return_counts=True)
            yield pa.record_batch(
                {
                    "number": np.full(len(values), col_index),
                    "value": values,
                    "rows": counts,
                }
            )


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    if len(values) <= max_bins:
        return values[1:]
    bins = (np.cumsum(counts) - counts) * max_bins // counts.sum()
    return values[1:][np.diff(bins) > 0]
