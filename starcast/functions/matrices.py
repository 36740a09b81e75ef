"""Helpers for transferring wide numeric rows between Spark and Python workers."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array


def as_array(columns: Iterable[str]) -> Column:
    """Pack columns into one array of doubles, which Spark sends to Python far faster than dozens of columns."""
    return array(*columns).cast("array<double>").alias("values")


def to_matrix(arrays: pa.Array, num_cols: int) -> np.ndarray:
    """Convert Arrow lists of length ``num_cols`` to a NumPy matrix with one row per list."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_cols)
