"""Numeric expressions shared across jobs."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, nanvl, sqrt, when

COMPARED_DECIMALS = 9


def smoothed_mean(
    total: Column, count: Column, prior: Column, prior_weight: Column | float
) -> Column:
    """Return the Bayesian average with ``prior_weight`` as the pseudo-count, or ``prior`` if there are no rows."""
    return when(
        count > 0, (total + prior * prior_weight) / (count + prior_weight)
    ).otherwise(prior)


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` so that floating-point error from summation order cannot affect ranks, ties or buckets."""
    return F.round(value, COMPARED_DECIMALS)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def number_or_zero(col_name: str) -> Column:
    """Cast the named column to double, replacing null and NaN with 0."""
    return expr(f"nanvl(coalesce(double(`{col_name}`), 0D), 0D)")


def rmse(prediction: Column, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = prediction - actual
    return sqrt(avg(error * error))


def as_vector(exprs: Sequence[str]) -> Column:
    """Assemble columns or SQL expressions into the vector column ``features``."""
    return array_to_vector(expr(f"array({', '.join(exprs)})")).alias("features")


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL expression that round-trips to exactly the same double."""
    return f"double('{float(value)!r}')"
