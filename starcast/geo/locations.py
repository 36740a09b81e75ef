"""Business location validation, and aggregates by postal code and state.

Profile rows are not deduplicated, so a business that is listed twice counts twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starcast.functions.numeric import number_or_zero
from starcast.functions.text import finite_number
from starcast.operators.scaling import Scaling

COORDINATE_COLS = ("latitude", "longitude")


def filter_valid_locations(businesses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the rows whose coordinates are finite numbers other than the placeholder (0, 0).

    A missing state or postal code becomes ``''``. ``passthrough_cols`` are included unchanged.
    """
    parsed_df = businesses.select(
        "line_no",
        "business_id",
        *(finite_number(col(name)).alias(name) for name in COORDINATE_COLS),
        expr("coalesce(state, '') AS state"),
        expr("coalesce(postal_code, '') AS postal_code"),
        *passthrough_cols,
    )
    return parsed_df.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude != 0 OR longitude != 0)"
    )


def with_z_scores(locations: DataFrame, scaling: Scaling) -> DataFrame:
    """Add ``latitude_z`` and ``longitude_z`` by applying ``scaling`` to the coordinates."""
    return locations.selectExpr(
        "*", *(f"{scaling.scaled(name)} AS {name}_z" for name in COORDINATE_COLS)
    )


def standardize(locations: DataFrame) -> DataFrame:
    """Add coordinate z-scores so that latitude and longitude contribute equally to distances."""
    return with_z_scores(locations, Scaling.to_z_scores(locations, COORDINATE_COLS))


def compute_postal_densities(locations: DataFrame) -> DataFrame:
    """Count the locations in each postal code."""
    return locations.groupBy("postal_code").agg(count("*").alias("postal_density"))


def aggregate_by_state(businesses: DataFrame) -> DataFrame:
    """Count profiles and sum their stars per state, with or without a valid location. Missing stars count as 0."""
    return businesses.groupBy(expr("coalesce(state, '')").alias("state")).agg(
        count("*").alias("row_count"), F.sum(number_or_zero("stars")).alias("star_sum")
    )


def with_state_average(totals: DataFrame) -> DataFrame:
    """Replace ``star_sum`` with ``state_avg_stars`` in the output of :func:`aggregate_by_state`."""
    return totals.selectExpr(
        "state", "row_count", "star_sum / row_count AS state_avg_stars"
    )


def compute_state_averages(businesses: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the profile star ratings in each state."""
    return with_state_average(aggregate_by_state(businesses))
