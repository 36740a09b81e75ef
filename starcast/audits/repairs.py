"""Detect malformed ids and bad business coordinates, which silently produce default or misleading features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, expr, least, lit, lower, when

from starcast.functions.text import WHITE_SPACE, finite_number
from starcast.geo.locations import COORDINATE_COLS, filter_valid_locations
from starcast.operators.joins import lookup_join

# Maximum distance in degrees, along either axis, between a business and its state's reference point.
MAX_STATE_DEVIATION = 10


def find_unmatched_ids(ratings: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Return the ids in ``ratings`` that have no profile, with the number of profile ids matching after normalization.

    Normalization ignores case and surrounding whitespace or quotes. ``suggested_id`` is set if exactly one id matches.
    """
    profile_ids = profiles.select(key).distinct()
    normalized_id = lower(btrim(key, lit(WHITE_SPACE + '"'))).alias("spelling")
    candidates = profile_ids.groupBy(normalized_id).agg(
        count("*").alias("similar_ids"), F.min(key).alias("first_id")
    )
    unmatched_ids = (
        ratings.groupBy(key)
        .count()
        .join(profile_ids, key, "left_anti")
        .select("*", normalized_id)
    )
    return lookup_join(unmatched_ids, candidates, "spelling").selectExpr(
        f"{key} AS entity_id",
        "count AS rating_count",
        "coalesce(similar_ids, 0) AS similar_ids",
        "if(similar_ids = 1, first_id, NULL) AS suggested_id",
    )


def find_location_anomalies(
    businesses: DataFrame, max_deviation: float = MAX_STATE_DEVIATION
) -> DataFrame:
    """Return profile rows with invalid or suspicious coordinates, with the reason in ``fault``.

    Clustering excludes 'unreadable' and 'placeholder' rows but still uses 'off_globe', 'far_from_state' and
    'swapped' rows. A 'swapped' row would be near its state with latitude and longitude exchanged. A state's
    reference point is the center of its densest one-degree grid cell, which is robust to outliers.
    """
    valid_locations = filter_valid_locations(businesses).filter(
        "state != '' AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    state_centers = (
        valid_locations.groupBy(
            "state",
            expr("floor(latitude) + 0.5D AS y"),
            expr("floor(longitude) + 0.5D AS x"),
        )
        .count()
        .groupBy("state")
        .agg(expr("min(struct(-count, y, x)) AS heart"))
    )
    latitude, longitude = (finite_number(col(name)) for name in COORDINATE_COLS)

    def is_near_state(lat: Column, lon: Column) -> Column:
        lon_diff = F.abs(lon - col("heart.x"))
        return (F.abs(lat - col("heart.y")) <= max_deviation) & (
            least(lon_diff, F.abs(360 - lon_diff)) <= max_deviation
        )

    lat, lon = col("_y"), col("_x")
    anomaly_type = (
        when(lat.isNull() | lon.isNull(), "unreadable")
        .when((lat == 0) & (lon == 0), "placeholder")
        .when(~is_near_state(lat, lon) & is_near_state(lon, lat), "swapped")
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "off_globe")
        .when(~is_near_state(lat, lon), "far_from_state")
    )
    joined_df = lookup_join(
        businesses.withColumns({"_y": latitude, "_x": longitude}),
        state_centers,
        "state",
    )
    return joined_df.select(
        "line_no", "business_id", "state", *COORDINATE_COLS, anomaly_type.alias("fault")
    ).dropna(subset="fault")
