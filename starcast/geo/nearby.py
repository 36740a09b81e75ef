"""Radius search around each business that avoids all-pairs comparisons in dense areas.

Businesses with identical coordinates are pre-aggregated. Locations are converted to 3D Cartesian points, which
avoids special cases at the date line and poles, and bucketed into a cubic grid. A pair of neighbouring cells is
resolved from its bounding boxes if it is entirely inside or outside the radius. Otherwise, sparse cells are compared
point by point, and dense cells are subdivided and classified again.
"""

import math
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starcast.functions.numeric import nan_as_null, sql_double
from starcast.geo.locations import COORDINATE_COLS, filter_valid_locations
from starcast.operators.joins import lookup_join, spread, stack, tiled_join
from starcast.operators.ordering import get_latest_records
from starcast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
MAX_COMPARISONS = 65_536

AXES = ("x", "y", "z")
AGG_COLS = ("businesses", "rated", "star_sum")


def compute_nearby_stats(
    businesses: DataFrame,
    radius_km: float = 1.0,
    most_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Compute, for each business, the count and mean stars of other businesses within ``radius_km``.

    Uses great-circle distance from each business's latest valid location. A business is excluded if that location's
    latitude or longitude is out of range.
    """
    locations = (
        get_latest_records(filter_valid_locations(businesses, "stars"), "business_id")
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .select("business_id", *COORDINATE_COLS, nan_as_null("stars").alias("stars"))
    )
    nearby_totals = _aggregate_within_radius(
        materialize(_aggregate_by_location(locations, radius_km), "spots"),
        most_comparisons,
    )
    return lookup_join(locations, nearby_totals, *COORDINATE_COLS).selectExpr(
        "business_id",
        "businesses - 1 AS nearby_count",
        "try_divide(star_sum - coalesce(stars, 0), rated - int(stars IS NOT NULL)) AS nearby_avg_stars",
    )


def _aggregate_by_location(locations: DataFrame, radius_km: float) -> DataFrame:
    """Aggregate by location and add Cartesian coordinates, scaled so that the search radius has chord length 1."""
    scaled_earth_radius = sql_double(
        1 / (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2))
    )
    totals = locations.groupBy(*COORDINATE_COLS).agg(
        F.count("*").alias("businesses"),
        F.count("stars").alias("rated"),
        F.sum("stars").alias("star_sum"),
    )
    return totals.selectExpr(
        "*",
        f"{scaled_earth_radius} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{scaled_earth_radius} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{scaled_earth_radius} * sin(radians(latitude)) AS z",
    )


def _aggregate_within_radius(points: DataFrame, most_comparisons: int) -> DataFrame:
    """Sum the totals of all points within the radius of each point, including the point itself."""
    sum_exprs = [F.sum(name).alias(name) for name in AGG_COLS]
    offsets = product((-1, 0, 1), repeat=3)
    neighbours = (
        f"struct(here.x + {x} AS x, here.y + {y} AS y, here.z + {z} AS z)"
        for x, y, z in offsets
    )
    cells = points.selectExpr(f"{_grid_cell_expr(0)} AS here").distinct()
    pairs = spread(cells, F.hash("here")).selectExpr(
        "here", f"explode(array({', '.join(neighbours)})) AS there"
    )

    partial_totals = []
    for level in count():
        cell_points = points.selectExpr("*", f"{_grid_cell_expr(level)} AS here")
        pairs = materialize(
            _classify_cell_pairs(pairs, cell_points, most_comparisons), "cell-pairs"
        )

        cell_totals = pairs.filter("verdict = 'within'").groupBy("here").agg(*sum_exprs)
        partial_totals.append(
            lookup_join(
                cell_points.select("here", *COORDINATE_COLS),
                cell_totals,
                "here",
                how="inner",
            ).drop("here")
        )
        partial_totals.append(
            _join_points_within_radius(
                pairs.filter("verdict = 'compare'").select("here", "there"), cell_points
            )
        )

        dense_pairs = pairs.filter("verdict = 'halve'").select("here", "there")
        if dense_pairs.isEmpty():
            return stack(partial_totals).groupBy(*COORDINATE_COLS).agg(*sum_exprs)
        pairs = _subdivide_cell_pairs(dense_pairs, points, level)


def _grid_cell_expr(level: int) -> str:
    return (
        f"struct({', '.join(f'floor({axis} * {2**level}) AS {axis}' for axis in AXES)})"
    )


def _classify_cell_pairs(
    pairs: DataFrame, cell_points: DataFrame, most_comparisons: int
) -> DataFrame:
    """Prune empty and out-of-range cell pairs, then add the next action (``verdict``) and the totals of ``there``."""
    bbox_sql = ", ".join(
        f"min({axis}) AS {axis}_low, max({axis}) AS {axis}_high" for axis in AXES
    )
    totals_sql = ", ".join(f"sum({name}) AS {name}" for name in AGG_COLS)
    cells = cell_points.groupBy("here").agg(
        expr(f"struct(count(*) AS spots, {bbox_sql}, {totals_sql})").alias("a")
    )
    joined_df = lookup_join(
        lookup_join(pairs, cells.toDF("there", "b"), "there", how="inner"),
        cells,
        "here",
        how="inner",
    )

    min_dist_sq = " + ".join(
        f"pow(greatest(a.{n}_low - b.{n}_high, b.{n}_low - a.{n}_high, 0), 2)"
        for n in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(a.{n}_high - b.{n}_low, b.{n}_high - a.{n}_low), 2)"
        for n in AXES
    )
    action_sql = f"""CASE WHEN {max_dist_sq} <= 1 THEN 'within'
                       WHEN double(a.spots) * b.spots <= {most_comparisons} THEN 'compare' ELSE 'halve' END"""
    return joined_df.filter(f"{min_dist_sq} <= 1").selectExpr(
        "here", "there", f"{action_sql} AS verdict", *(f"b.{name}" for name in AGG_COLS)
    )


def _join_points_within_radius(pairs: DataFrame, cell_points: DataFrame) -> DataFrame:
    """Join each point in cell ``here`` to the totals of every point in cell ``there`` that is within the radius."""
    query_points = lookup_join(
        cell_points.select("here", *COORDINATE_COLS, *AXES), pairs, "here", how="inner"
    ).drop("here")
    candidates = cell_points.selectExpr(
        "here AS there", *(f"{axis} AS other_{axis}" for axis in AXES), *AGG_COLS
    )
    dist_sq = " + ".join(f"pow({axis} - other_{axis}, 2)" for axis in AXES)
    return (
        tiled_join(query_points, candidates, "there")
        .filter(f"{dist_sq} <= 1")
        .select(*COORDINATE_COLS, *AGG_COLS)
    )


def _subdivide_cell_pairs(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Replace each cell pair with all pairs of its non-empty child cells (at most eight children per cell)."""
    child_cells = points.selectExpr(
        _grid_cell_expr(level), _grid_cell_expr(level + 1)
    ).distinct()
    for key in ("here", "there"):
        pairs = (
            lookup_join(pairs, child_cells.toDF(key, "half"), key, how="inner")
            .drop(key)
            .withColumnRenamed("half", key)
        )
    return pairs
