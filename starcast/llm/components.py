"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from starcast.operators.joins import lookup_join
from starcast.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column ``pairs``; root is the component's smallest node.

    The number of iterations is logarithmic in component size, even for long chains. Each iteration uses only min
    aggregations and joins, so node degree is unbounded, and its result is materialized in the shared directory.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(oriented.filter("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(edges, _get_min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
