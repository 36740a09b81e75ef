"""Geographic feature queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.geo.clusters import GeoClusters, sweep_cluster_counts
from starcast.geo.enrichment import with_location_features
from starcast.geo.locations import (
    compute_postal_densities,
    standardize,
    compute_state_averages,
    filter_valid_locations,
)
from starcast.geo.nearby import compute_nearby_stats
from starcast.geo.trends import compute_monthly_state_trends
from starcast.operators.ordering import get_latest_records
from starcast.sources.json_records import parse_records_of_kind
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table
from starcast.sources.text_lines import accepted

CANDIDATE_CLUSTER_COUNTS = (5, 10, 20, 40)

CLUSTER_ASSIGNMENT_COLS = (
    "latitude_z",
    "longitude_z",
    "geo_cluster",
    "centre_latitude_z",
    "centre_longitude_z",
)


def _read_valid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_locations(read_table(spark, data_dir, "businesses"))


def standardized_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business locations with valid coordinates, standardized for clustering."""
    return standardize(_read_valid_locations(spark, data_dir))


def postal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses with a valid location in each postal code."""
    return compute_postal_densities(_read_valid_locations(spark, data_dir))


def state_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean star rating of the business profiles in each state."""
    return compute_state_averages(read_table(spark, data_dir, "businesses"))


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every valid location to one of 20 geographic clusters."""
    locations = _read_valid_locations(spark, data_dir)
    return (
        GeoClusters.fit(locations)
        .assign(locations)
        .select("line_no", "business_id", *CLUSTER_ASSIGNMENT_COLS)
    )


def geo_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clusters for several values of k, to evaluate whether 20 suits the data."""
    return sweep_cluster_counts(
        _read_valid_locations(spark, data_dir), CANDIDATE_CLUSTER_COUNTS
    )


def location_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each test pair with its business's cluster, postal density and state average."""
    pairs = read_table(spark, data_dir, "ratings_test").drop("stars")
    clusters = GeoClusters.fit(_read_valid_locations(spark, data_dir))
    return with_location_features(
        pairs, read_table(spark, data_dir, "businesses"), clusters
    )


def new_location_clusters(
    spark: SparkSession, data_dir: str, clusters_path: str | None = None
) -> DataFrame:
    """Assign incoming businesses to the clusters saved at ``clusters_path``, so that a trained model stays valid.

    If no path is given, clusters are first fitted on the existing businesses and saved.
    """
    if clusters_path is None:
        clusters_path = f"{new_scratch_path(spark, 'geo')}/clusters.json"
        GeoClusters.fit(_read_valid_locations(spark, data_dir)).save(
            spark, clusters_path
        )
    incoming_df = accepted(
        parse_records_of_kind(read_table(spark, data_dir, "json_lines"), "business")
    )
    locations = get_latest_records(filter_valid_locations(incoming_df), "business_id")
    return (
        GeoClusters.load(spark, clusters_path)
        .assign(locations)
        .select("business_id", *CLUSTER_ASSIGNMENT_COLS)
    )


def nearby_business_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean stars of the other businesses within one kilometre of each business."""
    return compute_nearby_stats(read_table(spark, data_dir, "businesses"))


def regional_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly review volume and mean stars for each state."""
    return compute_monthly_state_trends(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )
