"""Business location features: geographic cluster, postal density and state average star rating."""

from pyspark.sql import DataFrame

from starcast.geo.clusters import NO_CLUSTER, GeoClusters
from starcast.geo.locations import (
    compute_postal_densities,
    compute_state_averages,
    filter_valid_locations,
)
from starcast.operators.joins import lookup_join, stack
from starcast.operators.ordering import get_latest_records


def get_latest_locations(businesses: DataFrame) -> DataFrame:
    """Return each business's latest valid location, if any, with its ``postal_density`` and ``state_avg_stars``."""
    locations = filter_valid_locations(businesses)
    latest_df = get_latest_records(locations, "business_id").drop("line_no")
    return with_regional_features(
        latest_df,
        compute_postal_densities(locations),
        compute_state_averages(businesses),
    )


def with_regional_features(
    locations: DataFrame, densities: DataFrame, state_averages: DataFrame
) -> DataFrame:
    """Add ``postal_density`` and ``state_avg_stars`` to each location."""
    return lookup_join(
        lookup_join(locations, densities, "postal_code"),
        state_averages.drop("row_count"),
        "state",
    )


def get_missing_location_defaults(businesses: DataFrame) -> dict[str, int | float]:
    """Return the three default features for businesses that are unknown or have no valid location.

    See :func:`get_blank_region_features`.
    """
    return get_blank_region_features(
        compute_postal_densities(filter_valid_locations(businesses)),
        compute_state_averages(businesses),
    )


def get_blank_region_features(
    densities: DataFrame, state_averages: DataFrame
) -> dict[str, int | float]:
    """Return ``NO_CLUSTER`` with the density of the blank postal code and the average of the blank state.

    Both statistics are 0 if no business has a valid location.
    """
    region_stats = stack([densities, state_averages.filter("state = ''")])
    defaults_df = region_stats.selectExpr(
        "coalesce(max(postal_density) FILTER (WHERE postal_code = ''), 0) AS postal_density",
        "if(count(postal_density) > 0, coalesce(max(state_avg_stars), 0), 0) AS state_avg_stars",
    )
    return {"geo_cluster": NO_CLUSTER, **defaults_df.first().asDict()}


def with_location_features(
    df: DataFrame, businesses: DataFrame, clusters: GeoClusters
) -> DataFrame:
    """Add the state, postal code and three location features of each row's business."""
    defaults = {
        "state": "",
        "postal_code": "",
        **get_missing_location_defaults(businesses),
    }
    location_features = clusters.assign(get_latest_locations(businesses)).select(
        "business_id", *defaults
    )
    return (
        lookup_join(df, location_features, "business_id")
        .select(*df.columns, *defaults)
        .fillna(defaults)
    )
