"""Feature store that provides the 42 model features for user-business pairs."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.features.columns import (
    BUSINESS_FEATURES,
    INTERACTION_FEATURES,
    MODEL_FEATURES,
)
from starcast.features.profiles import DEFAULT_AS_OF, business_features, user_features
from starcast.functions.numeric import sql_double
from starcast.geo.clusters import GeoClusters
from starcast.geo.enrichment import get_latest_locations, get_missing_location_defaults
from starcast.geo.locations import COORDINATE_COLS, filter_valid_locations
from starcast.operators.joins import lookup_join, filter_to_referenced_keys
from starcast.session import run_concurrently
from starcast.sources.files import read_json, replace_tables, write_json
from starcast.sources.scratch import materialize
from starcast.sources.tables import SiteTables

INTERACTION_EXPRS = {
    "rating_interaction": "user_avg_stars * (biz_stars / greatest(1, biz_review_count))",
    "geo_interaction": "biz_stars * state_avg_stars / greatest(1, abs(biz_stars - state_avg_stars))",
}


@dataclass(frozen=True)
class FeatureStore:
    """Precomputed feature tables with one row per user and per business, so enriching a pair takes two joins.

    Null or missing features fall back to their value in ``defaults``, or to 0 if there is none.
    """

    users: DataFrame
    businesses: DataFrame
    defaults: dict[str, float]
    clusters: GeoClusters
    as_of: datetime.date

    @classmethod
    def build(
        cls,
        site: SiteTables,
        clusters: GeoClusters | None = None,
        as_of: datetime.date = DEFAULT_AS_OF,
    ) -> "FeatureStore":
        """Compute the features and materialize them in the shared scratch directory. Fit ``clusters`` if not given."""
        businesses, clusters, users, defaults = run_concurrently(
            site.businesses.sparkSession,
            [
                lambda: materialize(
                    _build_business_features_with_location(site), "business-features"
                ),
                lambda: clusters
                or GeoClusters.fit(filter_valid_locations(site.businesses)),
                lambda: materialize(
                    user_features(site.users, site.tips, as_of), "user-features"
                ),
                lambda: get_missing_location_defaults(site.businesses),
            ],
        )
        return cls.assemble(users, businesses, defaults, clusters, as_of)

    @classmethod
    def assemble(
        cls,
        users: DataFrame,
        unclustered_df: DataFrame,
        defaults: dict,
        clusters: GeoClusters,
        as_of: datetime.date,
    ) -> "FeatureStore":
        """Create a store from ``unclustered_df``, which has business coordinates and all features but the cluster."""
        businesses = clusters.assign(unclustered_df).selectExpr(
            "business_id",
            *BUSINESS_FEATURES,
            "if(latitude IS NULL, NULL, geo_cluster) AS geo_cluster",
            "postal_density",
            "state_avg_stars",
            *COORDINATE_COLS,
        )
        return cls(users, businesses, defaults, clusters, as_of)

    def with_clusters(self, clusters: GeoClusters) -> "FeatureStore":
        """Return a copy with ``geo_cluster`` reassigned, for a model trained with different clusters."""
        return self.assemble(
            self.users,
            self.businesses.drop("geo_cluster"),
            self.defaults,
            clusters,
            self.as_of,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature store to ``path`` for use by other applications, overwriting any existing one."""
        replace_tables(path, users=self.users, businesses=self.businesses)
        self.clusters.save(spark, f"{path}/clusters.json")
        write_json(
            spark,
            f"{path}/features.json",
            {"defaults": self.defaults, "as_of": self.as_of.isoformat()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStore":
        """Load a feature store written to ``path`` by :meth:`save`."""
        users, businesses = (
            spark.read.parquet(f"{path}/{table}") for table in ("users", "businesses")
        )
        clusters = GeoClusters.load(spark, f"{path}/clusters.json")
        metadata = read_json(spark, f"{path}/features.json")
        return cls(
            users,
            businesses,
            metadata["defaults"],
            clusters,
            datetime.date.fromisoformat(metadata["as_of"]),
        )

    def narrowed_to(self, pairs_df: DataFrame) -> "FeatureStore":
        """Filter the store to the IDs referenced by ``pairs_df``, for enriching a small batch from a large store."""
        users = filter_to_referenced_keys(self.users, pairs_df, "user_id")
        businesses = filter_to_referenced_keys(self.businesses, pairs_df, "business_id")
        return replace(self, users=users, businesses=businesses)

    def attach(self, pairs_df: DataFrame) -> DataFrame:
        """Add the 42 features, in model input order, to rows that have a ``user_id`` and a ``business_id``.

        No rows are dropped or duplicated. Unknown IDs get the defaults, and no feature is null or NaN.
        """
        joined_df = lookup_join(
            lookup_join(pairs_df, self.users, "user_id"), self.businesses, "business_id"
        )
        stored_features = [
            name for name in MODEL_FEATURES if name not in INTERACTION_FEATURES
        ]
        return with_interactions(
            joined_df.selectExpr(*pairs_df.columns, *self.or_default(stored_features))
        )

    def or_default(self, features: Sequence[str]) -> list[str]:
        """Return SQL expressions that select ``features`` as doubles, filling outer join nulls with defaults."""
        return [
            f"coalesce({name}, {sql_double(self.defaults.get(name, 0))}) AS {name}"
            for name in features
        ]


def with_interactions(df: DataFrame) -> DataFrame:
    """Add or recompute the two interaction features."""
    return df.withColumns(
        {
            name: expr(f"nanvl({formula}, 0D)")
            for name, formula in INTERACTION_EXPRS.items()
        }
    )


def _build_business_features_with_location(site: SiteTables) -> DataFrame:
    locations_df = get_latest_locations(site.businesses).drop("state", "postal_code")
    return business_features(site).join(locations_df, "business_id", "left")
