"""Maintain all 42 features incrementally, applying batches of raw records without rereading historical rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from starcast.features import activity
from starcast.features.columns import BUSINESS_FEATURES, USER_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.features.profiles import (
    build_business_attribute_features,
    build_user_profile_features,
)
from starcast.geo.clusters import GeoClusters
from starcast.geo.enrichment import get_blank_region_features, with_regional_features
from starcast.geo.locations import (
    compute_postal_densities,
    aggregate_by_state,
    filter_valid_locations,
    with_state_average,
)
from starcast.operators.joins import merge_on_key, stack
from starcast.operators.ordering import get_latest_records
from starcast.sources.files import replace_table
from starcast.sources.json_records import RECORD_KINDS, parse_delivery
from starcast.sources.keyed_table import (
    INITIAL_LOAD,
    MERGE_LAST_NON_NULL,
    MERGE_SUM,
    KeyedTable,
)
from starcast.sources.scratch import materialize
from starcast.sources.tables import SiteTables
from starcast.sources.text_lines import (
    accepted,
    compute_fingerprint,
    rejected,
    filter_unprocessed_files,
)

KEY_COLS = ("side", "entity_id")

# These columns keep the latest non-null value on merge. All others are additive counts and sums.
LATEST_VALUE_COLS = ("user_profile", "business_profile", "place", "checkin_total")


class IncrementalFeatureStore:
    """Stores the latest profiles, the totals per user, business, postal code and state, and the processed file IDs.

    They share one table, so each batch updates all of them atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clusters: GeoClusters,
        as_of: datetime.date,
    ):
        self.table = KeyedTable(
            spark,
            f"{path}/totals",
            KEY_COLS,
            MERGE_SUM,
            dict.fromkeys(LATEST_VALUE_COLS, MERGE_LAST_NON_NULL),
        )
        self.quarantine = f"{path}/quarantine"
        self.clusters = clusters
        self.as_of = as_of

    def store(self, tables: SiteTables) -> None:
        """Run the initial load from the six source tables, unless it has already been applied."""
        self.table.update(INITIAL_LOAD, self._totals(tables))

    def apply(self, batch_df: DataFrame) -> tuple[FeatureStore, FeatureStore]:
        """Apply a batch's unprocessed files, quarantine invalid lines, and return the features before and after."""
        batch_id = compute_fingerprint(batch_df)
        if not self.table.has(batch_id):
            lines, new_files = filter_unprocessed_files(
                batch_df, _select_entity_type(self.table.read(), "file", "file_id")
            )
            parsed = parse_delivery(lines)
            rejected_df = stack(
                [rejected(records, "kind") for records in parsed.values()]
            )
            replace_table(rejected_df, f"{self.quarantine}/delivery={batch_id}")
            tables = SiteTables(
                **{
                    kind.table: accepted(parsed[label])
                    for label, kind in RECORD_KINDS.items()
                }
            )
            self.table.update(
                batch_id,
                stack([self._totals(tables), _to_state_rows(new_files, "file")]),
            )
        return self._features(self.table.read_around(batch_id)[0]), self.features()

    def features(self) -> FeatureStore:
        """Return the current features without fitting any model."""
        return self._features(self.table.read())

    def _totals(self, tables: SiteTables) -> DataFrame:
        locations = filter_valid_locations(tables.businesses)
        entity_dfs = [
            _to_state_rows(
                build_user_profile_features(tables.users, self.as_of),
                "user",
                "user_profile",
            ),
            _to_state_rows(activity.aggregate_tips(tables.tips, "user_id"), "user"),
            _to_state_rows(
                build_business_attribute_features(tables.businesses),
                "business",
                "business_profile",
            ),
            _to_state_rows(
                get_latest_records(locations, "business_id").drop("line_no"),
                "business",
                "place",
            ),
            _to_state_rows(activity.aggregate_reviews(tables.reviews), "business"),
            _to_state_rows(
                activity.aggregate_tips(tables.tips, "business_id"), "business"
            ),
            _to_state_rows(activity.aggregate_photos(tables.photos), "business"),
            _to_state_rows(activity.aggregate_checkins(tables.checkins), "business"),
            _to_state_rows(compute_postal_densities(locations), "postal_code"),
            _to_state_rows(aggregate_by_state(tables.businesses), "state"),
        ]
        return merge_on_key(entity_dfs, *KEY_COLS)

    def _features(self, totals: DataFrame) -> FeatureStore:
        totals = materialize(totals, "feature-totals")
        densities = _select_entity_type(
            totals, "postal_code", "postal_code", "postal_density"
        )
        state_averages = with_state_average(
            _select_entity_type(totals, "state", "state", "row_count", "star_sum")
        )
        locations = _select_entity_type(
            totals.filter("place IS NOT NULL"), "business", "business_id", "place.*"
        )
        users = _select_entity_type(
            totals,
            "user",
            "user_id",
            *_build_feature_exprs(USER_FEATURES, "user_profile"),
        )
        businesses = _select_entity_type(
            totals,
            "business",
            "business_id",
            *_build_feature_exprs(BUSINESS_FEATURES, "business_profile"),
        )
        enriched_df = businesses.join(
            with_regional_features(locations, densities, state_averages),
            "business_id",
            "left",
        )
        return FeatureStore.assemble(
            users,
            enriched_df,
            get_blank_region_features(densities, state_averages),
            self.clusters,
            self.as_of,
        )


def _to_state_rows(
    df: DataFrame, entity_type: str, struct_col: str | None = None
) -> DataFrame:
    """Convert ``df`` to state table rows keyed by its first column, optionally nesting the rest in ``struct_col``."""
    key_col, *value_cols = df.columns
    value_cols = [struct(*value_cols).alias(struct_col)] if struct_col else value_cols
    return df.select(
        lit(entity_type).alias("side"), col(key_col).alias("entity_id"), *value_cols
    )


def _select_entity_type(
    totals: DataFrame, entity_type: str, key_col: str, *columns: str
) -> DataFrame:
    return totals.filter(col("side") == entity_type).selectExpr(
        f"entity_id AS {key_col}", *columns
    )


def _build_feature_exprs(features: tuple[str, ...], profile_col: str) -> list[str]:
    profile_exprs = (
        f"coalesce({profile_col}.{name}, 0) AS {name}"
        for name in features
        if name not in activity.FEATURE_EXPRS
    )
    return [
        *profile_exprs,
        *activity.build_feature_exprs(
            [name for name in features if name in activity.FEATURE_EXPRS]
        ),
    ]
