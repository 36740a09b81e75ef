"""Features from user and business profiles, and the per-entity feature tables.

Profiles are deduplicated by ID, keeping the latest record. Long text columns are reduced to numeric features before
deduplication so they are never shuffled. Star averages are taken directly from the profiles: if they include held-out
ratings, the leakage makes error estimates optimistic.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, datediff, lit, size

from starcast.features import activity
from starcast.features.columns import (
    BUSINESS_FEATURES,
    FLAGGED_CATEGORIES,
    USER_FEATURES,
    USER_NUMERIC_FIELDS,
)
from starcast.functions.numeric import number_or_zero
from starcast.functions.text import calendar_date, distinct_pieces, count_split_parts
from starcast.operators.joins import lookup_join, merge_on_key
from starcast.operators.ordering import get_latest_records
from starcast.sources.schemas import COMPLIMENT_COLUMNS
from starcast.sources.tables import SiteTables

DEFAULT_AS_OF = datetime.date(2020, 1, 1)
DAYS_PER_YEAR = 365.25


def get_latest_profiles(
    profiles: DataFrame, key: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``key``, with ``columns`` computed from its latest profile."""
    projected_df = profiles.select(
        key, "line_no", *(expr.alias(name) for name, expr in columns.items())
    )
    return get_latest_records(projected_df, key).drop("line_no")


def with_state(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``state`` from the latest profile of each row's business, or ``''`` if it is missing."""
    states_df = get_latest_profiles(businesses, "business_id", {"state": col("state")})
    return lookup_join(df, states_df, "business_id").fillna({"state": ""})


def user_numeric_exprs() -> dict[str, Column]:
    """Return expressions for the six numeric features copied from the user profile."""
    return {
        feature: number_or_zero(column)
        for feature, column in USER_NUMERIC_FIELDS.items()
    }


def build_user_profile_features(
    users: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the ten profile features per user. Membership is measured to ``as_of``, or is 0 without a valid date."""
    membership_days = datediff(lit(as_of), calendar_date(col("member_since")))
    derived_exprs = {
        "user_elite_count": count_split_parts(col("elite"), ","),
        "user_friend_count": count_split_parts(col("friends"), ","),
        "user_compliments": F.expr(
            " + ".join(f"coalesce({name}, 0)" for name in COMPLIMENT_COLUMNS)
        ),
        "user_membership_years": coalesce(membership_days / DAYS_PER_YEAR, lit(0.0)),
    }
    return get_latest_profiles(users, "user_id", user_numeric_exprs() | derived_exprs)


def build_business_profile_features(businesses: DataFrame) -> DataFrame:
    """Build the profile features per business: stars, review count, open flag and category token count."""
    return get_latest_profiles(businesses, "business_id", _business_profile_exprs())


def build_category_features(
    businesses: DataFrame, flagged_categories: Mapping[str, str] = FLAGGED_CATEGORIES
) -> DataFrame:
    """Build the distinct category count and a 0/1 flag for each of ``flagged_categories`` per business."""
    return get_latest_profiles(
        _with_category_set(businesses),
        "business_id",
        _category_exprs(flagged_categories),
    )


def build_business_attribute_features(businesses: DataFrame) -> DataFrame:
    """Build the combined profile and category features per business."""
    feature_exprs = _business_profile_exprs() | _category_exprs(FLAGGED_CATEGORIES)
    return get_latest_profiles(
        _with_category_set(businesses), "business_id", feature_exprs
    )


def user_features(
    users: DataFrame, tips: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the twelve features for every user with a profile or a tip."""
    return _merge(
        [
            build_user_profile_features(users, as_of),
            activity.compute_user_tip_stats(tips),
        ],
        "user_id",
        USER_FEATURES,
    )


def business_features(site: SiteTables) -> DataFrame:
    """Build the 25 features for every business with a profile or any activity."""
    feature_dfs = [
        build_business_attribute_features(site.businesses),
        activity.compute_review_vote_means(site.reviews),
        activity.aggregate_checkins(site.checkins),
        activity.compute_business_tip_stats(site.tips),
        activity.compute_photo_label_shares(site.photos),
    ]
    return _merge(feature_dfs, "business_id", BUSINESS_FEATURES)


def _merge(
    feature_dfs: Sequence[DataFrame], key: str, features: Sequence[str]
) -> DataFrame:
    return merge_on_key(feature_dfs, key).selectExpr(
        key, *(f"coalesce({name}, 0) AS {name}" for name in features)
    )


def _business_profile_exprs() -> dict[str, Column]:
    return {
        "biz_stars": number_or_zero("stars"),
        "biz_review_count": number_or_zero("review_count"),
        "biz_is_open": F.expr("coalesce(is_open, 0)"),
        "biz_category_tokens": count_split_parts(col("categories"), ", "),
    }


def _with_category_set(businesses: DataFrame) -> DataFrame:
    return businesses.withColumn("category_set", distinct_pieces(col("categories")))


def _category_exprs(flagged_categories: Mapping[str, str]) -> dict[str, Column]:
    flag_exprs = {
        flag: array_contains("category_set", name).cast("bigint")
        for flag, name in flagged_categories.items()
    }
    return {"category_count": size("category_set").cast("bigint"), **flag_exprs}
