"""Tests for the 42 features against hand-computed values on a small dataset and against their SQL definition."""

import datetime
import math

import numpy as np
import pytest

from starcast.features.columns import MODEL_FEATURES, NUMERIC_FEATURES
from starcast.features.history import build_prior_review_features
from starcast.features.pairs import FeatureStore
from starcast.features.profiles import build_user_profile_features
from starcast.features.queries import training_feature_rows, user_feature_table
from starcast.models.queries import scaled_feature_vectors
from starcast.sources.files import read_json
from starcast.sources.schemas import RATINGS_SCHEMA
from starcast.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    assert_same_table,
    run_sql_definition,
    make_ratings_table,
    session_settings,
    make_site_tables,
    make_source_table,
)

PROFILE = {
    "review_count": 10,
    "fans": 2,
    "useful": 3,
    "funny": 1,
    "cool": 5,
    "compliment_hot": 2,
}
EXTRA_PROFILE_FIELDS = {
    "elite": "2015, 2016",
    "friends": "u2,u3,u4",
    "member_since": "2016-01-01",
    "compliment_photos": 3,
}
LOCATION = {"state": "NV", "postal_code": "89101"}
RECORDS = {
    "users": [
        {"user_id": "u1", "average_stars": 1.0, "fans": 99},
        {"user_id": "u1", "average_stars": 4.0, **PROFILE, **EXTRA_PROFILE_FIELDS},
        {
            "user_id": "u2",
            "average_stars": 2.0,
            "elite": "None",
            "friends": "",
            "member_since": "junk",
        },
    ],
    "businesses": [
        {
            "business_id": "b1",
            "stars": 4.0,
            "review_count": 8,
            "is_open": 1,
            "categories": "Restaurants, Fast Food",
        }
        | {"latitude": "36.0", "longitude": "-115.0", **LOCATION},
        {
            "business_id": "b2",
            "stars": 2.0,
            "review_count": 0,
            "categories": "Bars,Nightlife,Bars",
        }
        | {"latitude": "0", "longitude": "0", **LOCATION},
        {
            "business_id": "b3",
            "stars": 5.0,
            "review_count": 2,
            "is_open": 1,
            "latitude": "0",
            "longitude": "10.5",
        },
    ],
    "reviews": [
        {"business_id": "b1", "useful": 3, "funny": 1, "cool": 0},
        {"business_id": "b1", "cool": 4},
    ],
    "checkins": [
        {"business_id": "b1", "time": {"Mon-9": 50}},
        {"business_id": "b1", "time": {"Mon-9": 2, "Fri-20": 5, "Sun-0": None}},
        {"business_id": "b2", "time": {}},
    ],
    "tips": [
        {"user_id": "u1", "business_id": "b1", "likes": 3, "text": "caf\U0001f600"},
        {"user_id": "u9", "business_id": "b1", "text": "ok"},
        {"user_id": "u1", "business_id": "b9", "likes": 1},
    ],
    "photos": [
        *(
            {"business_id": "b1", "label": label}
            for label in ("food", "menu", "inside", None)
        ),
        {"business_id": "b9", "label": "drink"},
    ],
}

PAIRS = [("u1", "b1"), ("u2", "b2"), ("u1", "b3"), ("u9", "b9")]

# One line per feature group, with its values for each pair. u9 and b9 have activity but no profile, and b2 and
# b9 have no location, so they share the blank state and postal code with b3.
EXPECTED = [
    ([1.5, 0.5, 2], [0, 0, 0], [0, 0, 0], [0, 0, 0]),
    ([4, 10, 2, 3, 1, 5], [2, 0, 0, 0, 0, 0], [4, 10, 2, 3, 1, 5], [0] * 6),
    ([2, 3, 5, 4], [1, 0, 0, 0], [2, 3, 5, 4], [0] * 4),
    ([4, 8, 1, 2], [2, 0, 0, 1], [5, 2, 1, 0], [0] * 4),
    ([7], [0], [0], [0]),
    ([1.5, 3, 2], [0, 0, 0], [0, 0, 0], [1, 0, 1]),
    ([2, 2], [0, 0], [2, 2], [2, 1]),
    ([4, 0.25, 0, 0, 0, 0.25], [0] * 6, [0] * 6, [1, 0, 0, 0, 1, 0]),
    ([2, 1, 0, 1, 0, 0, 0, 0], [2, 0, 1, 0, 0, 0, 1, 0], [0] * 8, [0] * 8),
    ([1, 1, 3], [-1, 1, 5], [0, 1, 5], [-1, 1, 5]),
    ([2, 12], [4, 10 / 3], [10, 25], [0, 0]),
]


def test_features_match_expected_values_before_and_after_save_and_load(spark, tmp_path):
    original_store = FeatureStore.build(make_site_tables(spark, **RECORDS))
    original_store.save(spark, str(tmp_path))
    pairs_df = make_ratings_table(spark, [(*pair, 3.0) for pair in PAIRS])
    expected = [
        (*pair, *sum(groups, [])) for pair, groups in zip(PAIRS, zip(*EXPECTED))
    ]
    for store in (original_store, FeatureStore.load(spark, str(tmp_path))):
        features_df = store.attach(pairs_df)
        assert features_df.columns == [*RATINGS_SCHEMA, *MODEL_FEATURES]
        assert_rows(features_df.drop("line_no", "stars"), expected)


def test_location_features_use_defaults_without_location_data(spark):
    users = [{"user_id": "u", "average_stars": math.nan}]
    tables = make_site_tables(
        spark, businesses=[{"business_id": "b", "stars": 4.0, "state": ""}], users=users
    )
    row = (
        FeatureStore.build(tables)
        .attach(make_ratings_table(spark, [("u", "b", 3.0)]))
        .first()
    )
    assert {name: row[name] for name in MODEL_FEATURES if row[name] != 0} == {
        "biz_stars": 4,
        "geo_cluster": -1,
    }


def test_membership_years_are_relative_to_as_of_date(spark):
    users = make_source_table(
        spark, "users", [{"user_id": "u", "member_since": "2016-1-1"}]
    )
    assert (
        build_user_profile_features(users, datetime.date(2012, 1, 1))
        .first()
        .user_membership_years
        == -4
    )


def test_rerun_overwrites_saved_feature_table(spark, sample_dir, awkward_dir, tmp_path):
    for input_dir in (sample_dir, awkward_dir):
        user_feature_table(spark, input_dir, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == run_sql_definition(awkward_dir, "user_feature_table").num_rows
    )


def test_range_partitioning_skewed_histories_preserves_results(
    spark, data_dir, unmerged_partitions
):
    features_df = build_prior_review_features(read_table(spark, data_dir, "reviews"))
    assert_same_table(
        features_df, run_sql_definition(data_dir, "point_in_time_review_features")
    )


def test_review_order_is_independent_of_session_time_zone(spark):
    # Daylight saving time skipped from 02:00 to 03:00 in this time zone on this date.
    times = [
        datetime.datetime(2019, 3, 10, *time)
        for time in [(2, 30), (3, 15), (3, 30), (3, 30, 0, 1)]
    ]
    records = (
        {"review_id": str(n), "user_id": "u", "business_id": "b", "posted_at": t}
        for n, t in enumerate(times)
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        features_df = build_prior_review_features(
            make_source_table(spark, "reviews", records)
        )
        assert_rows(
            features_df.select("review_id", "user_prior_count"),
            [(str(n), n) for n in range(4)],
        )


@pytest.fixture(scope="module")
def defined_rows(data_dir):
    return (
        run_sql_definition(data_dir, "pair_quantities")
        .to_pandas()
        .sort_values(["dataset", "line_no"])
    )


def test_training_rows_match_sql_definition(spark, data_dir, defined_rows):
    actual = (
        training_feature_rows(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("line_no")
    )
    expected = defined_rows.query("dataset == 'train'")
    assert (
        actual[list(RATINGS_SCHEMA)].values.tolist()
        == expected[list(RATINGS_SCHEMA)].values.tolist()
    )
    np.testing.assert_allclose(
        actual[list(NUMERIC_FEATURES)], expected[list(NUMERIC_FEATURES)], atol=1e-9
    )
    assert set(actual.geo_cluster) <= set(range(-1, 20))


def test_vectors_are_min_max_scaled_by_training_ranges(
    spark, data_dir, defined_rows, tmp_path
):
    actual = (
        scaled_feature_vectors(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    actual = actual.sort_values(["dataset", "line_no"])
    train = defined_rows.query("dataset == 'train'")[list(NUMERIC_FEATURES)]
    expected = (defined_rows[list(NUMERIC_FEATURES)] - train.min()) / (
        train.max() - train.min()
    ).replace(0, 1)
    np.testing.assert_allclose(actual[list(NUMERIC_FEATURES)], expected, atol=1e-9)
    assert (
        actual.query("dataset == 'train'")[list(MODEL_FEATURES)]
        .stack()
        .between(0, 1)
        .all()
    )

    vectors = (
        spark.read.parquet(f"{tmp_path}/vectors")
        .orderBy("dataset", "line_no")
        .collect()
    )
    np.testing.assert_array_equal(
        [row.features.toArray() for row in vectors], actual[list(MODEL_FEATURES)]
    )
    assert (
        tuple(read_json(spark, f"{tmp_path}/ranges.json")["offsets"]) == MODEL_FEATURES
    )
