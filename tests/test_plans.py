"""Tests for query plans on skewed data when no table is small enough to broadcast."""

import re

import pytest

from starcast.evaluation.errors import aggregate_errors
from starcast.features.profiles import business_features
from starcast.models.baseline import Baseline
from starcast.recommend.similarity import find_nearest_neighbours
from starcast.sources.tables import read_site
from tests.helpers import get_final_plan, session_settings

# Thresholds are scaled down to match the size of the test data.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def ratings(spark):
    """Yield skewed ratings: a third are for one business, and another third come from one user."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "id AS line_no",
            "if(id % 3 = 0, 'hot', md5(string(id % 4999))) AS user_id",
            "if(id % 3 = 1, 'hot', md5(string(id % 3001))) AS business_id",
            "double(pmod(hash(id), 5) + 1) AS stars",
        )


def count_skew_joins(df):
    return len(re.findall(r"SortMergeJoin\(skew=true\)", get_final_plan(df)))


def test_skew_joins_apply_between_aggregations_on_same_key(ratings):
    assert (
        count_skew_joins(
            aggregate_errors(Baseline.fit(ratings).predict(ratings), "business_id")
        )
        == 2
    )


def test_baseline_reads_each_rating_once(spark, ratings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    Baseline.fit(ratings.mapInArrow(count_rows, ratings.schema)).predict(
        ratings
    ).toArrow()
    assert rows_read.value == ratings.count()


def test_skew_joins_apply_when_attaching_features(ratings, training):
    features_df = training.store.attach(ratings).select(
        *ratings.columns, "rating_interaction"
    )
    assert count_skew_joins(features_df) == 2


def test_avoids_pair_explosion_for_user_who_rated_every_business(spark):
    """Generating every pair of this user's businesses would produce twenty billion pairs."""
    columns = "id AS line_no", "string(id) AS business_id"
    hot_user_df = spark.range(200_000).selectExpr(
        *columns, "'everywhere' AS user_id", "1D AS stars"
    )
    other_users_df = spark.range(2).selectExpr(
        *columns, "stack(2, 'u', 2D, 'v', 3D) AS (user_id, stars)"
    )
    assert sorted(
        find_nearest_neighbours(hot_user_df.union(other_users_df)).collect()
    ) == [("0", 1, "1", 3, 1), ("1", 1, "0", 3, 1)]


def test_pair_generation_skips_businesses_with_constant_ratings(spark):
    columns = (
        "id AS line_no",
        "string(id % 3) AS user_id",
        "string(id div 3) AS business_id",
        "4D AS stars",
    )
    assert find_nearest_neighbours(spark.range(600_000).selectExpr(*columns)).isEmpty()


def test_business_features_prune_review_text_column(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(business_features(read_site(spark, sample_dir)))
    (scan,) = (line for line in plan.splitlines() if "reviews.parquet" in line)
    assert scan.endswith(
        "ReadSchema: struct<business_id:string,useful:bigint,funny:bigint,cool:bigint>"
    )
