"""Tests for rating statistics, fold assignment, pagination and audience size estimates."""

import random

import numpy as np
import pytest

from starcast.ratings.audience import estimate_audience_sizes
from starcast.ratings.folds import assign_folds
from starcast.ratings.matrix import collect_partner_pages
from starcast.ratings.queries import approx_audience_size
from starcast.ratings.statistics import rating_statistics
from starcast.sources.tables import create_local_dataframe
from tests.helpers import (
    assert_rows,
    make_ratings_table,
    read_source_as_pandas,
    make_source_table,
)


def test_statistics_match_manually_computed_values(spark):
    ratings = make_ratings_table(
        spark,
        [("u1", "b1", 5.0), ("u2", "b1", 3.0), ("u1", "b2", 1.0), ("u1", "b2", 3.0)],
    )
    expected = [
        ("user", "u1", 3, 2, 3, 3, 3),
        ("user", "u2", 1, 1, 3, 3, 3),
        ("business", "b1", 2, 2, 4, 3, 23 / 7),
        ("business", "b2", 2, 1, 2, 3, 19 / 7),
    ]
    assert_rows(rating_statistics(ratings), expected)


@pytest.mark.parametrize("count", [0, 1, 2, 4, 2000])
def test_folds_are_contiguous_and_balanced_for_arbitrary_line_numbers(spark, count):
    rng = random.Random(count)
    line_numbers = [
        2**63 - 1,
        -(2**63),
        *rng.sample(range(2**40, 2**40 + 5000), 1998),
    ][:count]
    df = create_local_dataframe(spark, zip(line_numbers), "line_no bigint")
    folds = np.array_split(np.array(sorted(line_numbers), dtype=np.int64), 3)
    expected = {
        line_no: fold
        for fold, members in enumerate(folds)
        for line_no in members.tolist()
    }
    assert dict(df.select("line_no", assign_folds(df)).collect()) == expected


def test_partner_pages_are_deduplicated_and_sorted(spark, unmerged_partitions):
    users = ["", "A", "a", "\uff5e", "\U0001f600", *(f"u{i}" for i in range(95))]
    ratings = make_ratings_table(
        spark, [(user, "hot", 3.0) for user in users * 2] + [("a", "quiet", 1.0)]
    )
    pages = [sorted(users)[start : start + 30] for start in range(0, 100, 30)]
    expected = [
        ("hot", page_no, len(page), page) for page_no, page in enumerate(pages, 1)
    ] + [("quiet", 1, 1, ["a"])]
    assert_rows(
        collect_partner_pages(ratings, "business", "user", page_size=30), expected
    )


def test_small_audiences_are_counted_exactly(spark, data_dir):
    ratings = read_source_as_pandas(data_dir, "ratings_train")
    profiles = read_source_as_pandas(data_dir, "businesses").drop_duplicates(
        "business_id", keep="last"
    )
    states = ratings.business_id.map(profiles.set_index("business_id").state).fillna("")
    group_keys = {
        "business": ratings.business_id,
        "state": states,
        "all": np.full(len(ratings), ""),
    }
    expected = [
        (grain, group_id, len(users), users.nunique())
        for grain, key in group_keys.items()
        for group_id, users in ratings.user_id.groupby(key)
    ]
    assert_rows(approx_audience_size(spark, data_dir), expected)


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    businesses = make_source_table(spark, "businesses", [])
    without_duplicates, with_duplicates = (
        estimate_audience_sizes(
            spark.range(num_rows).selectExpr(
                "string(id % 90000) AS user_id", "'b' AS business_id"
            ),
            businesses,
        )
        .drop("rating_count")
        .collect()
        for num_rows in (90_000, 150_000)
    )
    assert sorted(without_duplicates) == sorted(with_duplicates)
    assert [row.user_estimate for row in without_duplicates] == pytest.approx(
        [90_000] * 3, rel=0.05
    )
