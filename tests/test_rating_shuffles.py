"""Tests for per-user and per-business aggregations: shuffle cost and consistent results for hot and non-hot keys."""

import pytest

from starcast.operators import hot_keys
from starcast.operators.hot_keys import split_by_hot_keys
from starcast.ratings import statistics
from starcast.ratings.matrix import collect_partner_lists
from starcast.ratings.statistics import PAIR_KEYS, rating_statistics, rating_totals
from tests.helpers import (
    assert_rows,
    assert_same_table,
    get_final_plan,
    make_ratings_table,
    measure_shuffle_bytes,
)

NUM_RATINGS = 60_000
EDGE_CASE_IDS = ["", " a", "A", "a", "a ", "ab", "\uff5e", "\U0001f600"]


def generate_ratings(spark, hot_user="false", hot_business="false"):
    """Generate synthetic ratings with 32-character IDs. Rows matching a SQL predicate share the ID ``hot``."""
    return spark.range(0, NUM_RATINGS, 1, 4).selectExpr(
        f"if({hot_user}, 'hot', md5(string(pmod(hash(id, 1), 6000)))) AS user_id",
        f"if({hot_business}, 'hot', md5(string(pmod(hash(id, 2), 3000)))) AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )


@pytest.fixture(
    params=[0, 10, hot_keys.HARMLESS_ROWS], ids=["all hot", "some hot", "none hot"]
)
def any_hot_ids(request, monkeypatch):
    """Patch the hot key threshold so that all, some or none of the IDs in a small table count as hot."""
    monkeypatch.setattr(hot_keys, "HARMLESS_ROWS", request.param)


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_split_isolates_hot_key_without_dropping_rows(spark, hot_id):
    ratings = generate_ratings(spark, hot_user="id % 5 = 0").replace(
        {"hot": hot_id}, subset="user_id"
    )
    non_hot_counts, hot_counts = (
        dict(df.groupBy("user_id").count().collect())
        for df in split_by_hot_keys(ratings, "user_id")
    )
    assert hot_counts == {hot_id: NUM_RATINGS / 5}
    assert (
        hot_id not in non_hot_counts
        and sum(non_hot_counts.values()) == NUM_RATINGS * 4 / 5
    )


def test_partner_lists_shuffle_non_hot_keys_once(spark, tmp_path):
    ratings = generate_ratings(spark)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path,
        lambda: collect_partner_lists(ratings, "user", "business").toArrow(),
    )
    assert 0 < shuffle_bytes / NUM_RATINGS < 70
    assert (
        get_final_plan(collect_partner_lists(ratings, "user", "business")).count(
            "Exchange"
        )
        == 1
    )


def test_partner_lists_shuffle_only_hot_keys_twice(spark, tmp_path):
    ratings = generate_ratings(spark, hot_business="id % 5 = 0")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path,
        lambda: collect_partner_lists(ratings, "business", "user").toArrow(),
    )
    assert 0 < shuffle_bytes / NUM_RATINGS < 70
    users_by_business = ratings.toPandas().groupby("business_id").user_id
    expected = [
        (business, users.nunique(), sorted(set(users)))
        for business, users in users_by_business
    ]
    assert_rows(collect_partner_lists(ratings, "business", "user"), expected)


def test_hot_key_list_concatenates_partial_lists_without_extra_copy(spark):
    plan = get_final_plan(
        collect_partner_lists(
            generate_ratings(spark, hot_business="true"), "business", "user"
        )
    )
    last_stage = plan.partition("Exchange")[0]
    assert "collect_list(run" in last_stage
    assert "collect_set" not in last_stage and "Project" not in last_stage


def test_partner_lists_keep_null_keys_and_drop_null_and_duplicate_partners(
    spark, any_hot_ids
):
    pairs = [
        (user, business)
        for user in ("busy", None)
        for business in [*EDGE_CASE_IDS, None] * 2
    ]
    pairs += [("", "b"), ("", "b"), ("", "a"), ("lone", None)]
    ratings = make_ratings_table(spark, [(*pair, 3.0) for pair in reversed(pairs)])
    expected = [
        ("busy", 8, EDGE_CASE_IDS),
        (None, 8, EDGE_CASE_IDS),
        ("", 2, ["a", "b"]),
        ("lone", 0, []),
    ]
    assert_rows(collect_partner_lists(ratings, "user", "business"), expected)


def test_partner_lists_handle_empty_input(spark):
    lists_df = collect_partner_lists(make_ratings_table(spark, []), "user", "business")
    assert lists_df.dtypes == [
        ("user_id", "string"),
        ("business_count", "bigint"),
        ("business_ids", "array<string>"),
    ]
    assert_rows(lists_df, [])


def test_statistics_aggregate_by_user_before_second_shuffle(
    spark, tmp_path, unmerged_partitions, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    ratings = generate_ratings(spark)
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path, lambda: rating_statistics(ratings).toArrow()
    )
    assert 0 < shuffle_bytes / NUM_RATINGS < 90
    assert get_final_plan(rating_statistics(ratings)).count("Exchange") == 2


def test_totals_colocate_non_hot_users_and_distribute_hot_user(spark, monkeypatch):
    monkeypatch.setattr(statistics, "RATINGS_PER_TASK", 2000)
    ratings = generate_ratings(spark, hot_user="id % 5 < 2", hot_business="id % 5 = 0")
    totals = rating_totals(ratings, *PAIR_KEYS, together="user_id")
    assert_same_table(totals, rating_totals(ratings, *PAIR_KEYS))

    totals_pdf = totals.selectExpr("*", "spark_partition_id() AS task").toPandas()
    partitions_per_user = totals_pdf.groupby("user_id").task.nunique()
    assert partitions_per_user.drop("hot").max() == 1
    assert totals_pdf.groupby("task").size().max() < 2000
    plan = get_final_plan(totals)
    assert plan.count("Exchange") == 2 and "partial_count" in plan


def test_statistics_count_null_ids_null_stars_and_duplicate_rows(spark, any_hot_ids):
    rows = [("busy", "b", 3.0)] * 12 + [
        ("busy", None, 5.0),
        ("busy", None, None),
        ("", "", None),
    ]
    rows += [(None, "b", 1.0), (None, None, 2.0), (None, None, 4.0)]
    expected = [
        ("user", "busy", 14, 2, 41 / 14, 3, 56 / 19),
        ("user", "", 1, 1, None, 3, None),
        ("user", None, 3, 2, 7 / 3, 3, 22 / 8),
        ("business", "b", 13, 2, 37 / 13, 3, 52 / 18),
        ("business", "", 1, 1, None, 3, None),
        ("business", None, 4, 2, 11 / 4, 3, 26 / 9),
    ]
    assert_rows(rating_statistics(make_ratings_table(spark, rows)), expected)


def test_statistics_handle_empty_input(spark):
    assert_rows(rating_statistics(make_ratings_table(spark, [])), [])
