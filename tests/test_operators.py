"""Tests comparing the generic operators with plain Python results on data with one hot key."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from starcast.operators.joins import (
    intersect_members,
    lookup_join,
    merge_on_key,
    tiled_join,
)
from starcast.operators.ordering import (
    get_latest_records,
    top_k_per_group,
    with_exclusive_prefix_sums,
)
from starcast.operators.scaling import Scaling
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows, get_final_plan


def make_skewed_keys(count, seed):
    rng = random.Random(seed)
    return [
        "hot" if rng.random() < 0.5 else f"k{rng.randrange(12)}" for _ in range(count)
    ]


def test_lookup_join_returns_each_input_row_once(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), ("A", 3), ("", 4), (None, 5)], "key string, n int"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", "x"), ("", "y"), (None, "z")], "key string, found string"
    )
    expected = [
        ("a", 1, "x"),
        ("a", 2, "x"),
        ("A", 3, None),
        ("", 4, "y"),
        (None, 5, None),
    ]
    assert_rows(lookup_join(df, lookup_df, "key"), expected)


def test_merge_on_key_is_a_full_outer_join(spark):
    left = create_local_dataframe(spark, [("a", -1), ("b", None)], "key string, x int")
    right = create_local_dataframe(spark, [("a", 5), ("c", 6)], "key string, y int")
    assert_rows(
        merge_on_key([left, right], "key"),
        [("a", -1, 5), ("b", None, None), ("c", None, 6)],
    )


def test_tiled_join_emits_each_match_once_and_distributes_hot_key(spark):
    left, right = (
        list(zip(make_skewed_keys(count, count), range(count))) for count in (150, 90)
    )
    dfs = create_local_dataframe(
        spark, left, "key string, x int"
    ), create_local_dataframe(spark, right + right[:5], "key string, y int")
    joined = (
        tiled_join(*dfs, "key", tile_side=8)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = [
        (left_key, x, y)
        for left_key, x in left
        for right_key, y in right + right[:5]
        if left_key == right_key
    ]
    assert sorted(row[:3] for row in joined) == sorted(expected)
    if spark.sparkContext.defaultParallelism >= 4:
        assert max(Counter(row.task for row in joined).values()) < len(joined) / 2


def test_intersect_members_returns_common_members_per_pair(spark):
    rng = random.Random(1)
    left, right = (
        {(key, rng.randrange(60)) for key in make_skewed_keys(200, seed)}
        for seed in (1, 2)
    )
    pairs = {*zip(make_skewed_keys(40, 3), make_skewed_keys(40, 4)), ("unknown", "hot")}
    actual_df = intersect_members(
        create_local_dataframe(spark, pairs, "a string, b string"),
        create_local_dataframe(spark, left, "a string, member int"),
        create_local_dataframe(spark, right, "b string, member int"),
        "member",
    )
    expected = [
        (a, b, m)
        for a, b in pairs
        for m in range(60)
        if (a, m) in left and (b, m) in right
    ]
    assert_rows(actual_df.select("a", "b", "member"), expected)


def test_get_latest_records_returns_entire_latest_row(spark):
    latest_rows = [("a", 2**40, None), ("b", -3, "x")]
    assert_rows(
        get_latest_records(
            create_local_dataframe(
                spark,
                [*latest_rows, ("a", 1, "old")],
                "key string, line_no long, v string",
            ),
            "key",
        ),
        latest_rows,
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [desc("id")],
        2,
        "n",
    )
    assert_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_exclusive_prefix_sums_carry_across_range_partitions(
    spark, unmerged_partitions
):
    rows = [
        (key, index, None if index % 7 == 0 else index % 5)
        for index, key in enumerate(make_skewed_keys(600, 5))
    ]
    running_totals, expected = defaultdict(int), []
    for key, index, value in rows:
        expected.append((key, index, value, running_totals[key]))
        running_totals[key] += value or 0
    df = create_local_dataframe(
        spark, reversed(rows), "key string, place int, value int"
    )
    assert_rows(
        with_exclusive_prefix_sums(df, ["key"], ["place"], {"before": col("value")}),
        expected,
    )


def test_min_max_scaling_uses_training_range_without_clipping(spark):
    schema = "x double, constant double, endless double"
    train_df = create_local_dataframe(
        spark, [(0.0, 7.0, 1.0), (1.0, 7.0, 5.0), (2.0, 7.0, math.inf)], schema
    )
    scaling = Scaling.to_unit_range(train_df, train_df.columns)
    assert_rows(scaling.apply(train_df), [(0, 0, 0), (0.5, 0, 1), (1, 0, math.inf)])
    assert_rows(
        scaling.apply(create_local_dataframe(spark, [(4.0, 9.0, 3.0)], schema)),
        [(2, 2, 0.5)],
    )


def test_min_max_range_overflow_raises_with_column_name(spark):
    df = create_local_dataframe(spark, [(-1e308,), (1e308,)], "vast double")
    with pytest.raises(ValueError, match="vast"):
        Scaling.to_unit_range(df, ["vast"]).apply(df)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0.0, 2.0], [-1, 1]), ([0.1] * 3, [0] * 3), ([1e-200, 2e-200], [0, 0]), ([], [])],
)
def test_z_scores_use_population_stddev(spark, values, expected):
    df = create_local_dataframe(spark, zip(values), "x double")
    assert_rows(Scaling.to_z_scores(df, ["x"]).apply(df), zip(expected))
