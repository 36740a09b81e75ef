"""Tests for co-rating aggregation over business pairs: shuffle cost and correctness of each strategy."""

import pytest

from starcast.recommend import similarity
from starcast.recommend.similarity import (
    predict_from_neighbours,
    similarities,
    materialize_cells,
)
from starcast.sources.tables import read_table
from tests.helpers import assert_same_table, run_sql_definition, measure_shuffle_bytes


def test_rarely_co_rated_pairs_do_not_shuffle_ids_or_sums(spark, tmp_path):
    ratings = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS line_no",
        "md5(string(id % 200)) AS user_id",
        "md5(string(pmod(hash(id, 1), 3000))) AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )
    pairs = ratings.filter("line_no % 3 = 0").drop("stars")
    num_co_ratings = 200 * 100 * 99 / 2
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path, lambda: predict_from_neighbours(pairs, ratings).toArrow()
    )
    assert 0 < shuffle_bytes / num_co_ratings < 24


@pytest.mark.parametrize("busy_from", [1, similarity.HIGH_ACTIVITY_THRESHOLD])
def test_aggregating_popular_businesses_separately_preserves_similarities(
    spark, awkward_dir, monkeypatch, busy_from
):
    cells = materialize_cells(read_table(spark, awkward_dir, "ratings_train"))
    rater_counts = (
        cells.groupBy("business_id")
        .count()
        .filter(f"count >= {similarity.MIN_SHARED_USERS}")
    )
    monkeypatch.setattr(
        similarity,
        "POPULAR_FROM",
        rater_counts.selectExpr("int(median(count)) + 1").first()[0],
    )
    assert_same_table(
        similarities(cells, busy_from=busy_from),
        run_sql_definition(awkward_dir, "positive_similarities"),
    )
