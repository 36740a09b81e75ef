"""Tests that incremental loads are idempotent and do not reread historical rows. All deliveries are synthetic."""

import json
import shutil
from functools import partial

import numpy as np
import pytest

from starcast.catalog import discover_jobs
from starcast.features.columns import NUMERIC_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.incremental.features import IncrementalFeatureStore
from starcast.incremental.totals import ActivityFeatures, RatingStatistics
from starcast.incremental.upserts import BusinessProfiles
from starcast.plans.rescoring import rescore
from starcast.sources.json_records import RECORD_KINDS, load_record_lines
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.tables import SiteTables, read_record_lines, read_site, read_table
from tests.helpers import (
    assert_rows,
    assert_same_table,
    run_sql_definition,
    make_ratings_table,
    run_actions_concurrently,
    make_site_tables,
    make_source_table,
    write_records,
)

JOBS = [
    "business_profile_upsert",
    "rating_matrix_upsert",
    "rating_statistics_increment",
    "activity_feature_refresh",
]


@pytest.fixture(scope="module")
def reruns(spark, awkward_dir, tmp_path_factory):
    """Run each job, then rerun it on its saved state with every source table emptied except the deliveries."""
    deliveries_only_dir = tmp_path_factory.mktemp("emptied")
    state_dir = tmp_path_factory.mktemp("stores")
    for name in TABLE_SCHEMAS:
        if name.endswith("_lines"):
            shutil.copy(f"{awkward_dir}/{name}.parquet", deliveries_only_dir)
        else:
            write_records(f"{deliveries_only_dir}/{name}.parquet", name, [])

    def run_twice(name):
        job = partial(discover_jobs()[name], spark, output=f"{state_dir}/{name}")
        job(awkward_dir)
        return job(str(deliveries_only_dir)).toArrow()

    return run_actions_concurrently({name: partial(run_twice, name) for name in JOBS})


def make_json_delivery(spark, kind, *records):
    lines_df = make_source_table(
        spark,
        "json_lines",
        ({"kind": kind, "line": json.dumps(record)} for record in records),
    )
    return lines_df.withColumn("file_name", lines_df.kind)


@pytest.mark.parametrize("name", JOBS)
def test_replaying_a_delivery_is_idempotent(reruns, awkward_dir, name):
    assert_same_table(reruns[name].result(), run_sql_definition(awkward_dir, name))


def test_file_replayed_with_new_files_is_not_double_counted(spark, tmp_path):
    def make_rating_delivery(**ratings):
        lines = (
            {"file_name": name, "line": line}
            for name, rating in ratings.items()
            for line in ("header", rating)
        )
        return make_source_table(spark, "rating_lines", lines)

    statistics = RatingStatistics(spark, str(tmp_path))
    statistics.store(make_ratings_table(spark, [("u", "b", 1.0)]))
    statistics.add(make_rating_delivery(monday="u,b,3"))
    statistics.add(make_rating_delivery(monday="u,b,3", tuesday="v,b,5"))
    expected = [
        ("business", "b", 3, 2, 3, 3),
        ("user", "u", 2, 1, 3, 19 / 7),
        ("user", "v", 1, 1, 3, 20 / 6),
    ]
    assert_rows(statistics.read(), expected)


def test_latest_checkin_record_is_retained_after_later_activity(spark, tmp_path):
    site = make_site_tables(
        spark, checkins=[{"business_id": "b", "time": {"Mon-0": 9}, "line_no": 99}]
    )
    features = ActivityFeatures(spark, str(tmp_path))
    features.store(site.reviews, site.tips, site.photos, site.checkins)
    features.add(
        make_json_delivery(spark, "checkin", {"business_id": "b", "time": {"Mon-0": 4}})
    )
    features.add(
        make_json_delivery(
            spark, "review", {"business_id": "b", "useful": "3"}, {"business_id": "b"}
        )
    )
    assert_rows(
        features.read().select("added_count", "checkin_total", "review_useful_avg"),
        [(3, 4, 1.5)],
    )


def test_replayed_delivery_does_not_overwrite_newer_data(spark, tmp_path):
    profiles = BusinessProfiles(spark, str(tmp_path))
    profiles.store(
        make_source_table(
            spark, "businesses", [{"business_id": "b", "name": "stored", "state": "QN"}]
        )
    )
    for name in ("older", "newer", "older"):
        profiles.merge(
            name,
            make_json_delivery(
                spark,
                "business",
                {"business_id": "b", "name": name},
                {"business_id": 7},
            ),
        )
    assert_rows(
        profiles.table.read().select("business_id", "name", "state"),
        [("b", "newer", None)],
    )
    expected_quarantined = [
        (1, '{"business_id": 7}', "missing_field", name) for name in ("older", "newer")
    ]
    assert_rows(spark.read.parquet(profiles.quarantine), expected_quarantined)


def test_reused_file_name_with_new_content_is_ingested(spark, tmp_path):
    statistics = RatingStatistics(spark, str(tmp_path))
    statistics.store(make_ratings_table(spark, []))
    for rating in ("u,b,1", "u,b,5", "u,b,1"):
        lines = (
            {"file_name": "ratings.csv", "line": line} for line in ("header", rating)
        )
        statistics.add(make_source_table(spark, "rating_lines", lines))
    assert_rows(
        statistics.read(), [("business", "b", 2, 2, 3, 3), ("user", "u", 2, 2, 3, 3)]
    )


def test_replayed_delivery_ingests_only_new_files(spark, tmp_path):
    site = make_site_tables(spark)
    features = ActivityFeatures(spark, str(tmp_path))
    features.store(site.reviews, site.tips, site.photos, site.checkins)
    reviews_df = make_json_delivery(
        spark, "review", *[{"business_id": "b", "useful": 2.5}] * 2
    )
    features.add(reviews_df)
    renumbered_df = reviews_df.withColumn("line_no", reviews_df.line_no + 1)
    features.add(
        make_json_delivery(spark, "user", {"user_id": "u"}).union(renumbered_df)
    )
    features.add(
        reviews_df.union(
            make_json_delivery(
                spark, "tip", {"user_id": "u", "business_id": "b", "likes": "1.5"}
            )
        )
    )
    assert_rows(
        features.read().select("added_count", "review_useful_avg", "biz_tip_likes_avg"),
        [(3, 2.5, 1.5)],
    )


def test_incremental_feature_update_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, model, tmp_path
):
    delivery_df = read_record_lines(spark, data_dir)
    pairs_df = read_table(spark, data_dir, "ratings_test")
    rejected_count = (
        load_record_lines(delivery_df, f"{tmp_path}/loaded")
        .filter("status != 'ok'")
        .count()
    )

    def union_with_delivery(name):
        new_df = spark.read.parquet(f"{tmp_path}/loaded/{name}")
        offset_df = (
            new_df.withColumn("line_no", new_df.line_no + 2**60)
            if "line_no" in new_df.columns
            else new_df
        )
        return read_table(spark, data_dir, name).unionByName(offset_df)

    sites = read_site(spark, data_dir), SiteTables(
        **{
            kind.table: union_with_delivery(kind.table)
            for kind in RECORD_KINDS.values()
        }
    )
    expected_before, expected_after = (
        FeatureStore.build(site, model.clusters)
        .attach(pairs_df)
        .toArrow()
        .sort_by("line_no")
        for site in sites
    )
    feature_store = IncrementalFeatureStore(
        spark, f"{tmp_path}/ledger", model.clusters, model.as_of
    )
    feature_store.store(sites[0])
    feature_store.apply(delivery_df)
    before, after = feature_store.apply(delivery_df)
    assert_same_table(before.attach(pairs_df), expected_before)
    assert_same_table(after.attach(pairs_df), expected_after)
    assert spark.read.parquet(feature_store.quarantine).count() == rejected_count

    changed_mask = np.column_stack(
        [
            np.abs(expected_after[name].to_numpy() - expected_before[name].to_numpy())
            > 1e-9
            for name in NUMERIC_FEATURES
        ]
    )
    changed_features = (
        rescore(pairs_df, model.trees, before, after)
        .toArrow()
        .sort_by("line_no")["changed_features"]
        .to_pylist()
    )
    assert changed_mask.any() and changed_features == [
        np.array(NUMERIC_FEATURES)[row].tolist() for row in changed_mask
    ]
