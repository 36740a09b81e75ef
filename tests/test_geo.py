"""Tests for geo clustering, location features and nearby-business statistics."""

import json
import math
import random

import numpy as np
import pytest

from starcast.geo import queries
from starcast.geo.clusters import GeoClusters
from starcast.geo.locations import filter_valid_locations
from starcast.geo.nearby import EARTH_RADIUS_KM, compute_nearby_stats
from starcast.operators.scaling import Scaling
from tests.helpers import (
    assert_rows,
    run_sql_definition,
    run_jobs,
    make_source_table,
    write_records,
)

POINT = ["latitude_z", "longitude_z"]
CENTRE = ["centre_latitude_z", "centre_longitude_z"]


def make_businesses_at(spark, coordinates):
    records = (
        {
            "business_id": f"b{i}",
            "latitude": repr(lat),
            "longitude": repr(lon),
            "stars": float(i % 5),
        }
        for i, (lat, lon) in enumerate(coordinates)
    )
    return make_source_table(spark, "businesses", records)


def pairwise_distances(points, centroids):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centroids), axis=2)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    job_names = [
        "geo_clusters",
        "geo_cluster_count_sweep",
        "location_enrichment",
        "new_location_clusters",
    ]
    results = run_jobs(spark, data_dir, job_names)
    return lambda name: results[name].result().to_pandas()


@pytest.fixture(scope="module")
def points(data_dir):
    return (
        run_sql_definition(data_dir, "standardized_locations")
        .to_pandas()
        .sort_values("line_no")
    )


def test_clusters_are_a_converged_kmeans_solution(result, points):
    rows = result("geo_clusters").sort_values("line_no")
    np.testing.assert_allclose(rows[POINT], points[POINT], atol=1e-9)
    clusters = rows.groupby("geo_cluster")
    assert list(clusters.groups) == list(range(20))
    assert (clusters[CENTRE].nunique() == 1).all(axis=None)
    assert (
        pairwise_distances(rows[POINT], clusters[CENTRE].first())
        .argmin(axis=1)
        .tolist()
        == rows.geo_cluster.tolist()
    )
    assert (
        pairwise_distances(clusters[POINT].mean(), clusters[CENTRE].first())
        .diagonal()
        .max()
        < 0.01
    )


def test_sweep_reports_cluster_stats_for_each_k(result, points):
    sweep = result("geo_cluster_count_sweep").sort_values("geo_cluster").groupby("k")
    assert list(sweep.groups) == [5, 10, 20, 40]
    for k, clusters in sweep:
        assert clusters.geo_cluster.tolist() == list(range(k))
        distances = pairwise_distances(points[POINT], clusters[CENTRE])
        nearest = distances.argmin(axis=1)
        assert clusters.point_count.tolist() == np.bincount(nearest).tolist()
        np.testing.assert_allclose(
            clusters.squared_distance,
            np.bincount(nearest, distances.min(axis=1) ** 2),
            atol=1e-9,
        )
        assert (
            pairwise_distances(points[POINT].groupby(nearest).mean(), clusters[CENTRE])
            .diagonal()
            .max()
            < 0.01
        )


def test_pairs_are_enriched_with_business_location_stats_and_cluster(result, data_dir):
    rows = result("location_enrichment").sort_values("line_no")
    expected = (
        run_sql_definition(data_dir, "pair_locations")
        .to_pandas()
        .query("dataset == 'test'")
        .sort_values("line_no")
    )
    exact_columns = [
        "line_no",
        "user_id",
        "business_id",
        "state",
        "postal_code",
        "postal_density",
    ]
    assert (
        rows[exact_columns].values.tolist() == expected[exact_columns].values.tolist()
    )
    np.testing.assert_allclose(rows.state_avg_stars, expected.state_avg_stars)
    latest_clusters = (
        result("geo_clusters")
        .sort_values("line_no")
        .groupby("business_id")
        .geo_cluster.last()
    )
    assert (
        rows.geo_cluster.tolist()
        == rows.business_id.map(latest_clusters).fillna(-1).tolist()
    )


def test_new_businesses_are_assigned_to_nearest_existing_cluster(result):
    centroids = result("geo_clusters").groupby("geo_cluster")[CENTRE].first()
    rows = result("new_location_clusters")
    assert len(rows) > 0 and rows.business_id.is_unique
    assert (
        rows.geo_cluster.tolist()
        == pairwise_distances(rows[POINT], centroids).argmin(axis=1).tolist()
    )
    np.testing.assert_allclose(
        rows[CENTRE], centroids.loc[rows.geo_cluster], atol=1e-12
    )


def test_cluster_assignment_uses_only_the_saved_model(spark, tmp_path):
    scaling = Scaling(
        {"latitude": 10.0, "longitude": 20.0}, {"latitude": 2.0, "longitude": 1.0}, 4
    )
    GeoClusters(scaling, [(-1.0, 0.0), (1.0, 0.0)]).save(
        spark, f"{tmp_path}/clusters.json"
    )
    locations = [
        ("moved", 6, 20),
        ("moved", "14", 21),
        ("moved", 0, 0),
        ("tie", 10, 20),
        ("nowhere", "n/a", 3),
    ]
    lines = (
        json.dumps(dict(zip(("business_id", "latitude", "longitude"), location)))
        for location in locations
    )
    records = (
        {"line_no": line_no, "kind": "business", "line": line}
        for line_no, line in enumerate(lines)
    )
    write_records(f"{tmp_path}/json_lines.parquet", "json_lines", records)
    assigned_df = queries.new_location_clusters(
        spark, str(tmp_path), f"{tmp_path}/clusters.json"
    )
    assert_rows(assigned_df, [("moved", 2, 1, 1, 1, 0), ("tie", 0, 0, 0, -1, 0)])


@pytest.mark.parametrize("spots", [0, 1, 2, 19])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, spots):
    locations_df = filter_valid_locations(
        make_businesses_at(spark, [(1.0 + n, 1.0 + n * n) for n in range(spots)] * 3)
    )
    assigned_df = GeoClusters.fit(locations_df).assign(locations_df)
    assert_rows(
        assigned_df.groupBy("geo_cluster", "squared_distance").count(),
        [(n, 0, 3) for n in range(spots)],
    )


def test_nearby_stats_in_dense_areas_match_brute_force(spark):
    rng = random.Random(2)
    coordinates = [
        (36.1 + rng.gauss(0, 0.005), -115.1 + rng.gauss(0, 0.005)) for _ in range(500)
    ]
    coordinates += [
        (rng.gauss(0, 0.004), rng.choice([-1, 1]) * (180 - rng.random() / 150))
        for _ in range(60)
    ]
    coordinates += [
        (90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(60)
    ]
    coordinates += coordinates[:1] * 200 + [(-40.0, 20.0)]

    def haversine_km(a, b):
        (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))

    expected = []
    for i, point in enumerate(coordinates):
        stars = [
            j % 5
            for j, other_point in enumerate(coordinates)
            if j != i and haversine_km(point, other_point) <= 1
        ]
        expected.append(
            (f"b{i}", len(stars), sum(stars) / len(stars) if stars else None)
        )
    assert_rows(
        compute_nearby_stats(
            make_businesses_at(spark, coordinates), most_comparisons=400
        ),
        expected,
    )


def test_fit_raises_when_kmeans_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("starcast.geo.clusters.MAX_ITERATIONS", 2)
    monkeypatch.setattr("starcast.geo.clusters.SETTLED_SHIFT", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        GeoClusters.fit(
            spark.range(9).selectExpr(
                "double(id) AS latitude", "double(id % 2) AS longitude"
            ),
            k=2,
        )
