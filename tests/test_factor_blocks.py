"""Tests for blocked matrix factorization: shuffle size and equivalence to unblocked ALS."""

import numpy as np

from starcast.models import factors
from starcast.models.factors import FactorModel, FactorSettings
from tests.helpers import session_settings, measure_shuffle_bytes


def make_skewed_ratings(spark, count):
    """Generate about six ratings per user, with a third on one hot business and about twelve on each of the rest."""
    return spark.range(0, count, 1, 8).selectExpr(
        "id AS line_no",
        f"md5(string(pmod(hash(id, 1), {count // 6}))) AS user_id",
        f"if(id % 3 = 0, 'hot', md5(string(pmod(hash(id, 2), {count // 18})))) AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )


def test_fit_shuffles_factor_vectors_instead_of_normal_equations(
    spark, tmp_path, unmerged_partitions
):
    """Partitioning the ratings, plus eight steps of one vector per rating, shuffles under 750 bytes per rating."""
    ratings = make_skewed_ratings(spark, 18_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, tmp_path, lambda: FactorModel.fit(ratings, f"{tmp_path}/model")
        )
    assert 0 < shuffle_bytes / 18_000 < 750


def test_factors_of_split_keys_match_reference_als(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(factors, "RATINGS_PER_PART", 8)
    ratings = make_skewed_ratings(spark, 360)
    settings = FactorSettings(rank=2, penalty=1.0, iterations=5)
    model = FactorModel.fit(ratings, str(tmp_path), settings)

    init_exprs = ", ".join(
        f"hash(user_id, {settings.seed}, {dim}) / pow(2, 31)" for dim in range(2)
    )
    rows = (
        model.baseline.predict(ratings)
        .selectExpr("*", f"array({init_exprs}) AS drawn")
        .toArrow()
        .to_pandas()
    )
    vectors = {"user": dict(zip(rows.user_id, rows.drawn)), "business": {}}
    for side, fixed_side in [
        ("business", "user"),
        ("user", "business"),
    ] * settings.iterations:
        for entity_id, group in rows.groupby(f"{side}_id"):
            fixed_factors = np.array(
                [
                    vectors[fixed_side][fixed_id]
                    for fixed_id in group[f"{fixed_side}_id"]
                ]
            )
            gram = fixed_factors.T @ fixed_factors + settings.penalty * np.eye(2)
            vectors[side][entity_id] = np.linalg.solve(
                gram, fixed_factors.T @ (group.stars - group.prediction)
            )

    for side, factors_df in (("user", model.users), ("business", model.businesses)):
        ids, fitted = zip(*sorted(factors_df.collect()))
        assert list(ids) == sorted(vectors[side])
        np.testing.assert_allclose(
            fitted, [vectors[side][entity_id] for entity_id in ids], atol=1e-9
        )
