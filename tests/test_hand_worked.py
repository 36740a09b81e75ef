"""Tests for reports and audits on a synthetic dataset small enough to verify by hand.

The training mean is 3. The smoothed means are 23/7 and 8/3 for the users, and 10/3 and 19/7 for the businesses, so the
baseline predicts exactly 3 for every test row, with absolute errors of 0, 1, 2 and 2.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from starcast.evaluation.errors import compute_calibration
from starcast.evaluation.significance import compare_mse_pairwise
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows, run_jobs, write_records

RATING_COLUMNS = "user_id business_id stars"
SOURCE_TABLES = {
    "ratings_train": (
        RATING_COLUMNS,
        [("u1", "b1", 5), ("u1", "b2", 3), ("u2", "b2", 1)],
    ),
    "ratings_test": (
        RATING_COLUMNS,
        [("u2", "b1", 3), ("u2", "b1", 4), (" U1", "b9", 1), ("u1", "b2", 5)],
    ),
    "users": (
        "user_id average_stars review_count",
        [("u1", 2, 1), ("u1", 4, 1), ("u2", 1, 10)],
    ),
    "businesses": (
        "business_id latitude longitude state is_open stars categories",
        [
            ("b1", "36.1", "-115.1", "NV", 1, 4, "Bars, Tapas"),
            ("b2", "36.2", "-115.2", "NV", 1, 2, "Bars"),
            ("b3", "-115.3", "36.3", "NV"),
            ("b4", "0", "0"),
            ("b5", "n/a", "1"),
            ("b6", "5", "5", "NV"),
            ("b7", "95", "400"),
        ],
    ),
    "reviews": (
        f"review_id {RATING_COLUMNS} posted_at",
        [
            ("r3", "u2", "b2", 1, datetime(2019, 1, 1)),
            ("r1", "u1", "b1", 5, datetime(2018, 1, 10)),
            *[("r2", "u1", "b2", 3, datetime(2018, 12, 31, 23, 59))] * 2,
            ("r4", "u3", "b1", 2, None),
            ("r5", "u3", "b1", math.nan, datetime(2018, 6, 1)),
        ],
    ),
}


def scores(name, *errors):
    """Build the expected metrics row for a predictor from its absolute errors.

    The first two test rows share a (user, business) key, so joining on that key counts each of them twice.
    """
    squared_errors = [error**2 for error in errors]
    return (
        name,
        4,
        math.sqrt(sum(squared_errors) / 4),
        sum(errors) / 4,
        6,
        math.sqrt(sum(squared_errors + squared_errors[:2]) / 6),
    )


def folds(prior_weight):
    """Build the expected cross-validation rows for a prior weight.

    The middle rating is predicted exactly from the other two, which both have the same absolute error.
    """
    error = 3 - 1 / (1 + prior_weight)
    return [
        (prior_weight, fold, 1, rmse, error * 2 / 3, prior_weight == 1)
        for fold, rmse in enumerate([error, 0, error])
    ]


EXPECTED = {
    "prediction_rmse": [
        scores("global_mean", 0, 1, 2, 2),
        scores("baseline", 0, 1, 2, 2),
        scores("user_mean", 1 / 3, 4 / 3, 2, 12 / 7),
        scores("business_mean", 1 / 3, 2 / 3, 2, 16 / 7),
    ],
    "prediction_calibration": [(6, 4, 3, 3.25, 1.5, 1.5)],
    "error_histogram": [
        ("0-1", 1, 2),
        ("1-2", 1, 2),
        ("2-3", 2, 2),
        ("3-4", 0, 0),
        ("4+", 0, 0),
    ],
    "error_by_history": [
        ("1-4", "1-4", 3, math.sqrt(5 / 3), 3, 4),
        ("0", "0", 1, 2, 3, 1),
    ],
    "error_by_business_segment": [
        ("state", "NV", 3, math.sqrt(5 / 3), 3, 4),
        ("state", "", 1, 2, 3, 1),
        ("category", "Bars", 3, math.sqrt(5 / 3), 3, 4),
        ("category", "Tapas", 2, math.sqrt(0.5), 3, 3.5),
        ("category", "", 1, 2, 3, 1),
    ],
    "prior_weight_cross_validation": [
        row for weight in (1, 2, 5, 10, 20, 50) for row in folds(weight)
    ],
    "regional_rating_trends": [
        ("NV", date(2018, 1, 1), 1, 5, 1, 5, None),
        ("NV", date(2018, 12, 1), 1, 3, 2, 4, None),
        ("NV", date(2019, 1, 1), 1, 1, 2, 2, 5),
    ],
    "monthly_backtest": [
        (date(2018, 12, 1), 1, 1, 0, 1, 2, 2),
        (date(2019, 1, 1), 1, 2, 1, 0, 17 / 6, 3),
    ],
    "recommendation_hit_rate": [("NV", 1, 1, 1, 1, 1, 2, 1)],
    "train_test_overlap": [("u1", "b2", 1, 1, 1, 5, 3, False)],
    "repeated_key_audit": [("users", "u1", 2, 2, 0, 1)],
    "unmatched_id_audit": [("user", " U1", 1, 1, "u1"), ("business", "b9", 1, 0, None)],
    "location_audit": [
        (2, "b3", "NV", "-115.3", "36.3", "swapped"),
        (3, "b4", None, "0", "0", "placeholder"),
        (4, "b5", None, "n/a", "1", "unreadable"),
        (5, "b6", "NV", "5", "5", "far_from_state"),
        (6, "b7", None, "95", "400", "off_globe"),
    ],
    "category_vocabulary": [("Bars", 2, 3, 3, True), ("Tapas", 1, 1, 5, False)],
    "user_category_affinity": [("u1", "Bars", 2, 4, 4), ("u2", "Bars", 1, 1, 1)],
    "profile_rating_consistency": [
        ("user", "u1", 4, 1, 2, 4, 0, True),
        ("user", "u2", 1, 10, 1, 1, 0, False),
        ("business", "b1", 4, None, 1, 5, -1, False),
        ("business", "b2", 2, None, 2, 2, 0, False),
        *(("business", f"b{i}", None, None, 0, None, None, False) for i in range(3, 8)),
    ],
}

# The user profile average is 4, 4 and 1 in the training rows, and 1, 1, 0 and 4 in the test rows. No user has fans.
EXPECTED_FEATURES = {
    "feature_summary": [
        ("user_avg_stars", 3, 0, 1, 4, 3, math.sqrt(2), False),
        ("user_fans", 3, 3, 0, 0, 0, 0, True),
    ],
    "feature_drift": [
        ("user_avg_stars", 3, 1.5, 1, 0, 3 / 4 - 1 / 3),
        ("user_fans", 0, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("by-hand")
    for name in TABLE_SCHEMAS:
        columns, rows = SOURCE_TABLES.get(name, ("", []))
        records = (
            dict(zip(columns.split(), row), line_no=line_no)
            for line_no, row in enumerate(rows)
        )
        write_records(source_dir / f"{name}.parquet", name, records)
    return run_jobs(spark, str(source_dir), [*EXPECTED, *EXPECTED_FEATURES])


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, job):
    assert_rows(results[job].result(), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_FEATURES)
def test_feature_audit_matches_hand_computed_stats(results, job):
    rows = results[job].result()
    feature_mask = [
        name in ("user_avg_stars", "user_fans")
        for name in rows["feature_name"].to_pylist()
    ]
    assert_rows(rows.filter(feature_mask), EXPECTED_FEATURES[job])


def test_calibration_bins_extend_beyond_rating_scale(spark):
    scored_df = create_local_dataframe(
        spark,
        [(5.0, 5.5), (4.0, 5.9), (1.0, -0.1), (3.0, 3.5)],
        "stars double, prediction double",
    )
    expected = [
        (11, 2, 5.7, 4.5, math.sqrt(1.93), math.sqrt(0.5)),
        (-1, 1, -0.1, 1, 1.1, 0),
        (7, 1, 3.5, 3, 0.5, 0.5),
    ]
    assert_rows(compute_calibration(scored_df), expected)


def test_mse_difference_standard_error_is_clustered_by_user(spark):
    # The squared errors differ by -5 twice for one user and by 3 for the other. The mean difference is -7/3 per row,
    # and each user's deviations from that mean sum to 16/3 in absolute value.
    ratings_df = create_local_dataframe(
        spark, [("a", 1.0), ("a", 1.0), ("b", 5.0)], "user_id string, stars double"
    )
    assert_rows(
        compare_mse_pairwise(ratings_df, {"x": lit(3.0), "y": lit(4.0)}),
        [("x", "y", 2, -7 / 3, 32 / 9, False)],
    )
