"""Tests for quantiles, correlations and field usage, which have no exact SQL reference."""

import math

import numpy as np
import pytest

from starcast.audits.correlation import compute_correlations
from starcast.audits.fields import profile_field_usage
from starcast.audits.queries import approx_feature_bins
from starcast.evaluation.errors import build_error_report
from starcast.evaluation.queries import approx_error_quantiles
from starcast.features.columns import NUMERIC_FEATURES
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows, run_sql_definition, make_source_table


def assert_quantile(values, estimate, probability):
    """Assert that ``estimate`` is in the sorted ``values``, with a rank error of at most ``0.001 * len(values) + 1``."""
    lower_rank = np.searchsorted(values, estimate - 1e-9)
    upper_rank = np.searchsorted(values, estimate + 1e-9)
    assert lower_rank < upper_rank
    assert lower_rank <= (probability + 0.001) * len(values) + 1
    assert upper_rank >= (probability - 0.001) * len(values) - 1


def test_feature_bin_edges_are_quantiles(spark, data_dir, unmerged_partitions):
    train = (
        run_sql_definition(data_dir, "pair_quantities")
        .to_pandas()
        .query("dataset == 'train'")
    )
    by_feature = (
        approx_feature_bins(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("cut_no")
        .groupby("feature_name")
    )
    assert set(by_feature.groups) == set(NUMERIC_FEATURES)
    for name, edges in by_feature:
        assert (
            edges.cut_no.tolist() == list(range(1, 256))
            and edges.cut_value.is_monotonic_increasing
        )
        values = np.sort(train[name])
        for edge_no, edge in zip(edges.cut_no, edges.cut_value):
            assert_quantile(values, edge, edge_no / 256)


def test_error_percentiles_match_per_state_quantiles(spark, data_dir):
    scored = run_sql_definition(data_dir, "scored_ratings").to_pandas()
    states = (
        run_sql_definition(data_dir, "last_businesses")
        .to_pandas()
        .set_index("business_id")
        .state
    )
    errors = (
        (scored.prediction - scored.stars)
        .abs()
        .groupby(scored.business_id.map(states).fillna(""))
    )
    rows = approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (state, p) for state in errors.groups for p in (50, 90, 95, 99)
    ]
    for state, percentile, row_count, error in rows:
        assert row_count == len(errors.get_group(state))
        assert_quantile(np.sort(errors.get_group(state)), error, percentile / 100)


def test_correlations_are_numerically_stable_for_extreme_and_constant_columns(spark):
    noise = np.random.default_rng(4).integers(0, 100, (2, 900)).astype(float)
    trend = np.arange(900.0)
    reference = {
        "huge": noise[0] + trend,
        "stepped": trend // 300,
        "tiny": noise[0] - noise[1],
    }
    inputs = {
        "constant": np.full(900, 0.1),
        **reference,
        "huge": reference["huge"] + 1e9,
        "tiny": reference["tiny"] * 1e-12,
    }
    df = create_local_dataframe(
        spark, zip(*inputs.values()), ", ".join(f"{name} double" for name in inputs)
    )
    actual = compute_correlations(
        df.repartitionByRange(6, "stepped", "huge"), list(inputs)
    ).collect()
    assert len(actual) == 6
    for a, b, correlation in actual:
        expected = (
            None
            if a == "constant"
            else pytest.approx(np.corrcoef(reference[a], reference[b])[0, 1], abs=1e-9)
        )
        assert a < b and correlation == expected


def test_error_report_buckets_include_lower_bound(spark):
    predictions = [3.0, 4.0 - 1e-12, 1.0, 7.0, None]
    report = build_error_report(
        create_local_dataframe(
            spark, ((3.0, p) for p in predictions), "stars double, prediction double"
        )
    )
    assert report == {
        "row_count": 5,
        "unpredicted_rows": 1,
        "rmse": pytest.approx(math.sqrt(5.25)),
        "rows_by_error": {"0-1": 1, "1-2": 1, "2-3": 1, "3-4": 0, "4+": 1},
    }


def test_field_usage_applies_mapping_and_uses_last_value_of_duplicate_keys(spark):
    # Synthetic lines; the last two are not single JSON objects, so they are ignored.
    lines = [
        '{"business_id":"b","label":"food","label":null,"size":{"caption":1}}',
        '{"ID":"b","business_id":null,"label":null,"l\\u0061bel":"menu"}',
        '{"ID":null}',
        '{"business_id":"b"}{}',
        '["caption"]',
    ]
    lines_df = make_source_table(
        spark, "json_lines", ({"kind": "photo", "line": line} for line in lines)
    )
    usage_df = profile_field_usage(lines_df, {"ID": "business_id"})
    expected = [
        ("business_id", "business_id", 3, 2, 1, 1),
        ("ID", "business_id", 3, 2, 1, 1),
        ("label", "label", 3, 2, 1, 2),
        ("size", None, 3, 1, 0, None),
        ("photo_id", "photo_id", 3, 0, 0, 3),
        ("caption", "caption", 3, 0, 0, 3),
    ]
    assert_rows(usage_df.where("kind = 'photo'").drop("kind"), expected)
    assert_rows(
        usage_df.where("kind = 'checkin'").drop("kind"),
        [(n, n, 0, 0, 0, 0) for n in ("business_id", "time")],
    )
