"""Tests for boosting with and without regularization, resuming, early stopping and persistence, on synthetic data."""

from contextlib import closing
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from starcast.evaluation.errors import compute_rmse
from starcast.features.columns import MODEL_FEATURES
from starcast.features.profiles import DEFAULT_AS_OF
from starcast.functions.numeric import as_vector
from starcast.geo.clusters import NO_CLUSTERS
from starcast.models import learners
from starcast.models.binning import Binning
from starcast.models.blend import fit_blend_weight
from starcast.models.comparison import feature_importances
from starcast.models.learners import TrainingSession, fit_trees
from starcast.models.rating_model import RatingModel
from starcast.models.residuals import HistogramRequest, Residuals
from starcast.models.settings import QUICK_SETTINGS, Penalties, TreeSettings
from starcast.models.tree_nodes import Node, ArrayTree
from starcast.models.tuning import (
    FULL_SEARCH,
    QUICK_SEARCH,
    find_best_round,
    fit_with_early_stopping,
    random_search,
)
from starcast.operators.scaling import Scaling
from starcast.sources.tables import read_table, create_local_dataframe
from tests.helpers import root_mean_square, session_settings

FEATURES = ["flag", "level", "noise", "constant"]

# No subsampling, and enough trees for the residuals to be checkpointed during training.
EXHAUSTIVE_SETTINGS = TreeSettings(
    trees=12,
    max_depth=3,
    learning_rate=0.2,
    row_share=1.0,
    feature_share=1.0,
    min_leaf_rows=9,
)
SUBSAMPLING_SETTINGS = replace(
    EXHAUSTIVE_SETTINGS, trees=3, max_depth=2, row_share=0.6, feature_share=0.75
)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    features = pd.DataFrame(
        rng.integers(0, [2, 9, 6, 1], (600, 4)).astype(float), columns=FEATURES
    )
    stars = (
        2
        + features.flag * (features.level > 3)
        + features.level / 5
        + rng.normal(0, 0.6, len(features))
    )
    return features.assign(line_no=range(len(features)), stars=stars)


@pytest.fixture(scope="module")
def rows(spark, frame):
    schema = ", ".join(
        f"{name} {'bigint' if name == 'line_no' else 'double'}" for name in frame
    )
    return create_local_dataframe(
        spark, frame.itertuples(index=False), schema
    ).coalesce(2)


@pytest.fixture(scope="module")
def penalized_trees(rows):
    return fit_trees(
        rows, EXHAUSTIVE_SETTINGS.penalized(), Scaling.to_unit_range(rows, FEATURES)
    )


@pytest.fixture(scope="module")
def plain_trees(rows):
    return fit_trees(rows, EXHAUSTIVE_SETTINGS, Scaling.to_unit_range(rows, FEATURES))


@pytest.fixture(params=["plain_trees", "penalized_trees"])
def trees(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def grown(monkeypatch):
    """Record the indices of the trees grown during a test."""
    grown_indices = []
    original_grow_trees = learners.grow_trees

    def spy_grow_trees(residuals, settings, tree_indices):
        grown_indices.extend(tree_indices)
        return original_grow_trees(residuals, settings, tree_indices)

    monkeypatch.setattr(learners, "grow_trees", spy_grow_trees)
    return grown_indices


def predictions(trees, rows):
    return trees.predict(rows).toArrow().sort_by("line_no")["prediction"].to_numpy()


def fit_brute_force_tree(frame, residuals, depth, penalties=Penalties()):
    """Fit a tree by exhaustive split search and return the leaf value for each row."""

    def soft_threshold_sum(node_residuals):
        return np.sign(node_residuals.sum()) * max(
            abs(node_residuals.sum()) - penalties.l1, 0
        )

    def score(node_residuals):
        return soft_threshold_sum(node_residuals) ** 2 / (
            len(node_residuals) + penalties.l2
        )

    def split_gain(left_mask):
        return (
            score(residuals[left_mask])
            + score(residuals[~left_mask])
            - score(residuals)
        )

    splits = (
        frame[name] < threshold
        for name in FEATURES
        for threshold in set(frame[name])
        if depth > 0
    )
    best_split = max(
        (
            mask
            for mask in splits
            if min(mask.sum(), (~mask).sum()) >= EXHAUSTIVE_SETTINGS.min_leaf_rows
        ),
        key=split_gain,
        default=None,
    )
    if best_split is None or split_gain(best_split) <= penalties.min_gain:
        return pd.Series(
            soft_threshold_sum(residuals) / (len(residuals) + penalties.l2),
            residuals.index,
        )
    return pd.concat(
        [
            fit_brute_force_tree(frame[mask], residuals[mask], depth - 1)
            for mask in (best_split, ~best_split)
        ]
    )


def test_regularized_trees_match_brute_force(penalized_trees, rows, frame):
    expected = pd.Series(frame.stars.mean(), frame.index)
    for _ in range(EXHAUSTIVE_SETTINGS.trees):
        leaf_values = fit_brute_force_tree(
            frame, frame.stars - expected, EXHAUSTIVE_SETTINGS.max_depth
        )
        expected += EXHAUSTIVE_SETTINGS.learning_rate * leaf_values
    np.testing.assert_allclose(predictions(penalized_trees, rows), expected)


def test_training_recovers_from_lost_cache_and_shuffle_files(spark, rows, frame):
    leaf = ArrayTree([Node(depth=0, row_count=0, value=1.0, left=0)])
    binning = Binning.fit(rows, FEATURES, max_bins=300)
    sampled_request, full_request = (
        HistogramRequest(leaf, [0], np.array([0]), fraction, seed=1)
        for fraction in (0.5, 1.0)
    )
    with closing(Residuals(rows.repartition(3), binning)) as residuals:
        residuals.subtract(leaf)
        (before,) = residuals.histograms([sampled_request])

        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

        after, (residual_sums, _) = residuals.histograms(
            [sampled_request, full_request]
        )
        np.testing.assert_array_equal(after, before)
        assert 250 < before[1].sum() < 350
        assert residual_sums.sum() * binning.unit == pytest.approx(
            (frame.stars - binning.mean_stars - 1).sum()
        )


@pytest.mark.parametrize(
    "settings", [SUBSAMPLING_SETTINGS, SUBSAMPLING_SETTINGS.penalized()]
)
def test_training_is_deterministic_across_partitioning_and_batch_size(spark, settings):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 5000) / 7D AS {name}" for name in FEATURES
    ]
    label_expr = "1 + flag / 300 + sin(id) + log1p(level) AS stars"
    rows = spark.range(64_000).selectExpr("id AS line_no", *feature_exprs, label_expr)
    scaling = Scaling.to_unit_range(rows, FEATURES)
    models = []
    for num_partitions, batch_size in [(2, "10000"), (19, "777")]:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            models.append(
                fit_trees(rows.repartition(num_partitions), settings, scaling)
                .to_table(spark)
                .collect()
            )
    assert models[0] == models[1] and len(models[0]) == 21


@pytest.mark.parametrize("per_round", [1, 3])
def test_interrupted_fit_resumes_to_same_model_without_regrowing_trees(
    spark, rows, tmp_path, grown, per_round
):
    settings = replace(SUBSAMPLING_SETTINGS, trees=11, trees_per_round=per_round)
    scaling = Scaling.to_unit_range(rows, FEATURES)
    with closing(
        TrainingSession(rows, settings, scaling, str(tmp_path))
    ) as interrupted_session:
        interrupted_session.grow_to(4)
    # Simulate a partial checkpoint left by an interruption while writing the next trees.
    (partial_checkpoint := next(tmp_path.iterdir()) / "trees-000004").mkdir()
    (partial_checkpoint / "nodes.json").write_text('{"trees": [[')

    resumed = fit_trees(rows.repartition(3), settings, scaling, str(tmp_path))
    assert grown == list(range(11))
    assert (
        resumed.to_table(spark).collect()
        == fit_trees(rows, settings, scaling).to_table(spark).collect()
    )


def test_checkpoint_is_ignored_when_data_or_settings_change(rows, tmp_path):
    scaling = Scaling.to_unit_range(rows, FEATURES)
    fit_trees(rows, SUBSAMPLING_SETTINGS, scaling, str(tmp_path))
    modified_df = rows.withColumn("stars", rows.stars + (rows.line_no == 7).cast("int"))
    for df, settings, expected_tree_count in [
        (rows, SUBSAMPLING_SETTINGS, 3),
        (modified_df, SUBSAMPLING_SETTINGS, 0),
        (rows, replace(SUBSAMPLING_SETTINGS, seed=1), 0),
    ]:
        with closing(TrainingSession(df, settings, scaling, str(tmp_path))) as session:
            assert session.resumed_from == expected_tree_count


def test_feature_with_infinite_values_remains_informative(spark, rows):
    inf_df = rows.replace(8.0, float("inf"), "level")
    trees = fit_trees(
        inf_df, SUBSAMPLING_SETTINGS, Scaling.to_unit_range(inf_df, FEATURES)
    )
    assert np.isfinite(predictions(trees, inf_df)).all()
    assert (
        feature_importances(spark, trees)
        .where("importance_rank = 1")
        .first()
        .feature_name
        == "level"
    )


def test_rmse_is_comparable_to_mllib_gbt(spark, sample_dir, training, model):
    test_df = training.store.attach(read_table(spark, sample_dir, "ratings_test"))
    mllib_gbt = GBTRegressor(
        labelCol="stars",
        maxIter=QUICK_SETTINGS.trees,
        maxDepth=QUICK_SETTINGS.max_depth,
        minInstancesPerNode=12,
    )
    mllib_model = mllib_gbt.fit(
        training.rows.select("stars", as_vector(MODEL_FEATURES))
    )
    mllib_rmse = compute_rmse(
        mllib_model.transform(test_df.select("stars", as_vector(MODEL_FEATURES)))
    )
    assert compute_rmse(model.trees.predict(test_df)) < 1.01 * mllib_rmse


def test_does_not_split_below_min_gain(spark, rows, frame):
    settings = replace(EXHAUSTIVE_SETTINGS, trees=2, penalties=Penalties(min_gain=1e6))
    single_leaf_trees = fit_trees(rows, settings, Scaling.to_unit_range(rows, FEATURES))
    np.testing.assert_allclose(predictions(single_leaf_trees, rows), frame.stars.mean())
    assert {
        (row.split_count, row.importance)
        for row in feature_importances(spark, single_leaf_trees).collect()
    } == {(0, 0)}


def test_rmse_by_round_matches_truncated_ensembles(trees, rows, frame):
    rmse_curve = trees.rmse_by_round(rows)
    assert (
        len(rmse_curve) == trees.tree_count == EXHAUSTIVE_SETTINGS.trees
        and rmse_curve[-1] < rmse_curve[0]
    )
    for tree_count in (1, 4):
        errors = predictions(trees.first_trees(tree_count), rows) - frame.stars
        assert rmse_curve[tree_count - 1] == pytest.approx(root_mean_square(errors))


def test_informative_features_have_highest_importance(spark, trees):
    importances = {
        row.feature_name: row.importance
        for row in feature_importances(spark, trees).collect()
    }
    assert (
        importances["level"]
        > importances["flag"]
        > importances["noise"]
        >= importances["constant"]
        == 0
    )


def test_loads_latest_complete_model_version(spark, trees, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        RatingModel.load(spark, str(tmp_path))
    truncated = trees.first_trees(3)
    RatingModel(trees, NO_CLUSTERS, DEFAULT_AS_OF).save(spark, str(tmp_path))
    (tmp_path / "version-000002" / "trees").mkdir(parents=True)
    RatingModel(truncated, NO_CLUSTERS, DEFAULT_AS_OF).save(spark, str(tmp_path))
    (tmp_path / "version-000004").mkdir()

    loaded = RatingModel.load(spark, str(tmp_path))
    assert (loaded.trees.settings, loaded.trees.scaling) == (
        truncated.settings,
        truncated.scaling,
    )
    assert (loaded.clusters, loaded.as_of) == (NO_CLUSTERS, DEFAULT_AS_OF)
    np.testing.assert_array_equal(
        predictions(loaded.trees, rows), predictions(truncated, rows)
    )


def test_fit_raises_on_empty_training_data(rows):
    with pytest.raises(ValueError, match="no ratings"):
        fit_trees(
            rows.where("false"),
            EXHAUSTIVE_SETTINGS,
            Scaling.to_unit_range(rows.where("false"), FEATURES),
        )


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([3], 1),
        ([3, 2, 1], 3),
        ([2, 2, 2, 1], 1),
        ([3, 2, 2, 1], 4),
        ([3, 1, 2, 2, 0], 2),
        ([1, 2, 0, 2, 0], 3),
    ],
)
def test_find_best_round_stops_after_two_rounds_without_improvement(errors, best):
    assert find_best_round(errors, patience=2) == best


def test_training_on_noise_stops_early(spark, grown):
    noise_exprs = (
        f"double(pmod(hash(id, '{name}'), 5) + 1) AS {name}"
        for name in ("stars", *MODEL_FEATURES)
    )
    rows = spark.range(0, 302, 1, 1).selectExpr("id AS line_no", *noise_exprs)
    result = fit_with_early_stopping(
        rows, replace(EXHAUSTIVE_SETTINGS, trees=500, max_depth=2), patience=2
    )
    best_round = result.trees.tree_count
    assert len(result.train_rmse) == len(result.validation_rmse) == best_round + 2 < 20
    assert grown == list(range(best_round + 2))
    validation = (
        result.trees.predict(rows.where("line_no >= 202")).toArrow().to_pandas()
    )
    assert root_mean_square(validation.prediction - validation.stars) == pytest.approx(
        min(result.validation_rmse)
    )


def test_search_candidates_are_within_bounds_and_determined_by_seed():
    search_space = FULL_SEARCH.penalized()
    candidates = search_space.draw()
    assert (
        len(set(candidates)) == 50
        and candidates == search_space.draw() != replace(search_space, seed=17).draw()
    )
    for name in (
        "trees",
        "max_depth",
        "learning_rate",
        "row_share",
        "feature_share",
        "min_leaf_rows",
    ):
        low, high = getattr(search_space, name)
        assert all(low <= getattr(candidate, name) <= high for candidate in candidates)
    assert all(
        4 <= c.penalties.l2 <= 6.5 and 1 <= c.penalties.min_gain <= 1.5
        for c in candidates
    )


def test_random_search_bins_each_fold_once_and_matches_standalone_fit(
    spark, monkeypatch
):
    noise_exprs = (
        f"double(pmod(hash(id, '{name}'), 5) + 1) AS {name}"
        for name in ("stars", *MODEL_FEATURES)
    )
    rows = spark.range(0, 200, 1, 1).selectExpr("id AS line_no", *noise_exprs)
    search_space = replace(
        QUICK_SEARCH, candidates=2, folds=2, trees=(9, 10), max_depth=(1, 1)
    )
    binnings, original_init = [], Residuals.__init__

    def spy_init(residuals, rows, binning):
        binnings.append(binning)
        original_init(residuals, rows, binning)

    monkeypatch.setattr(Residuals, "__init__", spy_init)
    last_trial = random_search(rows, search_space, fits_at_once=1).trials[-1]
    assert len(binnings) == search_space.folds
    standalone = fit_trees(rows.where("line_no < 100"), last_trial.settings)
    assert last_trial.fold_rmse[1] == pytest.approx(
        standalone.rmse_by_round(rows.where("line_no >= 100"))[-1], rel=1e-12
    )


@pytest.mark.parametrize("depth", [0, 5, 8])
def test_binned_and_raw_traversal_reach_same_leaves(depth):
    rng = np.random.default_rng(3)
    split_count = 2**depth - 1
    nodes = [
        Node((node_id + 1).bit_length() - 1, 1, 0.0, node_id)
        for node_id in range(2 * split_count + 1)
    ]
    for node_id, (feature, threshold) in enumerate(
        rng.integers([0, 1], [6, 256], (split_count, 2)).tolist()
    ):
        nodes[node_id] = nodes[node_id]._replace(
            left=2 * node_id + 1, feature=feature, threshold=float(threshold), gain=1.0
        )
    tree = ArrayTree(nodes)
    bins = rng.integers(0, 256, (6, 3000), np.uint8)
    row_indices = np.arange(1, 3000, 3)
    np.testing.assert_array_equal(
        tree.leaves_of_bins(bins, row_indices), tree.leaves(bins.T[row_indices])
    )


@pytest.mark.parametrize(
    ("stars", "tree", "weight"), [(3.5, 5, 0.25), (1, 5, 0), (5, 4, 1), (1, 3, 0.5)]
)
def test_blend_weight_minimizes_error_within_unit_interval(spark, stars, tree, weight):
    scored_df = create_local_dataframe(
        spark,
        [(stars, tree, 3)],
        "stars double, tree_prediction double, prediction double",
    )
    assert fit_blend_weight(scored_df) == weight
