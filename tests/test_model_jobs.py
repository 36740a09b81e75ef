"""Tests for the tree model jobs, covering held-out accuracy and consistency across jobs."""

import numpy as np
import pytest

from starcast.features.columns import MODEL_FEATURES
from starcast.models.settings import QUICK_SETTINGS
from starcast.models.tuning import QUICK_PATIENCE, QUICK_SEARCH
from starcast.sources.schemas import RATINGS_SCHEMA
from tests.helpers import (
    run_sql_definition,
    root_mean_square,
    run_jobs,
    read_source_as_pandas,
)

JOBS = [
    "tuned_rating_prediction_job",
    "regularized_predictions",
    "regularized_tree_ensemble",
    "random_search_cv",
    "model_recommendations",
    "feature_group_ablation",
    "parameter_set_comparison",
    "blended_predictions",
    "leak_free_predictions",
    "boosted_model_training",
    "saved_model_scoring",
    "stream_model_scoring",
    "stream_model_refresh",
    "early_stopping_refit",
    "feature_importance",
    "prediction_explanations",
    "resumable_training_job",
    "delivery_rescoring_job",
]

# Columns populated only for split nodes or only for leaf nodes.
NODE_DETAIL_COLUMNS = ["threshold", "gain", "left_node", "right_node", "leaf_value"]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    results = run_jobs(spark, sample_dir, JOBS)
    return (
        lambda job, *sort_cols: results[job]
        .result()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


@pytest.fixture(scope="module")
def train(sample_dir):
    return read_source_as_pandas(sample_dir, "ratings_train")


@pytest.fixture(scope="module")
def held_out(sample_dir):
    return read_source_as_pandas(sample_dir, "ratings_test")


@pytest.fixture(scope="module")
def useful_rmse(train, held_out):
    """Return an RMSE threshold 5% below the test RMSE of always predicting the training mean."""
    return 0.95 * root_mean_square(held_out.stars - train.stars.mean())


@pytest.fixture(scope="module")
def predict(spark, training, model):
    """Return a function that scores a pandas DataFrame of pairs, in row order, with a separately trained model."""

    def predict_pairs(pdf):
        pairs_df = spark.createDataFrame(
            pdf[["user_id", "business_id"]].assign(place=range(len(pdf)))
        )
        return (
            model.predict(pairs_df, training.store)
            .toArrow()
            .sort_by("place")["prediction"]
            .to_numpy()
        )

    return predict_pairs


def compute_rmse(pdf):
    return root_mean_square(pdf.prediction - pdf.stars)


def matches_ratings(pdf, ratings):
    return pdf[list(RATINGS_SCHEMA)].values.tolist() == ratings.values.tolist()


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    return run_jobs(spark, awkward_dir, JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_rows_are_preserved_with_finite_predictions(
    awkward_results, awkward_dir, job
):
    pdf = awkward_results[job].result().to_pandas()
    numeric_pdf = pdf.select_dtypes("number").drop(
        columns=NODE_DETAIL_COLUMNS, errors="ignore"
    )
    assert len(pdf) > 0 and np.isfinite(numeric_pdf).all(axis=None)
    if set(RATINGS_SCHEMA) <= set(pdf):
        source, prediction_col = (
            ("ratings_train", "fitted")
            if "fitted" in pdf
            else ("ratings_test", "prediction")
        )
        for _, variant in pdf.groupby(
            pdf.get("setting_name", pdf.get("feature_set", pdf.line_no * 0))
        ):
            assert matches_ratings(
                variant.sort_values("line_no"),
                read_source_as_pandas(awkward_dir, source),
            )
            assert (
                variant.groupby(["user_id", "business_id"])[prediction_col]
                .nunique()
                .max()
                == 1
            )


def test_saved_model_fits_training_data(result, train, predict):
    pdf = result("boosted_model_training", "line_no")
    assert matches_ratings(pdf, train) and set(pdf.trees_used) == {QUICK_SETTINGS.trees}
    np.testing.assert_allclose(pdf.fitted, predict(pdf))
    np.testing.assert_allclose(pdf.residual, pdf.stars - pdf.fitted)
    assert abs(pdf.residual.mean()) < 0.1
    assert root_mean_square(pdf.residual) < 0.9 * train.stars.std(ddof=0)


def test_reloaded_model_matches_reference_predictions(
    result, sample_dir, train, predict
):
    lines = read_source_as_pandas(sample_dir, "rating_lines")
    lines = lines[
        (lines.line != lines.groupby("file_name").line.transform("first"))
        & lines.line.str.contains(",")
    ]
    pdf = result("saved_model_scoring", "line_no")
    assert pdf.iloc[:, :4].values.tolist() == [
        [line_no, file, *line.split(",")[:2]] for line_no, file, line in lines.values
    ]
    np.testing.assert_allclose(pdf.prediction, predict(pdf))

    valid_ratings = (
        run_sql_definition(sample_dir, "rating_line_outcomes")
        .to_pandas()
        .query("1 <= stars <= 5")
    )
    labelled_pdf = pdf.merge(valid_ratings[["line_no", "stars"]])
    assert compute_rmse(labelled_pdf) < 0.95 * root_mean_square(
        labelled_pdf.stars - train.stars.mean()
    )


def test_streaming_predictions_match_batch(result, held_out, predict, useful_rmse):
    pdf = result("stream_model_scoring", "line_no")
    assert matches_ratings(pdf, held_out) and compute_rmse(pdf) < useful_rmse
    np.testing.assert_allclose(pdf.prediction, predict(pdf))


def test_refresh_on_all_ratings_matches_reference_model(
    result, train, held_out, predict
):
    last_batch = result("stream_model_refresh", "batch_no").iloc[-1]
    assert last_batch.training_rows == len(train)
    assert last_batch.held_out_rmse == pytest.approx(
        root_mean_square(predict(held_out) - held_out.stars)
    )


def test_random_search_flags_best_candidate(result, train):
    pdf = result("random_search_cv", "candidate")
    assert pdf.learning_rate.tolist() == [
        settings.learning_rate for settings in QUICK_SEARCH.draw()
    ]
    assert pdf.candidate.tolist() == [1, 2, 3] and set(pdf.fold_rmse.map(len)) == {3}
    np.testing.assert_allclose(pdf.cv_rmse, pdf.fold_rmse.map(np.mean))
    assert pdf.index[pdf.is_best].tolist() == [pdf.cv_rmse.idxmin()]
    assert pdf.cv_rmse.min() < train.stars.std(ddof=0)


def test_early_stopping_flags_best_round(result, train):
    pdf = result("early_stopping_refit", "round_no")
    best_round = pdf.validation_rmse.idxmin() + 1
    assert pdf.round_no.tolist() == list(
        range(1, min(best_round + QUICK_PATIENCE, QUICK_SETTINGS.trees) + 1)
    )
    assert pdf.round_no[pdf.is_best].tolist() == [best_round]
    assert pdf.validation_rmse.min() < 0.95 * train.stars.tail(len(train) // 3).std(
        ddof=0
    )


def test_tuned_job_uses_best_search_candidate(result, held_out, useful_rmse):
    pdf = result("tuned_rating_prediction_job", "line_no")
    best = result("random_search_cv", "cv_rmse").iloc[0]
    assert matches_ratings(pdf, held_out) and compute_rmse(pdf) < useful_rmse
    np.testing.assert_allclose(pdf.cv_rmse, best.cv_rmse)
    assert pdf.trees_used.between(1, best.trees).all()


@pytest.mark.parametrize(
    ("job", "names"),
    [
        ("parameter_set_comparison", ["current", "searched", "shorter"]),
        ("regularized_predictions", ["penalized", "plain"]),
    ],
)
def test_compared_settings_meet_rmse_threshold_and_best_is_flagged(
    result, held_out, useful_rmse, job, names
):
    pdf = result(job, "setting_name", "line_no")
    assert pdf.setting_name.unique().tolist() == names
    for _, scored in pdf.groupby("setting_name"):
        assert (
            scored.line_no.tolist() == held_out.line_no.tolist()
            and compute_rmse(scored) < useful_rmse
        )
        np.testing.assert_allclose(scored.rmse, compute_rmse(scored))
    assert (
        pdf.is_best.tolist()
        == (pdf.setting_name == pdf.setting_name[pdf.rmse.idxmin()]).tolist()
    )


def test_business_features_improve_on_user_only_features(
    result, held_out, predict, useful_rmse
):
    variants = dict(
        iter(result("feature_group_ablation", "line_no").groupby("feature_set"))
    )
    feature_counts = {name: set(pdf.feature_count) for name, pdf in variants.items()}
    assert feature_counts == {
        "user": {12},
        "business": {37},
        "geography": {40},
        "all": {42},
    }
    assert all(matches_ratings(pdf, held_out) for pdf in variants.values())
    assert variants["user"].groupby("user_id").prediction.nunique().max() == 1
    assert max(compute_rmse(variants["business"]), compute_rmse(variants["all"])) < min(
        compute_rmse(variants["user"]), useful_rmse
    )
    np.testing.assert_allclose(variants["all"].prediction, predict(held_out))


def test_feature_importances_are_normalized_and_ranked(result, model):
    pdf = result("feature_importance", "feature_no")
    assert tuple(pdf.feature_name) == MODEL_FEATURES
    assert (
        pdf.split_count.sum()
        == (sum(map(len, model.trees.trees)) - QUICK_SETTINGS.trees) / 2
    )
    assert (
        pdf.importance.sum() == pytest.approx(1)
        and ((pdf.importance > 0) == (pdf.split_count > 0)).all()
    )
    assert (
        pdf.importance_rank.tolist()
        == pdf.importance.rank(method="first", ascending=False).tolist()
    )
    assert pdf.set_index("feature_name").importance_rank["user_avg_stars"] <= 5


def test_blend_is_weighted_average_of_model_and_baseline(
    result, sample_dir, held_out, predict, useful_rmse
):
    pdf = result("blended_predictions", "line_no")
    (weight,) = set(pdf.tree_weight)
    assert (
        matches_ratings(pdf, held_out)
        and 0 <= weight <= 1
        and compute_rmse(pdf) < useful_rmse
    )
    baseline = (
        run_sql_definition(sample_dir, "baseline_predictions")
        .sort_by("line_no")["prediction"]
        .to_numpy()
    )
    np.testing.assert_allclose(pdf.baseline, baseline)
    np.testing.assert_allclose(pdf.tree_prediction, predict(pdf))
    np.testing.assert_allclose(
        pdf.prediction, weight * pdf.tree_prediction + (1 - weight) * baseline
    )


def test_model_meets_rmse_threshold_without_profile_averages(
    result, held_out, predict, useful_rmse
):
    pdf = result("leak_free_predictions", "line_no")
    assert matches_ratings(pdf, held_out)
    np.testing.assert_allclose(pdf.profile_prediction, predict(pdf))
    assert (
        root_mean_square(pdf.profile_prediction - pdf.stars)
        < compute_rmse(pdf)
        < useful_rmse
    )


def test_recommendations_are_top_scored_candidates_per_user(
    result, sample_dir, predict
):
    candidates = (
        run_sql_definition(sample_dir, "ranked_candidates")
        .to_pandas()
        .query("rank_no <= 50")
    )
    scored = candidates.assign(
        shortlist_rank=candidates.rank_no, prediction=predict(candidates)
    )
    scored = scored.sort_values(
        ["user_id", "prediction", "business_id"], ascending=[True, False, True]
    )
    expected = scored.assign(rank_no=scored.groupby("user_id").cumcount() + 1).query(
        "rank_no <= 10"
    )
    pdf = result("model_recommendations", "user_id", "rank_no")
    assert pdf.values.tolist() == expected[pdf.columns].values.tolist()


def test_exported_nodes_reproduce_predictions(result, training):
    nodes = result("regularized_tree_ensemble", "tree_no", "node_no")
    assert (nodes.gain.dropna() > 1.4).all() and (
        nodes.row_count >= QUICK_SETTINGS.min_leaf_rows
    ).all()
    assert (
        nodes.tree_no.nunique() == QUICK_SETTINGS.trees
        and nodes.depth.max() == QUICK_SETTINGS.max_depth
    )

    def evaluate_tree(tree, node_no, pdf):
        node = tree[int(node_no)]
        if node.is_leaf:
            return node.leaf_value
        goes_left = pdf[node.feature_name] < node.threshold
        return np.where(
            goes_left,
            evaluate_tree(tree, node.left_node, pdf),
            evaluate_tree(tree, node.right_node, pdf),
        )

    scored = result("regularized_predictions", "line_no").query(
        "setting_name == 'penalized'"
    )
    pdf = (
        training.store.attach(training.rows.sparkSession.createDataFrame(scored))
        .toArrow()
        .to_pandas()
    )
    trees = (list(tree.itertuples()) for _, tree in nodes.groupby("tree_no"))
    np.testing.assert_allclose(
        nodes.base_score[0] + sum(evaluate_tree(tree, 0, pdf) for tree in trees),
        pdf.prediction,
    )


def test_contributions_are_additive_and_correlate_with_features(
    result, spark, training, model, train, held_out, predict
):
    pdf = result("prediction_explanations", "line_no")
    contributions, (base_value,) = np.stack(pdf.contributions), set(pdf.base_value)
    np.testing.assert_allclose(pdf.prediction, predict(held_out))
    np.testing.assert_allclose(base_value + contributions.sum(axis=1), pdf.prediction)
    assert abs(base_value - train.stars.mean()) < 0.1
    assert pdf.top_feature.tolist() == [
        MODEL_FEATURES[index] for index in np.abs(contributions).argmax(axis=1)
    ]
    assert set(np.flatnonzero(contributions.any(axis=0))) <= {
        index for index, _ in model.trees.splits()
    }

    features = (
        training.store.attach(spark.createDataFrame(held_out))
        .toArrow()
        .sort_by("line_no")
    )
    for name in ("user_avg_stars", "biz_stars"):
        values = features[name].to_numpy()
        feature_contributions = contributions[:, MODEL_FEATURES.index(name)]
        assert (
            np.corrcoef(values[values != 0], feature_contributions[values != 0])[0, 1]
            > 0.5
        )


def test_resumed_training_writes_reference_predictions_in_test_set_order(
    result, held_out, predict
):
    pdf = result("resumable_training_job", "row_no")
    assert pdf.row_no.tolist() == list(range(1, len(held_out) + 1))
    assert (
        pdf[["user_id", "business_id"]].values.tolist()
        == held_out[["user_id", "business_id"]].values.tolist()
    )
    np.testing.assert_array_equal(pdf.prediction, predict(held_out))
    assert set(zip(pdf.trees_kept, pdf.trees_added, pdf.trees_used)) == {(5, 5, 10)}


def test_rescoring_updates_reference_predictions_and_meets_rmse_threshold(
    result, held_out, predict, useful_rmse
):
    pdf = result("delivery_rescoring_job", "line_no")
    np.testing.assert_allclose(pdf.previous_prediction, predict(held_out))
    assert (pdf.prediction != pdf.previous_prediction).any()
    assert root_mean_square(pdf.prediction - held_out.stars) < useful_rmse
