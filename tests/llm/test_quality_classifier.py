"""Test attention model gradients with finite differences and quality classifier accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.llm.attention import AttentionModel
from starcast.llm.passages import NUM_FEATURES, PASSAGE_WORDS, Bags, encode_passages
from starcast.llm.quality_classifier import score_quality, train_quality_model
from starcast.llm.queries import quality_scores
from starcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(doc_id):
    """Generate a document with eight passages. If ``doc_id`` is even, one passage is synthetic spam."""
    passages = [generate_text(f"{doc_id}/{i}", PASSAGE_WORDS) for i in range(8)]
    if doc_id % 2 == 0:
        passages[doc_id // 2 % 8] = generate_text(doc_id, PASSAGE_WORDS).replace(
            "w", "BUY$"
        )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (3, 0),
        (5, 7),
        (999, 1),
    ]
    docs = documents(
        spark, [(doc_id, make_document(doc_id)) for doc_id in [*range(80), 0]]
    )
    return train_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(create_local_dataframe(spark, labels, LABELS_SCHEMA)),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = [rng.random((size, NUM_FEATURES)) for size in (1, 4, 3)]
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fit(bags, labels, steps=3)
    batch = Bags.join(bags)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.forward(batch).scores)).mean()

    for name, gradient in model.gradients(batch, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-15
        )


def test_attention_identifies_spam_passage_in_unseen_documents(spark, model):
    for row in score_quality(
        documents(spark, {n: make_document(n) for n in range(100, 140)}), model
    ).collect():
        assert row.n_passages == 8 and round(row.score) == row.doc_id % 2
        assert row.doc_id % 2 or row.key_passage == row.doc_id // 2 % 8


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    rows = [*EDGE_CASE_TEXTS.items(), (3, "one"), (None, "no id")]
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, rows).coalesce(1)), model
    ).collect()
    unbatched_scores = [
        model.forward(encode_passages(pa.array([text or ""]))).scores[0]
        for _, text in rows
    ]
    assert [row.score for row in scored_rows] == pytest.approx(
        unbatched_scores
    ) and all(0 <= score <= 1 for score in unbatched_scores)


@pytest.mark.parametrize(
    ("bound", "drawn"),
    [({"most_documents": 7}, 7), ({"most_bytes": 3 * 8 * NUM_FEATURES * 4}, 3)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, drawn):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda bags, labels, seed: list(map(len, bags))
    )
    docs = documents(spark, {n: make_document(n) for n in range(20)})
    labels = [(n, n % 2) for n in range(20)]
    assert (
        train_quality_model(
            docs, create_local_dataframe(spark, labels, LABELS_SCHEMA), **bound
        )
        == [8] * drawn
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir).toArrow().sort_by("doc_id")
    labeled_pdf = scores.to_pandas().merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    held_out = labeled_pdf[labeled_pdf.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labeled_pdf.assign(
        quality=labeled_pdf.quality.mask(labeled_pdf.held_out, 1 - labeled_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    flipped_label_scores = (
        quality_scores(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    )
    np.testing.assert_allclose(flipped_label_scores["score"], scores["score"])
