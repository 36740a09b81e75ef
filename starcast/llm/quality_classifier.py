"""Document quality classifier using attention over passages, trained on document-level labels."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from starcast.llm.attention import AttentionModel
from starcast.llm.batches import map_text_batches, sizes_to_offsets
from starcast.llm.passages import NUM_FEATURES, encode_passages
from starcast.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 64 * 2**20


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = MAX_TRAINING_DOCUMENTS,
    most_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> AttentionModel:
    """Train a model on the texts in ``docs`` and the binary ``quality`` column of ``labels``, joined on doc_id.

    A sample is encoded on the executors and collected to the driver for training. Sampling uses a hash of the id, so
    it is independent of partitioning and row order. The sample is capped at ``most_documents`` labelled ids and
    ``most_bytes`` of encoded passages. Sampled documents are not truncated.

    Labels other than 0 and 1, ids with conflicting labels and null ids are excluded. Rows with the same id are
    deduplicated by keeping the lexicographically greatest text. With no examples, the model scores everything 0.5.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = (
        consistent_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(most_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy("draw", "label").agg(F.max("text").alias("text"))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bag.tobytes() for bag in encode_passages(texts).split()], pa.binary()
        )

    encoded = materialize(
        examples.select(
            "draw",
            "label",
            map_text_batches(examples, encode_batch, "binary").alias("bag"),
        ),
        "bags",
    )
    sizes = sorted(encoded.select("draw", length("bag")).collect())
    keys_in_budget = [
        key
        for (key, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= most_bytes
    ]
    sample = (
        encoded.filter(col("draw") <= max(keys_in_budget, default=None))
        .toArrow()
        .sort_by("draw")
    )
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, NUM_FEATURES)
        for bag in sample["bag"]
    ]
    return AttentionModel.fit(bags, sample["label"].to_numpy(), seed)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1), n_passages, key_passage and key_attention for each row of ``docs``.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties go to the first. The
    score depends only on the full text. Null and blank texts are scored as one empty passage. Rows are scored
    independently, regardless of id and without a shuffle. Other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts)
        result = model.forward(bags)
        offsets = sizes_to_offsets(bags.sizes)
        key_passages = np.array(
            [result.attention[start:end].argmax() for start, end in pairwise(offsets)]
        )
        columns = [
            result.scores.round(12),
            bags.sizes,
            key_passages,
            result.attention[offsets[:-1] + key_passages].round(12),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "key_passage", "key_attention"]
        )

    prediction = map_text_batches(
        docs,
        score_batch,
        "score double, n_passages bigint, key_passage bigint, key_attention double",
    )
    return docs.select("doc_id", prediction.alias("rating")).select(
        "doc_id", "rating.*"
    )
