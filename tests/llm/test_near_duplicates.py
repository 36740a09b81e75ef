"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from starcast.llm.components import connected_components
from starcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starcast.llm.signatures import MultiIndex
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows
from tests.llm.brute_force import find_duplicate_clusters
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def make_near_duplicate_texts():
    """Build copies with varying edits, an overlap chain, shared boilerplate, and pairs at and just below 85% Jaccard."""
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 90)
    chain_words = generate_text(3, 400).split()
    texts = [mutate_text(original, seed, seed % 5) for seed in range(200)]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    texts += [
        f"{boilerplate} {generate_text(seed // 2, 8 + seed // 2)} end{seed}"
        for seed in range(60)
    ]
    texts += [
        generate_text(4, 104),
        generate_text(4, 89),
        generate_text(5, 104),
        generate_text(5, 88),
    ]
    doc_ids = np.random.default_rng(0).permutation(len(texts)) * 1009 - 2**40
    return dict(zip(doc_ids.tolist(), texts)) | EDGE_CASE_TEXTS


@pytest.mark.parametrize(("percent", "block_weight"), [(85, 6_000), (80, 150_000)])
def test_clusters_match_brute_force(spark, percent, block_weight):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(documents(spark, texts))
    assert_rows(
        cluster_near_duplicates(docs, percent, block_weight=block_weight),
        find_duplicate_clusters(texts, percent),
    )


@pytest.mark.parametrize(
    "index",
    [MultiIndex(16, 6), MultiIndex(5, 8, chunk_errors=2, bits=1), MultiIndex(4, 3, 0)],
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    for _ in range(200):
        signature = rng.integers(0, 2**index.bits, index.length).astype(np.int16)
        chunk_positions = rng.permuted(
            np.arange(index.length).reshape(index.chunks, -1), axis=1
        )[:, : index.chunk_errors + 1]
        worst_case_positions = rng.permutation(chunk_positions.ravel())
        for flip_positions, should_collide in [
            (worst_case_positions[:-1], True),
            (worst_case_positions, False),
        ]:
            mutated = signature.copy()
            mutated[flip_positions] ^= 1
            keys, mutated_keys = index.keys(np.stack([signature, mutated]))
            assert (
                bool(set(keys) & set(mutated_keys))
                == should_collide
                == (len(flip_positions) <= index.radius)
            )


def test_signature_agreement_estimates_jaccard_similarity():
    index = MultiIndex.for_similarity(85)
    elements = np.arange(400 * 200, dtype=np.uint64).reshape(400, 200)
    hamming_distances = (
        index.signatures(list(elements[:, :185]))
        != index.signatures(list(elements[:, 15:]))
    ).sum(axis=1)
    assert hamming_distances.mean() == pytest.approx(0.15 * index.length, rel=0.05)
    assert hamming_distances.var() == pytest.approx(
        0.15 * 0.85 * index.length, rel=0.25
    )
    assert index.miss_chance(0.85) < 1e-5


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(2).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (999, *range(101, 300))
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text), (4, other_text), (5, None), (6, ""), (None, text)],
    )


def fill_template(template, page_id, num_unique_words):
    return " ".join([template, *(f"own{page_id}x{i}" for i in range(num_unique_words))])


def test_skips_comparing_templated_pages_just_below_threshold(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("blocks were compared")

    monkeypatch.setattr("starcast.llm.near_duplicates._spanning_links", fail_if_called)
    texts = {
        page_id: fill_template(generate_text(1, 204), page_id, 18 + page_id % 10)
        for page_id in range(2_000)
    }
    assert_rows(
        cluster_near_duplicates(documents(spark, texts), 85),
        [(n, 218 + n % 10, n, True) for n in texts],
    )


def test_clusters_templated_pages_at_threshold_boundary(spark):
    # 170 shared shingles reach 85% with at most 30 unshared ones. Each successive template starts with more unique words.
    texts = {
        100 * template_id
        + page_index: fill_template(
            generate_text(template_id, 174),
            100 * template_id + page_index,
            template_id + page_index,
        )
        for template_id in range(20)
        for page_index in range(32)
    }
    assert_rows(
        cluster_near_duplicates(documents(spark, texts), 85),
        find_duplicate_clusters(texts, 85),
    )
