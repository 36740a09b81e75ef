"""Tests for tokenization and packing against the tokenizers library and a best-fit decreasing reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from starcast.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    plan_slots,
    tokenize_and_split,
)
from starcast.llm.queries import packed_sequences, token_counts
from starcast.llm.token_counts import TokenCounter, count_tokens
from starcast.llm.token_ids import TokenEncoder
from starcast.llm.tokenization import resolve_tokenizer_path
from tests.helpers import assert_rows
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def get_reference_token_ids(tokenizer_name, texts):
    encoded = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_counts_and_ids_match_reference_for_random_texts(name):
    rng = random.Random(name)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\0.,!'<|>07sdtΣİßé漢😀\N{EM SPACE}"]
    fragments += ["  ", " the", "'ll", "Ing", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [f"a{chr(code)}b {chr(code)} 1{chr(code)}." for code in range(1, 0x3100)]
    batch = pa.array(["skipped", *texts])[1:]
    expected = get_reference_token_ids(name, texts)
    assert TokenCounter(resolve_tokenizer_path(name)).counts(batch).to_pylist() == list(
        map(len, expected)
    )
    assert (
        list(
            map(
                unpack,
                TokenEncoder(resolve_tokenizer_path(name)).encode(batch).to_pylist(),
            )
        )
        == expected
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/tiny.json")
    counter = TokenCounter(f"{tmp_path}/tiny.json")
    assert counter.whole == vocabulary.keys() - {"abc"}
    assert counter.counts(pa.array(["abc bc", ""])).to_pylist() == [3, 0]


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"d": 0, " ": 1, "d ": 2}, [("d", " ")])).save(
        f"{tmp_path}/spanning.json"
    )
    with pytest.raises(ValueError, match="word by word"):
        TokenCounter(f"{tmp_path}/spanning.json")


def test_count_tokens_handles_edge_cases_and_duplicates(spark):
    rows = [*EDGE_CASE_TEXTS.items(), (3, "one"), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(WORD_BPE),
    )
    expected = zip(rows, get_reference_token_ids(WORD_BPE, [text for _, text in rows]))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(ids)) for (doc_id, _), ids in expected],
    )


def test_token_counts_job_matches_reference(spark, sample_dir):
    texts = read_texts(sample_dir)
    counts = dict(
        zip(texts, map(len, get_reference_token_ids(WORD_BPE, texts.values())))
    )
    assert_rows(
        token_counts(spark, sample_dir),
        [(i, len(texts[i].encode()), n, n > 2048) for i, n in counts.items()],
    )


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_best_fit_decreasing(seed):
    rng, capacity = random.Random(seed), 10 + 3 * seed
    lengths = [
        rng.randint(1, rng.choice([3, capacity // 2, capacity])) for _ in range(300)
    ]
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for slots in plan_slots(Counter(lengths), capacity):
        for index in range(slots.pieces):
            sequence_id = slots.first_sequence + index // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.offset + index % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
            ranks[slots.length].append(slots.first_rank + index)
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(lengths, capacity)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_packing_preserves_tokens_for_edge_cases_and_duplicates(
    spark, unmerged_partitions
):
    rows = [
        *EDGE_CASE_TEXTS.items(),
        *[(50, "a" + " a" * 62)] * 30,
        (51, "a" + " a" * 63),
        (None, "no id"),
    ]
    chunks = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTE_BPE),
        64,
        end_id=2,
    )
    sequences = assemble_sequences(assign_to_sequences(chunks, 64)).collect()

    actual, expected = Counter(), Counter()
    for _, ids, doc_ids, offsets in sequences:
        ids = unpack(ids)
        assert offsets[0] == 0 and len(ids) <= 64
        actual.update(
            (doc_id, *ids[start:end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
        )
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(BYTE_BPE, [text for _, text in rows])
    ):
        ids = [*ids, 2]
        expected.update(
            (doc_id, *ids[max(0, end - 64) : end]) for end in range(len(ids), 0, -64)
        )
    assert actual == expected


def test_packing_job_packs_all_tokens_with_high_utilization(spark, sample_dir):
    texts = read_texts(sample_dir)
    ids_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, get_reference_token_ids(BYTE_BPE, texts.values()))
    }
    chunks = (
        packed_sequences(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "piece"])
    )
    by_document = chunks.groupby("doc_id")
    by_sequence = chunks.sort_values("offset").groupby("sequence_id")
    assert by_document.length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert (by_document.cumcount() == chunks.piece).all() and (
        chunks.length[chunks.piece > 0] == 1024
    ).all()
    assert (by_document.length.cumsum() - chunks.length - chunks.start == 0).all()
    assert (by_sequence.length.cumsum() - chunks.length - chunks.offset == 0).all()
    assert (
        by_sequence.length.sum().max() == 1024 < by_sequence.length.sum().mean() * 1.01
    )
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
