"""Test the prefix-filtered decontamination join against exhaustive n-gram lookup. Benchmark items are synthetic."""

import pytest

from starcast.llm.decontamination import detect_contamination, drop_contaminated
from starcast.llm.queries import benchmark_contamination
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = {
    2: QUESTION,
    10: f"Intro: {QUESTION}"[:110],
    3: "École!",
    4: "b, C",
    5: "same " * 20,
}
BENCHMARK_ITEMS |= {6: None, 7: "?", 8: "a b c d"}


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_job_finds_all_matches_in_edge_case_texts(spark, tmp_path):
    words = QUESTION.split()
    question_variants = [
        QUESTION.upper(),
        ",\n".join(words[5:18]),
        " ".join(words[5:17]),
    ]
    question_variants += [mutate_text(QUESTION, 0, 1), f"{QUESTION} " * 3]
    question_variants += [
        f"{generate_text(1, filler_length)} {' '.join(words[:13])}"
        for filler_length in (247, 248)
    ] + [f"{EDGE_CASE_TEXTS[12]} {QUESTION}"]
    texts = EDGE_CASE_TEXTS | dict(enumerate(question_variants, 100))
    with_conflicting_columns(documents(spark, [*texts.items()] * 2)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with_conflicting_columns(
        benchmark(spark, [*BENCHMARK_ITEMS.items()] * 2)
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_rows(
        benchmark_contamination(spark, str(tmp_path)),
        brute_force.compute_contamination(texts, BENCHMARK_ITEMS),
    )


@pytest.mark.parametrize(("percent", "index_bytes"), [(100, 30_000), (70, 2**20)])
def test_filters_have_no_false_negatives_with_small_vocabulary(
    spark, percent, index_bytes
):
    texts, items = (
        {n: generate_text(f"{n}/{size}", size, vocabulary=2) for n in range(30)}
        for size in (120, 20)
    )
    item_ngrams = {
        ngram
        for text in items.values()
        for ngram in brute_force.ngrams(text.split(), 13)
    }

    def meets_threshold(doc_ngram, item_ngram):
        overlap = sum(
            left == right
            for left, right in zip(
                brute_force.ngrams(doc_ngram, 3), brute_force.ngrams(item_ngram, 3)
            )
        )
        return 100 * overlap >= percent * 11

    def find_spans(text):
        doc_ngrams = enumerate(brute_force.ngrams(text.split(), 13))
        return [
            (start, start + 13)
            for start, doc_ngram in doc_ngrams
            if any(meets_threshold(doc_ngram, item_ngram) for item_ngram in item_ngrams)
        ]

    settings = {"containment_percent": percent, "index_bytes": index_bytes}
    result_df = detect_contamination(
        documents(spark, texts), benchmark(spark, items.items()), **settings
    )
    expected = {doc_id: find_spans(text) for doc_id, text in texts.items()}
    assert dict(result_df.select("doc_id", "spans").collect()) == expected and any(
        expected.values()
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (1, f"{generate_text(1, 600)} {QUESTION}"),
        (2, None),
        (3, "fine"),
        (3, "fine"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (4, QUESTION), (4, QUESTION), (None, QUESTION)])
    )
    decontaminated_df = drop_contaminated(docs, benchmark(spark, [(None, QUESTION)]))
    assert decontaminated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 7


def test_keeps_clean_row_sharing_id_with_contaminated_row(spark):
    clean_rows = [
        (None, generate_text(2, 30)),
        (None, None),
        (7, generate_text(2, 30)),
        (8, generate_text(3, 5_000)),
    ]
    docs = documents(
        spark,
        [*clean_rows, (None, QUESTION), (7, QUESTION), (8, QUESTION), (8, QUESTION)],
    )
    assert_rows(drop_contaminated(docs, benchmark(spark, [(1, QUESTION)])), clean_rows)
