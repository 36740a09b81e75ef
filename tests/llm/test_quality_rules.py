"""Tests for quality metrics against a Python reference, and for rule ordering and short-circuiting."""

import random
import time

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.llm.quality_rules import (
    RULES,
    QualityRule,
    evaluate_quality_rules,
    order_rules,
    profile_rules,
    run_cascade,
)
from starcast.llm.queries import quality_verdicts
from tests.helpers import assert_rows
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts, each built to fail only the rule named by its key.
TEXTS_BY_FAILED_RULE = {
    None: generate_text(0, 60),
    "too_short": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 6)} {generate_text(3, 40)} {generate_text(2, 6)}",
    "repeated_lines": "menu\n" * 5 + generate_text(4, 90),
    "word_length": generate_text(5, 30).replace("w", "w" * 15),
    "symbols": generate_text(6, 30).replace("w", "#w"),
    "shouting": generate_text(7, 30).upper(),
    "few_letters": generate_text(8, 30).replace("w", ""),
    "abusive": f"You idiot, you stupid losers! {generate_text(9, 30)}",
}


def test_metrics_match_reference_for_edge_cases_and_duplicates(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b ", "a ", "\n", "é\t", "#"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_TEXTS.items(),
        *((7, text) for text in random_texts * 2),
        (None, "no id"),
    ]
    result_df = evaluate_quality_rules(
        with_conflicting_columns(documents(spark, rows)), report=METRIC_COLUMNS
    )
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_quality_metrics(text)[:5]) for doc_id, text in rows],
    )


def test_each_rule_rejects_its_target_text_in_any_order():
    for seed in range(5):
        verdicts = run_cascade(
            pa.array(TEXTS_BY_FAILED_RULE.values()),
            random.Random(seed).sample(RULES, len(RULES)),
        )
        assert verdicts.field("rejected_by").to_pylist() == list(TEXTS_BY_FAILED_RULE)


def test_cascade_skips_texts_rejected_by_earlier_rules():
    seen = []

    def record_texts(metrics):
        seen.extend(metrics.texts.to_pylist())
        return metrics["n_words"] < 0

    run_cascade(
        pa.array(TEXTS_BY_FAILED_RULE.values()),
        [*RULES, QualityRule("last", record_texts)],
    )
    assert seen == [TEXTS_BY_FAILED_RULE[None]]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name, lower_bound, upper_bound, cpu_seconds):
        def rejects(metrics):
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return (metrics["n_words"] >= lower_bound) & (
                metrics["n_words"] < upper_bound
            )

        return QualityRule(name, rejects)

    rules = [make_rule("dear", 0, 90, 0.3), make_rule("covered", 0, 40, 0.01)]
    rules += [make_rule("few", 50, 60, 0.01), make_rule("many", 0, 50, 0.01)]
    docs = documents(
        spark, {count: generate_text(count, count) for count in range(100)}
    )
    assert [rule.name for rule in order_rules(rules, profile_rules(docs, rules))] == [
        "many",
        "few",
        "dear",
        "covered",
    ]


def test_quality_job_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir).toArrow()
    expected = [
        (doc_id, *compute_quality_metrics(text))
        for doc_id, text in read_texts(sample_dir).items()
    ]
    assert_rows(verdicts.drop_columns("kept"), expected)
    labelled = verdicts.to_pandas().merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert labelled.query("quality == 0").kept.mean() < 0.1
    assert (
        labelled.query("quality == 1 and toxic == 0 and not base_failed").kept.mean()
        > 0.99
    )
