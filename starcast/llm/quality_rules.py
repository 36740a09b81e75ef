"""Heuristic quality rules, run as a short-circuit cascade.

A document is dropped as soon as one rule rejects it, so rule order affects the cost but never the verdict. Rules are
profiled on a sample and ordered greedily by the number of remaining documents they reject per second of CPU time.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from starcast.llm.batches import Words, as_numpy, map_text_batches, sorted_distinct

REPEAT_NGRAM_SIZE = 5
SAMPLE_ROWS = 4_000
SAMPLE_TASKS = 4

# Common English insults. A single match does not reject a document; see the "abusive" rule.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


class Measures:
    """Lazily computed, cached metrics for a batch of texts, keyed by the names in ``METRICS``."""

    def __init__(
        self,
        texts: pa.Array,
        words: Words,
        precomputed: Mapping[str, np.ndarray] | None = None,
    ):
        self.texts = texts
        self.words = words
        self.known = dict(precomputed or {})

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = METRICS[name](self.texts, self.words)
        return self.known[name]

    def select(self, mask: np.ndarray) -> "Measures":
        """Return the metrics for the texts where ``mask`` is true."""
        precomputed = {name: values[mask] for name, values in self.known.items()}
        return Measures(self.texts.filter(mask), self.words.select(mask), precomputed)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines per text and how many of them duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    line_ids = as_numpy(lines.indices)
    text_indices = as_numpy(pc.list_parent_indices(split))
    has_word = as_numpy(
        pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]")
    )[line_ids]
    deduped_text_indices = (
        sorted_distinct(text_indices[has_word] << 32 | line_ids[has_word]) >> 32
    )
    total = np.bincount(text_indices[has_word], minlength=len(texts))
    return total, total - np.bincount(deduped_text_indices, minlength=len(texts))


def _make_word_match_counter(pattern: str) -> Callable[[pa.Array, Words], np.ndarray]:
    return lambda _, words: words.total(
        pc.match_substring_regex(words.vocabulary, pattern)
    )


def _count_repeated_words(_: pa.Array, words: Words) -> np.ndarray:
    return np.bincount(
        words.owners[words.in_repeated_window(REPEAT_NGRAM_SIZE)],
        minlength=words.text_count,
    )


METRICS: dict[str, Callable[[pa.Array, Words], np.ndarray]] = {
    "n_words": lambda _, words: words.counts,
    "word_chars": lambda _, words: words.total(pc.utf8_length(words.vocabulary)),
    "n_symbols": lambda _, words: words.total(
        pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
    ),
    "n_lines": lambda texts, _: _count_lines(texts)[0],
    "n_dup_lines": lambda texts, _: _count_lines(texts)[1],
    "n_repeat_words": _count_repeated_words,
    "n_upper_words": lambda _, words: words.total(pc.utf8_is_upper(words.vocabulary)),
    "n_letter_words": _make_word_match_counter(r"\pL"),
    "n_insults": _make_word_match_counter(
        rf"(?i)^[[:punct:]]*({'|'.join(INSULTS)})s?[[:punct:]]*$"
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a boolean mask of the rejected texts in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] >= 3)
        & (100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    ),
    QualityRule(
        "word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_upper_words"] > 50 * m["n_words"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"]),
    QualityRule(
        "abusive",
        lambda m: (m["n_insults"] >= 3) & (100 * m["n_insults"] >= m["n_words"]),
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Profile every rule on a sample of about ``sample_rows`` documents.

    Returns one row per combination of outcomes, with per-rule ``rejected`` and ``seconds`` arrays and a ``documents``
    count. Metrics in ``report`` are computed for all documents anyway, so they are excluded from the rule timings.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        shared_metrics = Measures(texts, Words.of(texts))
        precomputed = {name: shared_metrics[name] for name in report}
        outcomes, seconds = [], []
        for rule in rules:
            start_time = time.thread_time()
            outcomes.append(
                rule.rejects(Measures(texts, shared_metrics.words, precomputed))
            )
            seconds.append((time.thread_time() - start_time) / len(texts))
        columns = [
            pa.array(np.column_stack(outcomes).tolist()),
            pa.array([seconds] * len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["rejected", "seconds"])

    texts = docs.select("text")
    sample = texts.sample(
        min(1.0, sample_rows / max(1, texts.count())), seed=0
    ).repartition(SAMPLE_TASKS)
    trials = sample.select(
        map_text_batches(
            sample, profile_batch, "rejected array<boolean>, seconds array<double>"
        ).alias("trial")
    )
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    return (
        trials.select("trial.*")
        .groupBy("rejected")
        .agg(seconds.alias("seconds"), count("*").alias("documents"))
    )


def order_rules(rules: Sequence[QualityRule], profile: DataFrame) -> list[QualityRule]:
    """Order ``rules`` by rejections per second. Rules overlap, so only documents that pass earlier rules count."""
    patterns, remaining, ordered = profile.collect(), list(range(len(rules))), []
    costs = [
        max(1e-9, sum(pattern.seconds[i] for pattern in patterns)) for i in remaining
    ]

    def rule_priority(i: int) -> tuple[float, float]:
        return (
            sum(pattern.documents for pattern in patterns if pattern.rejected[i])
            / costs[i],
            -costs[i],
        )

    while remaining:
        best_index = max(remaining, key=rule_priority)
        remaining.remove(best_index)
        ordered.append(rules[best_index])
        patterns = [pattern for pattern in patterns if not pattern.rejected[best_index]]
    return ordered


def run_cascade(
    texts: pa.Array, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> pa.Array:
    """Return the ``report`` metrics and ``rejected_by`` for each text. Each rule skips texts already rejected."""
    metrics = Measures(texts, Words.of(texts))
    report_columns = [pa.array(metrics[name], pa.int64()) for name in report]
    rejected_by = np.full(len(texts), None)
    remaining = np.arange(len(texts))
    for rule in rules:
        rejected = rule.rejects(metrics)
        rejected_by[remaining[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            metrics, remaining = metrics.select(~rejected), remaining[~rejected]
    return pa.StructArray.from_arrays(
        [*report_columns, pa.array(rejected_by, pa.string())], [*report, "rejected_by"]
    )


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``rejected_by`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace and texts are never truncated. A null text has no words. Rows are evaluated
    independently, regardless of ID, and other columns are ignored. ``rejected_by`` is the first rule to reject the row.
    If several rules would, it can vary between runs because rule order depends on timings. ``sample_rows=0`` skips
    profiling and runs the rules in the given order, which saves a scan once :func:`order_rules` has run on similar data.
    """
    evaluated = docs.select(
        "doc_id", _verdict_expr(docs, rules, report, sample_rows).alias("verdict")
    )
    return evaluated.selectExpr(
        "doc_id", "verdict.*", "verdict.rejected_by IS NULL AS kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality_rules`, unchanged."""
    return docs.filter(
        _verdict_expr(docs, rules, (), sample_rows)["rejected_by"].isNull()
    )


def _verdict_expr(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_rows: int,
) -> Column:
    if sample_rows and len(rules) > 1:
        rules = order_rules(rules, profile_rules(docs, rules, report, sample_rows))
    fields = [*(f"{name} bigint" for name in report), "rejected_by string"]
    return map_text_batches(
        docs, lambda texts: run_cascade(texts, rules, report), ", ".join(fields)
    )
