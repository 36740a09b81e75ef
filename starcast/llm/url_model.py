"""Classify URLs as accepted or rejected using two character n-gram language models in Spark SQL.

Each is a Markov model that interpolates all context lengths up to ``order - 1`` with Witten-Bell smoothing, so rarely
seen contexts get little weight. An address's score is its mean per-character log-likelihood ratio of the rejected model
to the accepted model. Platt scaling, fitted on held-out examples, converts the score to a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    map_from_entries,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starcast.llm.columns import ascii_lower
from starcast.operators.joins import broadcast_if_small, lookup_join
from starcast.sources.scratch import materialize

NGRAM_ORDER = 5
HOLDOUT_MODULUS = 5

# Bin width of the score histogram used for calibration.
SCORE_BIN_WIDTH = 0.01

# Letters, 0 for any digit, four punctuation marks, * for any other character, and $ as the end marker.
ALPHABET_SIZE = 26 + 1 + 4 + 1 + 1

_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class UrlModel:
    """A character n-gram URL classifier. ``contexts`` holds the next-character counts per context and class."""

    contexts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame, order: int = NGRAM_ORDER) -> "UrlModel":
        """Train on the distinct (address, rejected) rows, dropping any with nulls.

        A fifth of the addresses are held out for calibration and the rest supply the n-gram counts. If the holdout set
        is missing either class, every probability is 0.5.
        """
        examples = materialize(
            examples.select("address", "rejected").dropna().distinct(), "url-examples"
        )
        is_held_out = pmod(xxhash64("address"), lit(HOLDOUT_MODULUS)) == 0
        model = cls(
            materialize(
                _count_contexts(examples.filter(~is_held_out), order), "url-contexts"
            ),
            order,
        )
        scored = model.score(examples.filter(is_held_out))
        bins = scored.groupBy(
            F.round(col("score") / SCORE_BIN_WIDTH) * SCORE_BIN_WIDTH, "rejected"
        ).count()
        slope, intercept = fit_logistic(sorted(map(tuple, bins.collect())))
        return replace(model, slope=slope, intercept=intercept)

    def score(self, addresses: DataFrame) -> DataFrame:
        """Add ``score`` and ``block_probability`` to distinct rows with an ``address``. The input is scanned twice."""
        ngrams = addresses.withColumn(
            "gram", explode_outer(_char_ngrams(col("address"), self.order))
        )
        ratios = materialize(
            self._log_ratios(ngrams.select("gram").distinct()), "url-ratios"
        )
        ngrams_with_ratios = ngrams.join(broadcast_if_small(ratios), "gram", "left")
        scored = ngrams_with_ratios.groupBy(*addresses.columns).agg(
            F.round(avg("log_ratio"), 9).alias("score")
        )
        return scored.withColumn(
            "block_probability",
            1 / (1 + exp(-self.slope * col("score") - self.intercept)),
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the rejected-to-accepted log-likelihood ratio of each n-gram's last character given its context."""
        context_counts = lookup_join(
            _explode_contexts(ngrams, self.order), self.contexts, "context"
        )
        class_stats = (
            struct(
                coalesce(col(name)["counts"][col("next")], lit(0)).alias("count"),
                f"{name}.total",
            )
            .withField("kinds", size(f"{name}.counts"))
            .alias(name)
            for name in _CLASSES
        )
        levels = sort_array(collect_list(struct(F.length("context"), *class_stats)))

        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            smoothed_prob = (level["count"] + level["kinds"] * lower_order_prob) / (
                level["total"] + level["kinds"]
            )
            return when(level["total"] > 0, smoothed_prob).otherwise(lower_order_prob)

        p_accepted, p_rejected = (
            aggregate(f"levels.{name}", lit(1 / ALPHABET_SIZE), interpolate)
            for name in _CLASSES
        )
        by_ngram = context_counts.groupBy("gram").agg(levels.alias("levels"))
        return by_ngram.select("gram", log(p_rejected / p_accepted).alias("log_ratio"))


def fit_logistic(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit Platt scaling to (score, label, count) bins. Return (slope, intercept), or zeros if a class is missing."""
    positives, negatives = (
        sum(count for _, label, count in bins if label == class_label)
        for class_label in (True, False)
    )
    if not (positives and negatives):
        return 0.0, 0.0
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = {True: (positives + 1) / (positives + 2), False: 1 / (negatives + 2)}
    slope = intercept = 0.0
    for _ in range(200):
        probs = [
            (1 + math.tanh((slope * score + intercept) / 2)) / 2 for score, _, _ in bins
        ]
        errors = [
            (score, count * (targets[label] - prob))
            for (score, label, count), prob in zip(bins, probs)
        ]
        weights = [
            (score, count * prob * (1 - prob))
            for (score, _, count), prob in zip(bins, probs)
        ]
        grad_0, grad_1 = (
            sum(error * score**power for score, error in errors) for power in range(2)
        )
        hess_0, hess_1, hess_2 = (
            sum(weight * score**power for score, weight in weights)
            for power in range(3)
        )
        hess_0 = hess_0 * (1 + 1e-6) + 1e-9
        hess_2 = hess_2 * (1 + 1e-6) + 1e-9
        determinant = hess_0 * hess_2 - hess_1**2
        step = (hess_0 * grad_1 - hess_1 * grad_0) / determinant, (
            hess_2 * grad_0 - hess_1 * grad_1
        ) / determinant
        # Clip the Newton step to a norm of at most 1 to limit overshoot.
        step_norm = math.hypot(*step)
        slope, intercept = slope + step[0] / max(1, step_norm), intercept + step[
            1
        ] / max(1, step_norm)
        if step_norm < 1e-9:
            break
    return slope, intercept


def _char_ngrams(address: Column, order: int) -> Column:
    """Return the character n-grams of length ``order`` for a normalized address padded with start and end markers."""
    normalized = regexp_replace(
        regexp_replace(ascii_lower(address), "[0-9]", "0"), r"[^a-z0./_\-]", "*"
    )
    padded = concat(lit("^" * (order - 1)), normalized, lit("$"))
    return regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))"), 1)


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into a row per ``context`` of length 0 to ``order - 1``, with its last character as ``next``."""
    contexts = array(
        *(substring("gram", order - length, length) for length in range(order))
    )
    return ngrams.select(
        "*",
        substring("gram", order, 1).alias("next"),
        explode(contexts).alias("context"),
    )


def _count_contexts(examples: DataFrame, order: int) -> DataFrame:
    ngrams = examples.select(
        "rejected", explode_outer(_char_ngrams(col("address"), order)).alias("gram")
    ).groupBy("gram")
    ngram_counts = ngrams.agg(
        count_if(~col("rejected")).alias("accepted"),
        count_if("rejected").alias("rejected"),
    )
    counts = (
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "next")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )

    def collect_next_char_counts(name: str) -> Column:
        entries = collect_list(when(col(name) > 0, struct("next", name)))
        return struct(
            map_from_entries(entries).alias("counts"), F.sum(name).alias("total")
        ).alias(name)

    return counts.groupBy("context").agg(*map(collect_next_char_counts, _CLASSES))
