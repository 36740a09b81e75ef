"""Tests for URL rules and character n-gram models (reference scores, held-out accuracy). All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from starcast.llm.queries import URL_RULES
from starcast.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from starcast.llm.url_model import (
    ALPHABET_SIZE,
    HOLDOUT_MODULUS,
    UrlModel,
    fit_logistic,
)
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows
from tests.llm.corpus import with_conflicting_columns

STEMS = {
    True: "casino bet pills win free bonus".split(),
    False: "news city lab school art docs".split(),
}


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for rejected in rng.choices([True, False], k=count):
        yield "{}-{}.example/{}/{}".format(
            *rng.choices(STEMS[rejected], k=3), rng.randrange(999)
        ), rejected


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y=/de/#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        *[("x://net/#", "net", "/", "net/", BLOCK)] * 2,
        ("http://example.net?q=://org/fr/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://É.org/fr/\nb", "É.org", "/fr/\nb", "org/fr/", ALLOW),
        (
            "http://example.com/de/" + "x" * 50_000,
            "example.com",
            "/de/" + "x" * 50_000,
            "example.com/de/",
            BLOCK,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.net/", "://")),
    ]
    result_df = filter_urls(
        with_conflicting_columns(pages(spark, [url for url, *_ in cases])), URL_RULES
    )
    assert_rows(
        result_df.drop("score", "block_probability"),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


def test_scores_match_witten_bell_log_likelihood_ratio(spark):
    examples_df = create_local_dataframe(
        spark, set(generate_labelled_urls(0, 80)), "address string, rejected boolean"
    )
    train_rows = examples_df.filter(
        pmod(xxhash64("address"), lit(HOLDOUT_MODULUS)) != 0
    ).collect()

    def extract_ngrams(address):
        padded = "^^" + re.sub(r"[^a-z0./_-]", "*", re.sub(r"\d", "0", address)) + "$"
        return [
            (padded[end], [padded[end - length : end] for length in range(3)])
            for end in range(2, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for address, rejected in train_rows:
        for character, contexts in extract_ngrams(address):
            for context in contexts:
                next_char_counts[rejected, context][character] += 1

    def log_prob(rejected, character, contexts):
        prob = 1 / ALPHABET_SIZE
        for counts in filter(
            None, (next_char_counts[rejected, context] for context in contexts)
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        return math.log(prob)

    test_urls = ["casino-lab.example/art/12", "q", "ü!.example/"]
    log_ratios = {
        url: [
            log_prob(True, *ngram) - log_prob(False, *ngram)
            for ngram in extract_ngrams(url)
        ]
        for url in test_urls
    }
    scored_df = UrlModel.fit(examples_df, order=3).score(
        create_local_dataframe(spark, zip(test_urls), "address string")
    )
    assert_rows(
        scored_df.select("address", "score"),
        [(url, sum(ratios) / len(ratios)) for url, ratios in log_ratios.items()],
    )


def test_model_generalizes_rules_to_unlisted_hosts(spark):
    labelled = list(generate_labelled_urls(1, 800))
    hosts = sorted(
        {(address.partition("/")[0], rejected) for address, rejected in labelled}
    )
    rules = [
        UrlRule(BLOCK if rejected else ALLOW, host) for host, rejected in hosts[::2]
    ]
    unmatched = (
        filter_urls(pages(spark, [f"https://{a}" for a, _ in labelled]), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched) > 300
    assert sum(
        (row.verdict == BLOCK) == labelled[row.page_id][1] for row in unmatched
    ) > 0.97 * len(unmatched)


def test_calibration_recovers_a_known_curve_and_stays_finite():
    probs = {
        score / 10: 1 / (1 + math.exp(1 - 3 * score / 10)) for score in range(-20, 21)
    }
    bins = [
        (s, label, round(1e5 * (p if label else 1 - p)))
        for s, p in probs.items()
        for label in (True, False)
    ]
    assert fit_logistic(bins) == pytest.approx((3, -1), abs=1e-3)
    assert fit_logistic([(-1, False, 8), (1, True, 8)]) == pytest.approx(
        (math.log(9), 0), abs=1e-6
    )
    slope, intercept = fit_logistic([(2, False, 5), (2, True, 5)])
    assert 2 * slope + intercept == pytest.approx(0, abs=1e-6) and fit_logistic(
        [(1, True, 3)]
    ) == (0, 0)
