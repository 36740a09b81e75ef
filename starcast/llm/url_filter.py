"""Allow or block pages by URL rules, falling back to a model trained on the pages those rules match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from starcast.llm.columns import ascii_lower, text_or_empty
from starcast.llm.url_model import UrlModel
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Favor precision: blocking a good page is assumed to cost more than passing a bad one on to the text filters.
BLOCK_THRESHOLD = 0.9

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, score and block_probability for each row of ``pages``.

    The host runs from the first '://' up to '/', '?' or '#' and is ASCII-lowercased. The path runs from there up to '?'
    or '#'. The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when the
    model's probability for its host and path exceeds ``block_threshold``. If ``model`` is omitted, one is trained on
    the pages labeled by the rules.

    A null URL, or one without '://', has an empty host and path, gets a null score and is allowed. Long URLs are never
    truncated. Duplicate rows are preserved in the output but deduplicated for training. Other columns are ignored.
    """
    if not {rule.verdict for rule in rules} <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    labeled = materialize(parsed.withColumn("rule", _match_longest_rule(rules)), "urls")
    labeled = labeled.withColumn("address", concat("host", "path"))

    model = model or UrlModel.fit(
        labeled.withColumn("rejected", col("rule.verdict") == BLOCK)
    )
    scores = model.score(labeled.filter("address != ''").select("address").distinct())
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(labeled, scores, "address").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "score",
        "block_probability",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
