"""Detect license notices with an exact set-similarity join between text blocks and templates in Spark SQL.

A block matches a template if it contains enough of the template's distinct words, in any order. Words are ranked by
the number of corpus blocks containing them, rarest first. Three filters then prune candidates with no false negatives:

- prefix: a block that may miss k of a template's words must contain one of its first k + 1;
- length: the block must contain at least as many template words as the minimum overlap;
- position: from the shared word onward, both ranked lists must be long enough to reach the minimum overlap.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.llm.columns import WORD_PATTERN, ascii_lower, plain_words, text_or_empty
from starcast.llm.license_templates import PHRASES, TEMPLATES
from starcast.operators.joins import merge_on_key
from starcast.sources.scratch import materialize

CONTAINMENT_PERCENT = 90

# A block is a line. A line ending in a letter or comma continues on the next, to keep hard-wrapped notices together.
BLOCK_SEPARATOR_PATTERN = r"\n(?<![a-z,]\n)(?<![a-z,]\r\n)"

_INDEX_TYPE = (
    "array<struct<rank int, place int, label string, template array<int>, needed int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment_percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return doc_id, n_words and the sorted ``phrases`` and ``matches`` arrays for each document.

    ``phrases`` lists (start, label) for each exact phrase match, where start is a zero-based word offset.
    ``matches`` lists (block, label, containment) for each block containing ``containment_percent`` of the words of one
    of a label's templates, with the highest ratio. Words are compared with A-Z lowercased and no ASCII punctuation.

    Null texts yield empty arrays and long texts are not truncated. Rows are deduplicated on id and text, and a null id
    is kept like any other. Other columns are ignored. The texts are read once and never shuffled.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must lie from 1 to 100")
    word_sets = [
        (label, set(_split_words(text)))
        for label, texts in templates.items()
        for text in texts
    ]
    vocabulary = sorted({word for _, words in word_sets for word in words})

    blocks = transform(
        split(ascii_lower(text_or_empty()), BLOCK_SEPARATOR_PATTERN), plain_words
    )
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), blocks.alias("blocks")
    )
    # Drop words outside the template vocabulary, since they cannot contribute to any overlap.
    pruned = transform(
        "blocks",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    scanned = tokenized.withColumn("words", flatten("blocks")).select(
        "doc_id",
        "text_hash",
        size("words").cast("bigint").alias("n_words"),
        _find_phrase_positions(col("words"), phrases).alias("phrases"),
        pruned.alias("blocks"),
    )
    scanned = materialize(scanned, "license-blocks")

    block_rows = scanned.select(
        "doc_id", "text_hash", posexplode("blocks").alias("block", "words")
    )
    matches = _find_matching_blocks(
        block_rows,
        word_sets,
        _rank_words_by_rarity(block_rows, vocabulary),
        containment_percent,
    )
    matches_agg = sort_array(
        collect_list(struct("block", "label", "containment"))
    ).alias("matches")
    join_keys = ("doc_id", "text_hash")
    merged = merge_on_key(
        [scanned.drop("blocks"), matches.groupBy(*join_keys).agg(matches_agg)],
        *join_keys
    )
    return merged.selectExpr(
        "doc_id", "n_words", "phrases", "coalesce(matches, array()) AS matches"
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = sequence(lit(0), size(words) - 1)
        match_starts = F.filter(
            starts, lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase)
        )
        labelled = transform(
            match_starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(array_contains(words, max(phrase, key=len)), labelled).otherwise(
            array()
        )

    phrase_matches = [
        find_phrase(_split_words(phrase), label) for phrase, label in phrases.items()
    ]
    return sort_array(
        concat(
            array().cast("array<struct<start: int, label: string>>"), *phrase_matches
        )
    )


def _rank_words_by_rarity(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank template words, rarest first. Collects one count per word to the driver, regardless of corpus size."""
    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: frequency.get(word, 0))
        )
    }


def _find_matching_blocks(
    blocks: DataFrame,
    word_sets: Sequence[tuple[str, set[str]]],
    ranks: Mapping[str, int],
    min_percent: int,
) -> DataFrame:
    entries = []
    for label, words in word_sets:
        template, min_overlap = sorted(ranks[word] for word in words), math.ceil(
            len(words) * min_percent / 100
        )
        entries += [
            {
                "rank": rank,
                "place": pos,
                "label": label,
                "template": template,
                "needed": min_overlap,
            }
            for pos, rank in enumerate(template[: len(template) - min_overlap + 1])
        ]
    index = blocks.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(entries)), _INDEX_TYPE))
    )
    prefix_ranks = {entry["rank"] for entry in entries}
    prefix_words = [word for word, rank in ranks.items() if rank in prefix_ranks]

    rank_map = from_json(lit(json.dumps(ranks)), "map<string, int>")
    ranked = blocks.filter(
        exists("words", lambda word: word.isin(prefix_words))
    ).withColumn("ranks", sort_array(transform("words", lambda word: rank_map[word])))
    candidates = (
        ranked.select("*", posexplode_outer("ranks").alias("block_place", "rank"))
        .join(broadcast(index), "rank")
        .filter("size(ranks) >= needed")
        .filter("least(size(ranks) - block_place, size(template) - place) >= needed")
    )
    overlap = size(array_intersect("ranks", "template"))
    verified = candidates.filter(overlap >= col("needed")).groupBy(
        "doc_id", "text_hash", "block", "label"
    )
    return verified.agg(F.max(overlap / size("template")).alias("containment"))
