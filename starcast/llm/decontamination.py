"""Detect benchmark contamination in a corpus with a prefix-filtered set-similarity join in Spark SQL.

A benchmark window is the set of its (offset, shingle) pairs. A document span of the same length matches if it contains
enough of them. If a span may miss k of them, it must contain one of any k + 1, so only the k + 1 that are rarest in
the corpus are joined with the documents. Each joined shingle determines the start of a candidate span, which must lie
within the document and is then verified word by word.

The corpus is scanned twice, to count shingles and to match them, and no text is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starcast.llm.columns import ascii_lower, plain_words, ceil_percent, text_or_empty
from starcast.operators.joins import (
    broadcast_if_small,
    lookup_join,
    merge_on_key,
    stack,
)
from starcast.sources.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATION_THRESHOLD_PERCENT = 5

# The window index is broadcast in chunks of about this size. Each chunk costs two scans of the corpus.
INDEX_BYTES = 64 * 2**20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    index_bytes: int = INDEX_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the matches (doc_id, n_words, start, length, window_id) and the item mapping (window_id, item_id).

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. Words are compared with A-Z
    lowercased and without ASCII punctuation. With ``containment_percent`` below 100, a span may differ from the
    window in some words. Every document has at least one row, with nulls after n_words if it has no match.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must lie from 1 to 100")
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "item-windows"
    )
    windows = (
        item_windows.select("window_id", "window")
        .distinct()
        .withColumn("length", size("window"))
        .withColumn("shingles", greatest(col("length") - SHINGLE_WORDS + 1, lit(1)))
        .withColumn("needed", ceil_percent(col("shingles"), containment_percent))
    )
    entry_bytes = expr(
        "(shingles - needed + 1) * (octet_length(array_join(window, '')) + 16 * length + 150)"
    )
    shingle_width = least("length", lit(SHINGLE_WORDS))
    total_bytes, widths = windows.agg(
        F.sum(entry_bytes), collect_set(shingle_width)
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / index_bytes)

    doc_shingles = _explode_document_shingles(docs, sorted(widths) or [1])
    chunks = (
        windows.filter(pmod(xxhash64("window_id"), lit(num_chunks)) == i)
        for i in range(num_chunks)
    )
    matches = [
        _find_occurrences(doc_shingles, _build_prefix_index(chunk, doc_shingles))
        for chunk in chunks
    ]
    return stack(matches), item_windows.select("window_id", "item_id").distinct()


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    **settings,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated per document; see :func:`find_benchmark_matches`.

    ``spans`` lists the matches as (start, end) word offsets, and ``n_hit`` counts the words they cover. ``item_ids``
    are sorted strings. A document is contaminated if it has matches covering ``contaminated_percent`` of its words.

    In both tables, null and blank texts have no words and long texts are not truncated. Rows with the same id, or a
    null id, count as one document with the union of their spans and the maximum word count. An item with a null id
    produces matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    matches, item_windows = find_benchmark_matches(docs, benchmark, **settings)
    span = when(col("start").isNotNull(), expr("struct(start, start + length AS end)"))
    spans = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), sort_array(collect_set(span)).alias("spans")
    )
    matched_windows = (
        matches.filter("window_id IS NOT NULL").select("doc_id", "window_id").distinct()
    )
    items_by_doc = lookup_join(
        matched_windows, item_windows, "window_id", how="inner"
    ).groupBy("doc_id")
    merged = merge_on_key(
        [spans, items_by_doc.agg(sort_array(collect_set("item_id")).alias("item_ids"))],
        "doc_id",
    )
    return merged.withColumn("n_hit", _count_covered_words(col("spans"))).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "spans",
        "coalesce(item_ids, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {contaminated_percent} * n_words AS contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`detect_contamination`, leaving the rest unchanged.

    Each row is evaluated on its own text, so a clean row is kept even if its id is duplicated or null.
    """
    row_key = struct(
        docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash")
    )
    results = detect_contamination(
        docs.select(row_key.alias("doc_id"), "text"), benchmark, **settings
    )
    flagged = materialize(results.filter("contaminated").select("doc_id"), "flagged")
    return docs.join(
        broadcast_if_small(flagged), row_key == flagged["doc_id"], "left_anti"
    )


def _normalized_words() -> Column:
    return plain_words(ascii_lower(text_or_empty())).alias("words")


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    """Hash up to ``width`` words beginning at ``start``. A hash collision only adds a candidate to verify."""
    return xxhash64(*(get(words_col, start + offset) for offset in range(width)))


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _normalized_words()).filter(
        "size(words) > 0"
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    window = explode(transform(starts, lambda start: F.slice("words", start, width)))
    windows = items.select("item_id", window.alias("window"))
    return windows.withColumn("window_id", unhex(md5(array_join("window", " "))))


def _explode_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return (doc_id, words, place, shingle) for every word position; ``place`` is null for a document without words.

    These rows must stay within one whole-stage codegen stage, where ``words`` is referenced rather than copied.
    Transformations on them therefore avoid higher-order array functions.
    """
    tokens = docs.select("doc_id", _normalized_words()).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    shingles = array(*(_hash_shingle("words", col("place"), width) for width in widths))
    return tokens.select(
        "doc_id", "words", "place", explode_outer(shingles).alias("shingle")
    )


def _build_prefix_index(windows: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Index each window's rarest shingles as ``token`` and ``offset``, keeping enough that any match contains one."""
    offsets = windows.withColumn("offset", explode(expr("sequence(0, shingles - 1)")))
    tokens = materialize(
        offsets.withColumn(
            "shingle", _hash_shingle("window", col("offset"), SHINGLE_WORDS)
        ),
        "tokens",
    )
    shingle_keys = broadcast(tokens.select("shingle").distinct())
    frequencies = (
        doc_shingles.join(shingle_keys, "shingle")
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )
    by_rarity = Window.partitionBy("window_id").orderBy(
        col("frequency").asc_nulls_first(), "shingle", "offset"
    )
    ranked = lookup_join(tokens, frequencies, "shingle").withColumn(
        "rank", row_number().over(by_rarity)
    )
    prefix = ranked.filter("rank <= shingles - needed + 1").drop("rank", "frequency")
    return materialize(prefix.withColumnRenamed("shingle", "token"), "prefix-index")


def _find_occurrences(doc_shingles: DataFrame, index: DataFrame) -> DataFrame:
    start = col("place") - col("offset")
    length = col("length")
    n_words = size("words")
    in_bounds = (start >= 0) & (start + length <= n_words)
    joined = doc_shingles.join(
        broadcast(index), (col("shingle") == col("token")) & in_bounds, "left"
    )
    # The generator blocks predicate pushdown, keeping verification out of the codegen stage that holds the words.
    candidates = joined.filter(
        "window_id IS NOT NULL OR coalesce(place, 0) = 0"
    ).select(
        "doc_id",
        n_words.cast("bigint").alias("n_words"),
        "place",
        start.alias("start"),
        explode_outer(array(F.slice("words", start + 1, length))).alias("stretch"),
        *index.columns,
    )

    def is_shingle_match(pos: Column) -> Column:
        return F.slice("stretch", pos, SHINGLE_WORDS) == F.slice(
            "window", pos, SHINGLE_WORDS
        )

    is_contained = size(
        F.filter(sequence(lit(1), "shingles"), is_shingle_match)
    ) >= col("needed")
    verified = candidates.withColumn(
        "hit", when(is_contained, struct("start", "length", "window_id"))
    )
    matches = verified.filter("hit IS NOT NULL OR coalesce(place, 0) = 0")
    return materialize(matches.select("doc_id", "n_words", "hit.*"), "occurrences")


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the sorted ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(spans, expr("struct(0L AS words, 0 AS end)"), merge_span)["words"]
