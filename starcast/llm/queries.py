"""Corpus jobs over a directory containing the documents, pages, benchmark and labels Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from starcast.llm.columns import text_or_empty
from starcast.llm.decontamination import detect_contamination
from starcast.llm.licenses import scan_licenses
from starcast.llm.near_duplicates import cluster_near_duplicates
from starcast.llm.packing import assign_to_sequences, tokenize_and_split
from starcast.llm.pii import pseudonymize
from starcast.llm.quality_classifier import score_quality, train_quality_model
from starcast.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    evaluate_quality_rules,
)
from starcast.llm.sharding import assign_shards, shard_for_key
from starcast.llm.token_counts import count_tokens
from starcast.llm.tokenization import resolve_tokenizer_path
from starcast.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from starcast.sources.tables import table_path

SECRET_CONF_KEY = "spark.starcast.pii.secret"
DEMO_SECRET = "public secret for trial runs"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_log = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def get_session_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the Spark config. If unset, warn and use the public demo secret."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONF_KEY
        )
    return secret or DEMO_SECRET


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
) -> DataFrame:
    """Return each document segment's position in the packed sequences, with a checksum replacing its token IDs."""
    segments = tokenize_and_split(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        capacity,
        eos_token_id,
    )
    return assign_to_sequences(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Cluster near-duplicate documents by 5-word shingle similarity and flag one per cluster to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir), percent)


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to equally weighted shards by ID, and also report the assignment after adding one shard."""
    content = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, [1] * shards).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1] * (shards + 1))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses. The score is the highest template containment, or 0."""

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").cast("bigint").alias("first_word"),
        array_max("phrases.start").cast("bigint").alias("last_word"),
        join_labels(col("phrases.label")).alias("base_labels"),
        join_labels(concat("phrases.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences, returning one row per document segment."""
    return build_packing_manifest(read_corpus_table(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document. ``base_failed`` flags those that are too short or repetitive."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality_rules(
        read_corpus_table(spark, data_dir), report=report
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the number and types of values replaced."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir), get_session_secret(spark), report="replaced"
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train a quality model on the labels, holding out a quarter for evaluation, and score every document."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_passages",
        "key_passage",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    contamination = detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
