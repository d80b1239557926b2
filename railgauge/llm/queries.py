"""Queries that run each operator on a corpus with production settings, one output row per document.

A corpus directory holds `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
Texts and id lists are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm import bpe, toxicity
from railgauge.llm.decontamination import measure_contamination
from railgauge.llm.documents import text_or_empty
from railgauge.llm.line_templates import drop_recurring_lines
from railgauge.llm.phrase_index import build_index
from railgauge.llm.quality import clean_lines, with_text_statistics
from railgauge.llm.sharding import shard_evenly, with_size_and_group
from railgauge.llm.simhash import find_near_duplicate_groups
from railgauge.llm.substrings import remove_repeated_passages
from railgauge.llm.token_counts import count_tokens
from railgauge.llm.url_filter import ALLOW, BLOCK, classify_urls
from railgauge.llm.vocabulary import Vocabulary

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
BENCHMARK_WINDOW = 10
FOLDS = 5
SHARDS = 16
CONTEXT_TOKENS = 1024
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
PASSAGE_WORDS = 13
# Allowlist and blocklist entries as (host, path prefix, verdict).
SITE_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they are long enough, not repetitive and mostly prose."""
    cleaned = clean_lines(with_text_statistics(_read_texts(spark, data_dir)))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document to show that tokenization is lossless."""
    return tokenize_documents(_read_texts(spark, data_dir)).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and report the matching items."""
    index = build_index(_read_texts(spark, data_dir))
    overlap = measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels as a test set."""
    docs = _read_texts(spark, data_dir)
    scored = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site list, falling back to rules learned from it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    entries = F.array(*(F.struct(*map(F.lit, entry)) for entry in SITE_LIST))
    site_list = spark.tvf.inline(entries).toDF("host", "path", "verdict")
    classified = classify_urls(pages, site_list)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "learned_rule"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. Repacking into more shards can move any document, so
    `grown_shard` is always null.
    """
    sized_docs = with_size_and_group(_read_texts(spark, data_dir))
    manifest = sized_docs.withColumn("text_crc32", F.crc32(text_or_empty())).drop(
        "text"
    )
    return shard_evenly(manifest, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context length."""
    return count_tokens(_read_texts(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints are within a Hamming distance of 3."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that also occur in a document with a smaller id."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), PASSAGE_WORDS)
    text_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents and return the cleaned text."""
    return drop_recurring_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.col("clean_text").alias("text"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the held-out labels."""
    return toxicity.train(docs, labels.filter(~_is_held_out()))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the token ids and decoded text, and packed ids."""
    return bpe.encode(docs, Vocabulary.load(), packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
