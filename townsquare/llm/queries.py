"""Jobs over whole tables: each reads its tables from a folder of Parquet files and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.llm import (chat_format, decontaminate, divergence, fingerprints, inner_products, packing, quality, repeats, secret_scan, simhash,
                            url_filter, warc, whitening)
from townsquare.session import scratch_path

#: Every third document is held out of learning.
LEARN = "crc32(string(doc_id)) % 3 != 1"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's credentials: counts, spans, and a digest of the spans.

    The ledger of this job is its own: it starts empty, so every text is scanned once.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = secret_scan.scan_to_ledger(documents, scratch_path(spark, f"secret-ledger-{uuid.uuid4().hex}"))

    def count(number: int, rule: secret_scan.Rule) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{rule.kind}")

    spans = secret_scan.span_text(F.col("secret_spans"))
    return secret_scan.findings(documents, ledger).select(
        "doc_id", *[count(i, rule) for i, rule in enumerate(secret_scan.RULES)],
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items."""
    hits = decontaminate.contaminated_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels of two thirds of the documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(documents, _table(spark, tables_dir, "labels"), F.expr(LEARN))
    return quality.with_scores(documents, model).select(
        "doc_id", F.expr(f"not coalesce({LEARN}, true)").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal conversations, rendered for training."""
    return chat_format.render_conversations(_table(spark, tables_dir, "conversations"))


def fingerprints_of_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's sketch, compared with an edited text's and the next document's."""
    return fingerprints.compare_with_edited(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture index of all pages, read back from WARC archives written for it."""
    path = scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.capture_index(spark, path).select(
        F.col("page_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"), "url_key", "captured_at", "archive", "offset")


#: Sites to keep or leave out; the longest that fits a URL decides.
SITE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's verdict by its URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without long passages that repeat."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, each with variance one.

    A deviation beyond 64 bits is NULL.
    """
    return whitening.whiten(_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the highest inner products."""
    return inner_products.top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
