"""A corpus from raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns those it keeps; the last returns packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.llm import decontaminate, packing, quality, secret_scan, simhash
from townsquare.llm.queries import LEARN, word_tokenizer
from townsquare.llm.text_keys import spare_name
from townsquare.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    NULL texts are scored as empty ones.  Copies have equal scores, so all or none of them stay.
    """
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.expr(LEARN))
    score = spare_name(docs, "score")
    return quality.with_scores(docs, model, score_col=score).filter(F.col(score) >= 0.5).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, and of several with that id any one.

    NULL, empty and blank texts are one group.  Rows with a NULL doc_id stay only where their group has no other.
    """
    return simhash.keep_one_per_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item.  Those without words, NULL texts among them, stay."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark, and n_chars to match.

    The scan starts from an empty ledger.  NULL texts stay NULL.
    """
    ledger = secret_scan.scan_to_ledger(docs, scratch_path(spark, f"secret-ledger-{uuid.uuid4().hex}"))
    return secret_scan.without_secrets(docs, ledger)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences.  A NULL or empty text is the end mark alone."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each stage's result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
