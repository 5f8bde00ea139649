"""The corpus pipeline from raw documents to sequences, and stages on odd tables.

All texts and credentials here are made up for the test.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, secret_spans string, key_a int, group_key int, blob int"
SECRET = "api_key = 0123456789abcdefghij"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["ba", "co", "di", "fu", "ge"]) + rng.choice(["lan", "mer", "nos", "pit"]) + rng.choice("aeiou") for _ in range(n)) + "."


def junk(seed: int) -> str:
    return " ".join(w.upper() + "&&***$$" for w in prose(seed, 30).split())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts 0-199 and junk 200-299, all labelled; then a copy, a benchmark passage, a secret, and odd rows."""
    texts = {i: prose(i) for i in range(200)} | {i: junk(i) for i in range(200, 300)}
    texts |= {300: prose(5), 301: prose(301) + " " + prose(900, 30), 302: prose(302) + f" {SECRET} " + prose(303), 303: None, 304: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", None, None if text is None else len(text), 1, "x", 2, 3, 4) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", prose(900, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_keeps_clean_documents_and_their_columns(spark, tables):
    folder, texts = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good = set(range(200))
    assert good | {300, 301, 302} <= set(kept["quality"]) and not set(range(200, 300)) & set(kept["quality"])
    assert set(kept["quality"]) - set(kept["near_duplicates"]) <= {300, 304} and 300 not in kept["near_duplicates"]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {301}
    changed = {i for i, r in kept["secrets"].items() if r.text != texts[i]}
    assert set(kept["secrets"]) == set(kept["decontamination"]) and changed == {302}
    row = kept["secrets"][302]
    assert row.text == texts[302].replace(SECRET, "[REDACTED]") and row.n_chars == len(row.text)
    assert all(tuple(r)[5:] == (1, "x", 2, 3, 4) for r in kept["secrets"].values())


def test_run_returns_every_token_of_the_kept_documents(spark, tables):
    from tokenizers import Tokenizer

    folder, texts = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {p.doc_id for p in pieces}
    assert set(range(200)) | {302} <= found <= set(range(200)) | {302, 303, 304}
    for doc in (0, 199, 302):
        ids = np.array([*tokenizer.encode(texts[doc].replace(SECRET, "[REDACTED]"), add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc)
        assert sum(length for _, length, _ in own) == len(ids)
        assert all(zlib.crc32(ids[start:start + length].tobytes()) == crc for start, length, crc in own)


def test_stages_take_empty_tables(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
