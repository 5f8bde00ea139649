"""Sketches against exact counts of shingles, over texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from townsquare.llm import fingerprints, queries


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["ba", "co", "dé", "fu"]) + rng.choice(["lan", "mer", "nos"]) + str(rng.randrange(90)) for _ in range(n))


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    n = min(fingerprints.SHINGLE, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 400)
    return [(i, prose(i, i * 3 % 80)) for i in range(60)] + [(100, base), (101, base + " " + prose(2, 400)), (102, None), (103, ""), (104, "é" * 999), (5, prose(3, 9)), (None, prose(4, 40))]


def test_sketches_merge_and_estimate():
    sketch = fingerprints.Sketcher()
    a, b = prose(1, 4000), prose(1, 2000)
    whole, half = sketch(a), sketch(b)
    assert np.array_equal(fingerprints.merge(half, sketch(" ".join(a.split()[1996:]))), whole)
    got = fingerprints.compare(half, whole)
    assert (got.resemblance, got.of_first, got.of_second) == (pytest.approx(0.5, abs=0.15), pytest.approx(1, abs=0.25), pytest.approx(0.5, abs=0.15))
    assert fingerprints.distinct_shingles(whole) == pytest.approx(len(shingles(a)), rel=0.3)


@pytest.mark.parametrize("cuts", [4096, 3])
def test_documents_are_compared_with_the_edited_and_the_next_text(spark, rows, tmp_path, monkeypatch, cuts):
    """In runs of a few documents, found in one pass or in several; short texts have exact likenesses."""
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 4)
    monkeypatch.setattr(fingerprints, "CUTS", cuts)
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as run", "2 as key", "3 as follows").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.fingerprints_of_edits(spark, str(tmp_path)).collect()
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -9), r[1] or ""))
    want = {}
    for (doc, text), (_, following) in zip(order, [*order[1:], order[0]]):
        text, following = text or "", following or ""
        cut = len(text) // 2
        edited = text[:len(text) - cut] + following[:cut]
        own, others = shingles(text), (shingles(edited), shingles(following))
        near = [len(own & o) / len(own | o) if own | o else 1.0 for o in others]
        held = [len(own & o) / len(own) if own else 1.0 for o in others]
        want[doc, len(text), hashlib.sha256(edited.encode()).hexdigest()] = [*near, *held], max(len(own | o) for o in others) < fingerprints.SIZE
    assert len(got) == len(rows) and {(r.doc_id, r.n_chars, r.edited_sha256) for r in got} == set(want)
    for r in got:
        likeness, exact = want[r.doc_id, r.n_chars, r.edited_sha256]
        assert [r.near_edited, r.near_next, r.in_edited, r.in_next] == pytest.approx(likeness, abs=1e-9 if exact else 0.25)


def test_no_documents_give_no_fingerprints(spark, rows):
    assert fingerprints.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
