"""The audit of sources against a word-by-word computation, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from townsquare.llm import divergence, queries

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [a + b for a in ("Ka", "lo", "É", "mi", "ß", "Tu", "re") for b in ("na", "só", "R", "pe", "中", "li", "do")]
    found = []
    for i in range(900):
        source = rng.choice("aaaabcdef")
        text = " ".join(rng.choice(words[ord(source) - 97:][:i % 40 + 5]) for _ in range(rng.randrange(60))) + rng.choice(["", "9x_Y!", "\n\t"])
        found.append((rng.choice(["en", "en", "de", None]), source, text))
    return found + [("en", "empty", None), ("en", None, ""), ("xx", "a", "rare words"), ("xx", "b", None), ("xx", "c", "a"), found[0], found[0]]


def expected(rows, least=30, top=50):
    counts, documents, want = defaultdict(Counter), defaultdict(Counter), []
    for row in rows:
        lang, source, text = (v or "" for v in row)
        words = [w.translate(SMALL) for w in WORD.findall(text)]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    for lang, holders in documents.items():
        common = [w for w, n in holders.items() if n >= least]

        def shares(n):
            total = sum(n[w] for w in common)
            return {w: 1 + 10 ** 9 * (n[w] + 5) // (total + 5 * len(common)) for w in common}

        own = {s: shares(n) for (of, s), n in counts.items() if of == lang}
        whole = shares(sum((n for (of, _), n in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in common), other) for other, q in own.items() if other != source]
            terms = [(whole[w] - p[w], w) for w in common if counts[lang, source][w] and p[w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted((v, item.encode()) for v, item in items)[:most]
                want += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(ranked, 1)]
    return want


@pytest.mark.parametrize(("block", "tile"), [(2048, 64), (64, 2)])
def test_audit_matches_a_count_of_every_word(spark, rows, monkeypatch, block, tile):
    monkeypatch.setattr(divergence, "BLOCK_WORDS", block)
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "HELD_WORDS", 20)
    documents = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as word", "2 as n", "3 as number", "4 as share")
    got = divergence.audit_sources(documents, least_documents=8, top_terms=5).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 8, 5))
    assert {r.value for r in got if r.lang == "xx"} == {0}


def test_job_over_tables(spark, rows, tmp_path):
    frame = spark.createDataFrame(rows, "lang string, source string, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.source_divergence(spark, str(tmp_path)).collect())) == sorted(expected(rows))
    assert divergence.audit_sources(frame.limit(0)).count() == 0
