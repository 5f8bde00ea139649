"""The corpus operators against brute force on small built rows, odd ones among them.

All texts, credentials, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from townsquare.llm import (decontaminate, packing, quality, repeats, simhash,
                            url_filter)

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge") for b in ("lan", "mer", "nos", "pit", "rud", "é")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = prose(1, 300)
    words = base.split()
    words[150] = "changed"
    shared = prose(2, 120)
    return [(1, base), (2, base), (3, " ".join(words)), (4, None), (5, ""), (6, "one"), (7, shared + " " + prose(3, 50)),
            (8, prose(4, 70) + " " + shared), (9, "aé" * 900), (7, shared + " " + prose(3, 50)), (None, prose(5, 40)), (10, prose(6, 3000))]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as id", "2 as key", "3 as score", "'x' as spans", "4 as fingerprint")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_near_duplicates_are_grouped_by_the_smallest_id(spark, documents, empty):
    found = by_id(simhash.near_duplicate_groups(documents))
    assert [found[i].component_id for i in (1, 2, 4, 5, 6)] == [1, 1, 4, 4, 6]
    assert found[4].fingerprint == "0" * 16
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({found[i].component_id or 0 for i in found})
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_each_group_keeps_a_row_when_ids_are_shared_or_missing(spark):
    unlike = [(42, prose(1, 90)), (None, None), (7, prose(2, 90)), (7, prose(3, 90)), (None, prose(4, 90))]
    df = spark.createDataFrame([*unlike, (None, prose(2, 90)), (8, prose(3, 90))], "doc_id long, text string")
    assert sorted(map(str, simhash.keep_one_per_group(df).collect())) == sorted(map(str, spark.createDataFrame(unlike, df.schema).collect()))


def test_ids_may_be_text(spark):
    texts = [("b-2", prose(1, 90)), ("b-1", prose(1, 90)), (None, prose(2, 90)), ("c", None)]
    df = spark.createDataFrame(texts, "doc_id string, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()} == {"b-1": "b-1", "b-2": "b-1", None: None, "c": "c"}
    assert {r.doc_id for r in simhash.keep_one_per_group(df).collect()} == {"b-1", None, "c"}
    assert {r.doc_id: r.n_removed == r.n_bytes for r in repeats.remove_repeats(df).collect()} == {"b-1": True, "b-2": True, None: False, "c": True}


@pytest.mark.parametrize("radius", [1, 4])
def test_tree_search_finds_all_links_of_a_shard(spark, radius):
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(20)}
    for b in list(bits) * 4:
        for _ in range(rng.randrange(6)):
            b ^= 1 << rng.randrange(64)
        bits.add(b)
    values = np.array(sorted(bits), np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    group = list(range(len(values)))

    def top(i, of):
        while of[i] != i:
            i = of[i]
        return i

    for i, a in enumerate(values.tolist()):
        for j in range(i):
            if (a ^ int(values[j])).bit_count() <= radius:
                a_top, b_top = sorted((top(i, group), top(j, group)))
                group[b_top] = a_top
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    own = list(range(len(values)))
    for u, v in simhash.fingerprint_links(df, radius).collect():
        a_top, b_top = sorted((top(place[u], own), top(place[v], own)))
        own[b_top] = a_top
    assert [top(i, own) for i in own] == [top(i, group) for i in group]


def test_benchmark_windows_are_found_wherever_they_stand(spark, documents, rows, empty):
    item = prose(2, 120).upper().replace("É", "é")
    items = [(1, item), (1, item), (2, "One!"), (3, None), (4, "..."), (10, " ".join(item.split()[5:25])), (None, prose(4, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows: dict[tuple, set] = {}
    for i, text in items:
        words = split.findall((text or "").translate(lower))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).update({str(i)} if i else ())
    want = []
    for doc, text in rows:
        words, hit, own = split.findall((text or "").translate(lower)), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    own |= ids
        want.append((doc or 0, len(words), len(hit), sorted(own)))
    got = [(r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in decontaminate.contaminated_words(documents, benchmark).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] > 0 for w in want) >= 4
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == sum(w[2] == 0 for w in want)
    assert decontaminate.contaminated_words(documents, benchmark.limit(0)).filter("n_hit = 0").count() == len(rows)
    assert decontaminate.contaminated_words(empty, benchmark).count() == 0


def test_repeated_passages_are_removed_everywhere(documents, rows, empty):
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    starts: dict[bytes, int] = {}
    for _, t in texts:
        for i in range(len(t) - 399):
            starts[t[i:i + 400]] = starts.get(t[i:i + 400], 0) + 1
    want = []
    for doc, t in texts:
        mask = bytearray(len(t))
        for i in range(len(t) - 399):
            if starts[t[i:i + 400]] > 1:
                mask[i:i + 400] = b"\1" * 400
        want.append((doc or 0, len(t), sum(mask), len(re.findall(b"\1+", mask)), bytes(c for c, m in zip(t, mask) if not m)))
    for limit in (repeats.GROUP_LIMIT, 0):  # in one task, and window by window
        got = [(r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents, group_limit=limit).collect()]
        assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(empty).count() == 0


def test_a_line_repeated_in_a_short_text_stays_unless_a_passage_starts_twice(spark):
    texts = [(1, (prose(7, 20)[:63] + "\n") * 7), (2, (prose(8, 20)[:63] + "\n") * 8)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    for limit in (repeats.GROUP_LIMIT, 0):
        assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(df, group_limit=limit).collect()} == {1: 0, 2: len(texts[1][1].encode())}


def test_packing_keeps_every_token_once_without_padding(documents, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents.filter("doc_id != 7"), path).collect()
    for doc, text in rows:
        if doc in (None, 7):
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sizes: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert all(n <= 4096 and n.bit_count() == 1 for n in sizes.values())
    assert packing.pack_documents(empty, path).count() == 0


def test_words_looked_up_give_the_tokenizers_own_ids():
    tokenize = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    some = random.Random(5)
    letters = "aAbBsStTéÉßİΣσς'’.,_-&<|>=/ \n\t\r HhWw019²½中文дЖ\u0338\u0331\u0308\x1c\x85😀"
    texts = ["", " \n", *("".join(some.choices(letters, k=some.randint(1, 30))) + some.choice(["", "<|endoftext|>", "<|EndOfText|>"])
                          for _ in range(3000))]
    for part in (pa.array(texts)[:9], pa.array(texts)[9:]):
        for text, ids in zip(part.to_pylist(), tokenize(part), strict=True):
            assert ids.tolist() == tokenize.tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_is_learned_from_labels_and_holds_on_other_texts(spark, empty):
    def text(i):
        return prose(i, 60 + i % 50) + "." if i % 3 else " ".join(w + "&&&***" for w in prose(i, 40).split())

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = by_id(quality.with_scores(docs, quality.fit(docs, labels, F.col("doc_id") < 200)).drop("text"))
    assert sum((scores[i].score >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 95
    assert scores[900].score == scores[901].score and 0 <= scores[900].score <= 1
    unlearned = quality.fit(empty, labels)
    assert [r.score for r in quality.with_scores(docs.limit(1), unlearned).collect()] == [0.5]


def test_urls_follow_the_longest_rule_then_the_vocabulary(spark):
    urls = ["https://www.Example.com/en/a?b", "http://example.com/en/", "http://notexample.com/en/", "http://a.net", "http://free-casino.org/",
            "http://casinova.org/", "http://cheap.org/loan", "http://cheap.org/cheap", None, "no scheme"]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "block"),
        (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (got[0].host, got[0].path, got[8].host, got[9].path) == ("www.example.com", "/en/a", "", "")


def test_vocabulary_tells_unwanted_urls_from_harmless_ones(spark):
    # Made up for the test.
    unwanted = ["http://casinos.org/", "http://free-bets.org/a", "https://adult-films.org/1", "http://a.org/poker/jackpots", "http://a.org/cheap-pills",
                "http://a.org/pornos?page=2", "http://a.org/sportsbooks", "http://a.org/payday-loans/"]
    harmless = ["http://a.org/adult-education?ref=x", "http://a.org/gluten-free/hot-dogs", "http://essex.org/", "http://a.org/free-range-farms", "http://a.org/loans",
                "http://a.org/bet?q=bets", "http://a.org/winning-the-cheapest-bonus", "http://sussex-cocktails.org/"]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in unwanted + harmless], "url string"), []).collect()
    assert {r.url: r.verdict for r in got} == dict.fromkeys(unwanted, "block") | dict.fromkeys(harmless, "allow")


def test_texts_hash_as_documented():
    text = "The  QUICK brown\tfox"
    assert simhash.simhash(text.encode(), 4) == xxhash.xxh64_intdigest(b"the quick brown fox", 42)
