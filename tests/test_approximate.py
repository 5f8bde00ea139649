"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from conftest import tables_dir
from townsquare.operators import messages
from townsquare.plans import reports
from townsquare.sources import tables as t


def test_distinct_commenters_daily_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    got = reports.approx_distinct_commenters_daily(spark, folder)
    exact = (t.clean_comments(spark, folder).filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull())
             .groupBy(F.to_date("publishDate").alias("day"))
             .agg(F.countDistinct("ownerId").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, "day", "full_outer").collect()
    assert rows
    for r in rows:
        assert r["comments"] == r["n"]
        assert abs(r["commenters"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["commenters"] <= r["comments"]


def test_distinct_commenters_per_post_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    got = reports.approx_distinct_commenters_per_post(spark, folder)
    exact = (t.clean_comments(spark, folder).filter(F.col("ownerId").isNotNull() & F.col("post").isNotNull())
             .groupBy("post").agg(F.countDistinct("ownerId").alias("exact"), F.count(F.lit(1)).alias("n")))
    bad = (got.join(exact, "post", "full_outer")
           .filter((F.col("comments") != F.col("n")) | (F.abs(F.col("commenters") - F.col("exact")) > 0.05 * F.col("exact"))
                   | (F.col("commenters") > F.col("comments")) | F.col("commenters").isNull()))
    assert bad.count() == 0


def _rank_ok(values: list[int], answer: int, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_likes_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {r["month"]: r for r in reports.approx_likes_quantiles(spark, folder).collect()}
    posts = (t.clean_posts(spark, folder).filter(F.col("likes").isNotNull() & F.col("publishDate").isNotNull())
             .select(F.trunc(F.to_date("publishDate"), "month").alias("month"), "likes").collect())
    by_month = {}
    for r in posts:
        by_month.setdefault(r["month"], []).append(r["likes"])
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        row = got[month]
        assert row["posts"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, row[col], q), (month, col)


def test_latency_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {(r["entity"], r["kind"]): r for r in reports.latency_quantiles(spark, folder).collect()}
    log = t.fetch_log(spark, folder).filter(F.col("elapsed_ms").isNotNull()).select("entity", "kind", "elapsed_ms").collect()
    groups = {}
    for r in log:
        groups.setdefault((r["entity"], r["kind"]), []).append(r["elapsed_ms"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key]["requests"] == len(values)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(values, got[key][col], q), (key, col)


def test_frequent_tags_monthly_bounds(spark):
    folder = tables_dir("sf0.01")
    got = {(r["month"], r["tag"]): r["cnt"] for r in reports.frequent_tags_monthly(spark, folder).collect()}
    occ = (t.clean_posts(spark, folder).filter(F.col("publishDate").isNotNull())
           .select(F.trunc(F.to_date("publishDate"), "month").alias("month"), F.explode("tags").alias("tag"))
           .select("month", F.lower(F.trim("tag")).alias("tag")).filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
           .groupBy("month", "tag").count().collect())
    totals = {}
    for r in occ:
        totals[r["month"]] = totals.get(r["month"], 0) + r["count"]
    exact = {(r["month"], r["tag"]): r["count"] for r in occ}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share >= 0.02:
            assert key in got, key
        if share < 0.01:
            assert key not in got, key
    for key, cnt in got.items():
        assert exact[key] - 0.005 * totals[key[0]] <= cnt <= exact[key]


def test_near_duplicates_match_brute_force(spark):
    # Made-up messages for the test: light edits of a few base texts, plus unrelated ones.
    base = ["the quick brown fox jumps over the lazy dog today",
            "please check out my new profile for great deals now",
            "what a wonderful photo of the mountains at sunrise friend"]
    texts = []
    for b in base:
        words = b.split()
        texts.append(b)
        texts.append(" ".join(words + ["wow"]))
        texts.append(" ".join(words[:-1]))
        texts.append(" ".join(w.upper() if i == 0 else w for i, w in enumerate(words)))
        texts.append(" ".join(reversed(words)))
    texts += ["short one", "completely different words in this sentence here", None, "", "   "]
    rows = [(f"c{i}", m, "p1", f"u{i}", None) for i, m in enumerate(texts)]
    comments = spark.createDataFrame(rows, "id string, message string, post string, ownerId string, publishDate timestamp_ntz")
    got = {(r["message_a"], r["message_b"]): r["similarity"]
           for r in messages.near_duplicate_messages(comments).collect()}
    forms = {" ".join(m.lower().split()) for m in texts if m and m.strip()}
    sets = {f: set(f.split(" ")) for f in forms if len(set(f.split(" "))) >= 5}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= 0.8:
            want[(a, b)] = sim
    assert want
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    for key, sim in got.items():
        assert abs(sim - want[key]) < 1e-9
