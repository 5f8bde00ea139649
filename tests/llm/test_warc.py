"""WARC archives: what is written is read back, over pages made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from townsquare.llm import queries, warc

SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    parts = ["<p>é\r\n\r\nWARC/1.1</p>", "same", "\r\n", "", "日本", "x" * 5000, "Content-Length: 3\r\n\r\n"]
    rows = [(i, f"http://{rng.choice('abc')}.org/{rng.randrange(9)}", "".join(rng.choices(parts, k=rng.randrange(4)))) for i in range(300)]
    return rows + [(300, None, "alone"), (301, "http://a.org/?q=\r\n", None), (302, "x", "")]


def expected(pages):
    first: dict[str, int] = {}
    for page, _, html in sorted(pages):
        first.setdefault(html or "", page)
    for page, _, html in pages:
        payload, of = (html or "").encode(), first[html or ""]
        yield page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if of == page else "revisit", None if of == page else of


def test_every_page_comes_back_from_small_archives_in_key_order(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 50)
    path = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), str(path))
    sizes = [len(gzip.decompress(f.read_bytes())) for f in path.rglob("*.gz")]
    assert len(sizes) > 10 and max(sizes) < 20_000 + 30_000 + 100 * 500
    index = warc.capture_index(spark, str(path))
    assert index.rdd.getNumPartitions() == 7
    got = index.collect()
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
    assert sorted((int(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in got) == sorted(expected(pages))
    one = next(r for r in got if r.page_id == "300")
    assert gzip.decompress((path / one.archive).read_bytes())[one.offset:].startswith(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:300>")


def test_job_over_tables(spark, pages, tmp_path):
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got)) == sorted(expected(pages))


def test_no_pages_give_an_empty_index(spark, pages, tmp_path):
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).limit(0), str(tmp_path / "none"))
    assert warc.capture_index(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_archive_is_reported():
    good = warc.record("1", "http://a.org/", b"text", hashlib.sha1(b"text").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged record at 0"):
        warc.captures("a", gzip.compress(good.replace("text", "tent").encode()))


def test_sorted_runs_merge_into_one():
    rng = random.Random(5)
    runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(9))) for _ in range(7)]
    assert list(warc.merge_runs(runs)) == sorted(e for r in runs for e in r)
