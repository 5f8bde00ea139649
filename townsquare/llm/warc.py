"""WARC archives of web pages, and a capture index merged from them.

Pages are written as gzipped WARC/1.1 records by Spark's text writer, to any
file system it reaches.  A page whose payload was stored before becomes a
revisit record that names the response.  Reading an archive record by record
gives its captures as a run sorted by URL key and time.  The runs of all
archives are written, dealt out by key ranges of bounded size and merged in each
range by a loser tree, so the index is in one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.session import scratch_table

#: Bytes of records, before compression, after which a new archive file begins.
ARCHIVE_BYTES = 64 << 20
#: Index entries that one task merges, about.
RANGE_ENTRIES = 250_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK = "\r\n"
_ENTRY = ("url_key string, captured_at string, page_id string, archive string, offset long, payload_bytes long, "
          "payload_digest string, record_type string, refers_to string")
_NAMES = [part.split()[0] for part in _ENTRY.split(", ")]


def record(page_id: str, url: str, payload: bytes, sha1: str, refers_to: str | None, captured_at: str) -> str:
    """One record without the two line breaks that end it.  ``refers_to`` is another page's id for a revisit."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: " + str(len(payload)) + _BREAK * 2
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    block = http + (payload.decode() if refers_to is None else "")
    fields["Content-Length"] = str(len(block.encode()))
    return "WARC/1.1" + _BREAK + "".join(f"{k}: {v}{_BREAK}" for k, v in fields.items()) + _BREAK + block


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzipped archives below ``path``.

    Of pages with equal payloads the one with the smallest page_id is the
    response; rows that repeat that id are responses too.  NULL html and urls
    count as empty; rows with a NULL page_id are revisits where a page with an
    id has their payload.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = size = 0
        for batch in batches:
            out = []
            for page, url, html, sha1, of in zip(*(c.to_pylist() for c in batch.columns)):
                if size > ARCHIVE_BYTES:
                    archive, size = archive + 1, 0
                out.append((archive, record(str(page), url, html, sha1, None if page == of else str(of), captured_at)))
                size += len(html)
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int32()), pa.array([r[1] for r in out], pa.string())], ["archive", "value"])

    joined = rows.join(first, "sha1").select("page_id", "url", "html", "sha1", "first")
    (joined.mapInArrow(write, "archive int, value string").write.partitionBy("archive")
     .option("lineSep", _BREAK * 2).option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """Sort key of a URL: its host from the top-level domain down, then the rest, without the scheme."""
    rest = url.lower().partition("://")[2] or url.lower()
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].split("."))) + ")" + rest[cut:]


def captures(archive: str, content: bytes) -> list[tuple]:
    """A gzipped archive's index entries, sorted by URL key, time and page; offsets are those of the unpacked archive."""
    at, run = 0, []
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as records:
        while line := records.readline():
            size, fields = len(line), {}
            while (line := records.readline()) != b"\r\n":
                size += len(line)
                name, _, value = line.decode().rstrip(_BREAK).partition(": ")
                fields[name] = value
            block = records.read(int(fields["Content-Length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
            length = int(http.rpartition(b"Content-Length: ")[2])
            if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                raise ValueError(f"damaged record at {at} in {archive}")
            named = [fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") or None for f in ("WARC-Record-ID", "WARC-Refers-To")]
            run.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], named[0], archive, at, length, digest, kind, named[1]))
            at += size + 2 + len(block) + len(records.read(4))
    return sorted(run)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Entries of sorted runs in one order, by a loser tree: each inner node keeps the run that lost there."""
    k = len(runs)
    if not k:
        return
    rests = [iter(r) for r in runs]
    heads = [next(((0, e) for e in r), (1,)) for r in rests]
    tree = [-1] * k

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if tree[node] < 0:
                tree[node] = run
                return
            if heads[tree[node]] < heads[run]:
                tree[node], run = run, tree[node]
            node //= 2
        tree[0] = run

    for run in range(k):
        play(run)
    while heads[tree[0]][0] == 0:
        run = tree[0]
        yield heads[run][1]
        heads[run] = next(((0, e) for e in rests[run]), (1,))
        play(run)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``, in order of URL key, time and page across partitions.

    payload_bytes and payload_digest are those of the full payload, for
    revisits too; refers_to is the page id that a revisit names.  Ids are
    text.  A record whose payload doesn't match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                yield _batch(captures("/".join(archive.as_py().split("/")[-2:]), content.as_py()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(entry[3], []).append(entry)
        out = []
        for entry in merge_runs(list(runs.values())):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    def _batch(entries: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64() if " long" in part else pa.string() for part in _ENTRY.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in entries], t) for i, t in enumerate(types)], _NAMES)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = scratch_table(spark, "capture-runs", files.mapInArrow(read, _ENTRY))
    order = ["url_key", "captured_at", "page_id", "archive", "offset"]
    ranges = 1 + runs.count() // RANGE_ENTRIES
    return runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order).mapInArrow(merge, _ENTRY)
