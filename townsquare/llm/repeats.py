"""Removal of long passages that repeat anywhere in a corpus, by sparse suffix arrays.

A passage of SPAN bytes that starts at two places or more is a repeat, within
one text or across texts.  To find all of them without sorting every suffix,
only suffixes at anchors are compared: the starts of the GRAM-byte strings whose
hash is smallest among those of some SPAN-byte window.  Equal windows choose
equal anchors, so every repeat is seen from an anchor inside it.

Anchors with equal GRAM-byte strings form a group.  Its members' contexts, all
bytes that a window over the anchor can reach, are compared in two steps.
Members with equal contexts repeat all of it, which counts settle.  The rest
form an enhanced suffix array: sorted by what follows the anchor, a stack scan
over the common prefixes of neighbours walks the tree of intervals that share a
prefix, and where intervals join, their members are compared by what precedes
the anchor.  So every occurrence of a repeat is found with its full reach, not
only neighbours in the array.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.session import scratch_table

SPAN = 400
GRAM = 100
#: Bytes before an anchor that a window over it can reach.
REACH = SPAN - GRAM
#: Distinct contexts that one task compares as a suffix array; larger groups are counted window by window.
GROUP_LIMIT = 50_000
#: Bytes of a text whose hashes are held at once.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES ^= _BYTES >> np.uint64(29)
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    if not _POWERS:
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(CHUNK + SPAN, factor, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps))
    return _POWERS


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minimums of blocks from both ends."""
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], onward[width - 1:len(x)])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of ``text`` and the hashes of their GRAM-byte strings; none below SPAN bytes."""
    base, inverse = _powers()
    found, hashes = [], []
    for at in range(0, len(text) - SPAN + 1, CHUNK):
        part = _BYTES[np.frombuffer(text, np.uint8, min(CHUNK + SPAN - 1, len(text) - at), at)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * inverse[:len(part)])])
        grams = (sums[GRAM:] - sums[:-GRAM]) * base[:len(part) - GRAM + 1]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(_BASE)
        grams ^= grams >> np.uint64(29)
        width = REACH + 1
        least = sliding_least(grams, width)
        edge = np.zeros(width - 1, np.uint64)
        most = ~sliding_least(~np.concatenate([edge, least, edge]), width)
        chosen = np.flatnonzero(grams == most)
        found.append(chosen + at)
        hashes.append(grams[chosen])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(found), return_index=True)
    return places, np.concatenate(hashes)[first]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def repeated_reach(before: list[bytes], after: list[bytes], span: int = SPAN) -> list[tuple[int, int]]:
    """How far repeats of ``span`` bytes or more reach on either side of the anchor, for all of its occurrences.

    Occurrence i has ``before[i]`` on the left of the anchor and ``after[i]``
    from it on.  (0, 0) stands for one that no other repeats.

    The stack holds the open intervals of the sorted suffixes, each a set of
    occurrences in order of what precedes them.  Where two intervals join,
    their common prefix is what an occurrence of one shares with any of the
    other on the right, and the neighbours in the joined order share most on
    the left.  The smaller set is put into the larger, so no interval is gone
    through as often as it is nested.
    """
    mirrored = [b[::-1] for b in before]
    ranked = sorted(range(len(before)), key=mirrored.__getitem__)
    rank = [0] * len(ranked)
    for r, i in enumerate(ranked):
        rank[i] = r
    order = sorted(range(len(after)), key=after.__getitem__)
    reach = [(0, 0)] * len(before)

    def join(a: list[int], b: list[int], right: int) -> list[int]:
        small, large = sorted((a, b), key=len)
        for own in small:
            at = bisect(large, own)
            for other in large[max(at - 1, 0):at + 1]:
                left = common_prefix(mirrored[ranked[own]], mirrored[ranked[other]])
                if left + right >= span:
                    for i in (ranked[own], ranked[other]):
                        reach[i] = max(reach[i][0], left), max(reach[i][1], right)
            large.insert(at, own)
        return large

    intervals: list[tuple[list[int], int]] = []  # with the common prefix of each with what follows it
    for i, following in zip(order, [*order[1:], None]):
        own = [rank[i]]
        shared = -1 if following is None else common_prefix(after[i], after[following])
        while intervals and intervals[-1][1] >= shared:
            earlier, right = intervals.pop()
            own = join(earlier, own, right)
        intervals.append((own, shared))
    return reach


def _anchor_table(texts: DataFrame) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(7)]
            for doc, key, text in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
                text = text.as_py()
                places, grams = anchors(text)
                left, right = np.minimum(places, REACH), np.minimum(len(text) - places, SPAN)
                spans = zip((places - left).tolist(), (places + right).tolist())
                # Seeded by the anchor's place: a short text is the whole context of all its anchors, which isn't a repeat.
                contexts = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b], x) for (a, b), x in zip(spans, left.tolist())), np.uint64, len(places))
                own = np.full(len(places), doc), np.full(len(places), key), places, left, right, grams.view(np.int64), contexts.view(np.int64)
                for column, values in zip(columns, own):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                                             ["id", "key", "at", "left", "right", "gram", "context"])

    return texts.mapInArrow(of_batches, "id long, key long, at long, left long, right long, gram long, context long")


def _compare_groups(members: DataFrame) -> DataFrame:
    """Furthest repeated bytes on each side of the anchor, for contexts that occur once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reached(rows: list[tuple]) -> list[tuple]:
            sides = repeated_reach([r[3] for r in rows], [r[4] for r in rows])
            return [(row[0], row[1], *reach) for row, reach in zip(rows, sides) if row[2] == 1 and reach[1]]

        held: list[tuple] = []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != row[0]:
                    out += reached(held)
                    held = []
                held.append(row)
            yield _columns(out)
        yield _columns(reached(held))

    def _columns(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                                          ["gram", "context", "left", "right"])

    return (members.select("gram", "context", "n", "before", "after").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(compare, "gram long, context long, left long, right long"))


def _count_windows(members: DataFrame) -> DataFrame:
    """The same by counting every window over the anchor, which spreads a group over all tasks."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, context, n, doc, at, before, after in zip(*(c.to_pylist() for c in batch.columns)):
                whole = before + after
                lefts = [len(before) - i for i in range(len(whole) - SPAN + 1) if i <= len(before)]
                hashes = [xxhash.xxh3_64_intdigest(whole[len(before) - x:len(before) - x + SPAN]) for x in lefts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v] * len(lefts), pa.int64()) for v in (gram, context, n, doc)]
                    + [pa.array([at - x for x in lefts], pa.int64()), pa.array(lefts, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                    ["gram", "context", "n", "doc", "start", "left", "window"])

    every = members.select("gram", "context", "n", "doc", "at", "before", "after").mapInArrow(
        windows, "gram long, context long, n long, doc long, start long, left long, window long")
    # One start seen from two anchors of a periodic text is still one.
    place = F.struct("doc", "start")
    repeated = every.groupBy("gram", "window").agg(F.max("n").alias("n"), F.min(place).alias("a"), F.max(place).alias("b")).filter(
        "n > 1 or a != b").select("gram", "window")
    return every.filter("n = 1").join(repeated, ["gram", "window"], "left_semi").groupBy("gram", "context").agg(
        F.max("left").alias("left"), (SPAN - F.min("left")).alias("right"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Each text without the bytes of passages of SPAN bytes that also start elsewhere.

    One row per row of ``documents``: ``id_col``, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the other
    bytes, which may cut a character in two).  Repeats are judged on the texts
    as they are, every occurrence is removed, and none crosses texts.  NULL
    texts count as empty; repeated rows are copies like any other.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.xxhash64(id_col).alias("id"), F.xxhash64(whole).alias("key"), whole.cast("binary").alias("text"),
                             F.col(id_col).alias("name"))
    placed = scratch_table(spark, "anchors", _anchor_table(texts.drop("name")))

    contexts = scratch_table(spark, "contexts", placed.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "key", "at", "left", "right")).alias("one")))
    groups = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    unlike = contexts.join(groups, "gram").select("gram", "context", "n", "size", "one.*")
    sides = [F.substring("text", F.col("at") - F.col("left") + 1, F.col("left")).alias("before"),
             F.substring("text", F.col("at") + 1, F.col("right")).alias("after")]
    members = scratch_table(spark, "members", texts.join(unlike, ["id", "key"]).select("gram", "context", "n", "size", F.xxhash64("id", "key").alias("doc"), "at", *sides)
                            .dropDuplicates(["gram", "context"]))
    alike = contexts.filter("n > 1").select("gram", "context", "one.left", "one.right")
    reached = alike.union(_compare_groups(members.filter(F.col("size") <= group_limit))).union(
        _count_windows(members.filter(F.col("size") > group_limit)))
    spans = (placed.select("gram", "context", "id", "key", "at").join(reached, ["gram", "context"])
             .groupBy("id", "key").agg(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"),
                                                              (F.col("at") + F.col("right")).alias("end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text, kept, end, runs = text.as_py(), [], 0, 0
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if span["start"] > end or not runs:
                        kept.append(text[end:span["start"]])
                        runs += 1
                    end = max(end, span["end"])
                left = b"".join([*kept, text[end:]])
                out.append((doc, len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
            types = [batch.column(0).type, *[pa.int64()] * 3, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = documents.schema[id_col].dataType.simpleString()
    return texts.join(spans, ["id", "key"], "left").select("name", "text", "spans").mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col)
