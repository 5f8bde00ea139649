"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ``size`` smallest distinct hashes of a text's shingles.  Those
of a text's parts merge into the whole text's, and two sketches estimate how
alike their texts are (resemblance), how much of one is in the other
(containment), and how many distinct shingles there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
#: Neighbouring documents that one task works through together, and the most parts into which one pass cuts the ids.
RUN_ROWS, CUTS = 2_000, 4_096
KNOWN_WORDS = 500_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class Sketcher:
    """Makes sketches of texts; remembers the hashes of words."""

    def __init__(self, size: int = SIZE) -> None:
        self.size = size
        self.known: dict[bytes, int] = {}

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        own = self.known
        for w in set(words).difference(own):
            own[w] = xxhash.xxh64_intdigest(w)
        return np.fromiter(map(own.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: str) -> np.ndarray:
        """Sketch of ``text``: sorted hashes; a text of fewer words than a shingle is one, one without words has none."""
        words = self._hashes(text.encode().lower().split())
        if not len(words):
            return words
        n = min(SHINGLE, len(words))
        mixed = sum(words[i:len(words) - n + 1 + i] * _FACTORS[i] for i in range(n))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTORS[4]
        return bottom(mixed ^ (mixed >> np.uint64(29)), self.size)


def bottom(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest distinct hashes, sorted."""
    distinct = np.unique(hashes)
    return distinct[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of all that ``a`` and ``b`` were made of."""
    return bottom(np.concatenate([a, b]), size)


@dataclass(frozen=True)
class Overlap:
    """What two sketches tell of their texts: the resemblance, and the shares of each text's shingles that the other has."""

    resemblance: float
    of_first: float
    of_second: float


def compare(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> Overlap:
    """Estimates from one merge of two sketches; 1 for two without any shingle, and for an empty one in another."""
    both = np.sort(np.concatenate([a, b]))
    if not len(both):
        return Overlap(1.0, 1.0, 1.0)
    repeated = both[1:] == both[:-1]  # a sketch has no hash twice, so these are in both
    union = both[np.append(True, ~repeated)][:size]
    common = int(np.searchsorted(both[1:][repeated], union[-1], "right"))
    alike = common / len(union)
    shared = alike * distinct_shingles(union, size)
    return Overlap(alike, *(min(1.0, shared / distinct_shingles(x, size)) if len(x) else 1.0 for x in (a, b)))


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**64)


def as_text(a: np.ndarray) -> str:
    """A sketch as 16 hexadecimal digits per hash."""
    return a.astype(">u8").tobytes().hex()


def in_runs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in runs of neighbouring ids, each run followed by the next one's first document.

    Columns: run, follows (the row belongs to the next run), id, text; sorted
    by descending id within runs, of RUN_ROWS rows or so, however many there
    are.  Texts move once.  The runs' bounds, one id for each, pass the driver.
    """
    least = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("key"), F.col(id_col).alias("id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = 1 + rows.count() // RUN_ROWS
    bounds = np.empty(0, np.int64)
    while runs > 1:  # the first pass cuts all ids into parts, later ones cut each part
        parts = min(runs, CUTS)
        cuts = F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)
        part = F.lit(0)
        if len(bounds):
            part = F.pandas_udf(lambda key, bounds=bounds: pd.Series(np.searchsorted(bounds, key.to_numpy(), "right")), "int")(F.col("key"))
        found = rows.groupBy(part.alias("part")).agg(cuts.alias("cuts")).collect()
        bounds = np.unique(np.concatenate([bounds, *(np.array(r.cuts, np.int64) for r in found)]))
        runs = -(-runs // parts)

    @F.pandas_udf("int")
    def run_of(key):
        return pd.Series((len(bounds) - np.searchsorted(bounds, key.to_numpy(), "right")).astype(np.int32))

    placed = rows.withColumn("run", run_of("key"))
    first = sorted(tuple(r) for r in rows.select("key").withColumn("run", run_of("key")).groupBy("run").agg(F.max("key")).collect())
    after = [(run, first[(i + 1) % len(first)][1]) for i, (run, _) in enumerate(first)]
    heads = documents.sparkSession.createDataFrame(after, "run int, key long")
    follow = rows.join(F.broadcast(heads), "key").select("run", F.lit(True).alias("follows"), "key", "id", "text")
    every = placed.select("run", F.lit(False).alias("follows"), "key", "id", "text").union(follow)
    return every.repartition("run").sortWithinPartitions("run", "follows", F.desc("key"), "text").select("run", "follows", "id", "text")


def compare_with_edited(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE) -> DataFrame:
    """Each document's fingerprint, beside that of an edited text and of the next document.

    The edited text has its second half replaced by as many characters from
    the start of the next document, by descending id; the first follows the
    last.  Columns: ``id_col``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, n_shingles (estimated),
    in_edited and in_next (the estimated share of the document's shingles that
    the other text has).  NULL texts count as empty, NULL ids come last, and
    rows that share an id follow each other by text.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_shingles", "in_edited", "in_next"]
    rows = in_runs(documents, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def work_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, last = Sketcher(size), None
        for batch in batches:
            out = []
            for run, follows, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = sketch(text)
                if last and last[0] == run:
                    _, before, was, its = last
                    half = len(was) // 2
                    edited = was[:len(was) - half] + text[:half]
                    other = sketch(edited)
                    to_edited, to_next = compare(its, other, size), compare(its, own, size)
                    out.append((before, len(was), hashlib.sha256(edited.encode()).hexdigest(), as_text(its), as_text(other), to_edited.resemblance,
                                to_next.resemblance, distinct_shingles(its, size), to_edited.of_first, to_next.of_first))
                last = None if follows else (run, doc, text, own)
            columns = [list(c) for c in zip(*out)] if out else [[] for _ in names]
            types = [batch.column(2).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(work_through, f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                    "near_edited double, near_next double, n_shingles double, in_edited double, in_next double").withColumnRenamed("id", id_col)
