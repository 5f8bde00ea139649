"""Exact search for the largest inner products, from the longest vectors down.

Vectors are sorted by length and packed into blocks.  To compare a block with
queries, both are turned so that leading coordinates hold most of their length
(onto the right singular vectors of the whole table).  What a partial sum over
leading coordinates leaves out is at most the product of the lengths of the
rests, by Cauchy and Schwarz.  A vector is dropped when no query's partial sum
plus that bound reaches the query's k-th best score so far, and a whole block
when its longest vector can't.  What remains is scored in exact integers.

Every query meets the longest vectors first, so the full search starts with a
score to beat.  Queries are then sent to the executors in waves of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.llm.vectors import scaled, summed, usable_vectors
from townsquare.session import scratch_path, scratch_table

SCALE = 1024
#: Bytes of a block of vectors, of a chunk of queries, and of the chunks sent to executors at once.
BLOCK_BYTES, CHUNK_BYTES, WAVE_BYTES = 1 << 20, 1 << 18, 1 << 25
#: Shares of the coordinates after which hopeless vectors are dropped.
STEPS = (0.25, 0.5, 1.0)
#: Rounding that sums over turned coordinates may carry, as a share of the product of lengths.
SLACK = 1e-9
#: Whole numbers below this are exact in floating point.
EXACT = 2.0 ** 53
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _packed(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes() for a in column], pa.binary()) for column in zip(*rows)], names)


def _numbers(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64)


def packed_vectors(vectors: DataFrame, block_bytes: int) -> DataFrame:
    """``vectors`` (id, vector) from the longest down as packed integers: columns number (rising), ids and entries.

    Rows that repeat in full count once.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + F.pow(F.floor(v * SCALE).cast("double"), 2))
    order = [F.desc("square"), F.asc("id"), F.asc("vector")]
    ranged = vectors.withColumn("square", square).repartitionByRange(*order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None  # rows not yet returned, ids in the first column; before them the last one returned
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch["id"].to_numpy(), scaled(batch["vector"], SCALE)])
            if held is None:
                size = max(1, block_bytes // (8 * rows.shape[1]))
                held = rows[:1] + 1
            fresh = (np.vstack([held[-1:], rows[:-1]]) != rows).any(1)
            held = np.vstack([held, rows[fresh]])
            while len(held) > size:
                yield _packed([(held[1:size + 1, 0], held[1:size + 1, 1:])], ["ids", "entries"])
                held = held[size:]
        if held is not None and len(held) > 1:
            yield _packed([(held[1:, 0], held[1:, 1:])], ["ids", "entries"])

    return ranged.select("id", "vector").mapInArrow(pack, "ids binary, entries binary").select(
        F.monotonically_increasing_id().alias("number"), "ids", "entries")


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pairs (query, id, score), each query's ``k`` highest scores in order, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    _, first, sizes = np.unique(query, return_index=True, return_counts=True)
    kept = np.arange(len(query)) - np.repeat(first, sizes) < k
    return query[kept], ids[kept], scores[kept]


@dataclass
class Queries:
    """A chunk of queries and the best ``k`` of each among the blocks seen so far.

    ``floors`` and ``edges`` are the score and id of each query's k-th best, from this search or an earlier one.
    """

    ids: np.ndarray
    entries: np.ndarray
    floors: np.ndarray
    edges: np.ndarray
    turn: np.ndarray
    k: int

    def __post_init__(self):
        self.turned = self.entries @ self.turn
        self.lengths = np.sqrt((self.turned ** 2).sum(1))
        self.found = (np.empty(0, np.int64),) * 3

    def meet(self, ids: np.ndarray, entries: np.ndarray, turned: np.ndarray) -> None:
        """Look for better vectors in a block; ``turned`` are its ``entries`` turned."""
        lengths = np.sqrt((turned ** 2).sum(1))
        least = self.floors - SLACK * self.lengths * lengths.max()
        rows, columns = np.flatnonzero(self.lengths * lengths.max() >= least), np.arange(len(ids))
        sums, at = np.zeros((len(rows), len(columns))), 0
        for share in STEPS:
            if not len(rows):
                return
            end = round(share * turned.shape[1])
            sums += self.turned[rows, at:end] @ turned[columns, at:end].T
            rests = [np.sqrt((m[:, end:] ** 2).sum(1)) for m in (self.turned[rows], turned[columns])]
            hopeful = sums + np.outer(*rests) >= least[rows, None]
            stay, kept = hopeful.any(1), hopeful.any(0)
            rows, columns, sums, at = rows[stay], columns[kept], sums[np.ix_(stay, kept)], end
        if len(rows):
            self._score(rows, ids[columns], entries[columns], self.lengths.max() * lengths.max() < EXACT)

    def _score(self, rows: np.ndarray, ids: np.ndarray, entries: np.ndarray, exact: bool) -> None:
        kind = np.float64 if exact else np.int64
        scores = (self.entries[rows].astype(kind) @ entries.astype(kind).T).astype(np.int64)
        floors, edges = self.floors[rows, None], self.edges[rows, None]
        better = ((scores > floors) | (scores == floors) & (ids < edges)) & (self.ids[rows, None] != ids)
        if len(ids) > self.k:
            better &= scores >= np.partition(np.where(better, scores, LOWEST), -self.k, axis=1)[:, -self.k, None]
        query, other = np.nonzero(better)
        new = rows[query], ids[other], scores[query, other]
        self.found = best_of(*map(np.append, self.found, new), self.k)
        full, first, sizes = np.unique(self.found[0], return_index=True, return_counts=True)
        last = (first + sizes - 1)[sizes == self.k]
        self.floors[full[sizes == self.k]], self.edges[full[sizes == self.k]] = self.found[2][last], self.found[1][last]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       wave_bytes: int = WAVE_BYTES) -> DataFrame:
    """For each row that ``is_query`` picks, the ``k`` other rows whose vectors have the highest inner products with its own.

    Columns: query_id, rank from 1, ``id_col`` and score.  Entries count in
    whole steps of 1/1024, rounded down, and scores are exact integers.  Ties go
    to smaller ids.  A query with fewer than ``k`` other rows gets all of them.

    Vectors that are NULL, empty or hold NULL or infinite entries or NaN take no
    part, nor do rows with a NULL id.  Rows that repeat in full count once; rows
    that share the query's id are never among its results.  An empty table gives
    no rows.  Vectors of different lengths end the job with an error.
    """
    spark = vectors.sparkSession
    picked = F.coalesce(is_query, F.lit(False))
    given = usable_vectors(vectors, id_col, vector_col).select(F.col("id").cast("long"), "vector").filter("id is not null")
    queries = usable_vectors(vectors.filter(picked), id_col, vector_col).select(F.col("id").cast("long"), "vector").filter("id is not null")
    blocks = scratch_table(spark, "vector-blocks", packed_vectors(given, BLOCK_BYTES))
    longest = blocks.orderBy("number").limit(1).collect()
    result = f"query_id long, rank int, `{id_col}` long, score long"
    if not longest:
        return spark.createDataFrame([], result)
    path = scratch_path(spark, f"inner-products-{uuid.uuid4().hex}")
    dimensions = len(longest[0].entries) // len(longest[0].ids)

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        return sum((x := _numbers(b).reshape(-1, dimensions).astype(np.float64)).T @ x for b in batch["entries"]).ravel()

    turn = np.linalg.eigh(summed(blocks.select("entries"), squares).reshape(dimensions, -1))[1][:, ::-1]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, entries = (np.frombuffer(v, np.int64) for v in (longest[0].ids, longest[0].entries))
        entries = entries.reshape(-1, dimensions)
        turned = entries @ turn
        for batch in batches:
            for own_ids, own in zip(batch["ids"], batch["entries"]):
                own_ids, own = _numbers(own_ids), _numbers(own).reshape(-1, dimensions)
                chunk = Queries(own_ids, own, np.full(len(own), LOWEST), np.full(len(own), HIGHEST), turn, k)
                chunk.meet(ids, entries, turned)
                # One id above the edge, so that the full search finds the k-th best itself once more.
                yield _packed([(own_ids, own, chunk.floors, np.where(chunk.edges < HIGHEST, chunk.edges + 1, HIGHEST))], ["ids", "entries", "floors", "edges"])

    chunks = scratch_table(spark, "query-chunks", packed_vectors(queries, CHUNK_BYTES).mapInArrow(
        start, "ids binary, entries binary, floors binary, edges binary").withColumn("number", F.monotonically_increasing_id()))
    numbers = sorted(r.number for r in chunks.select("number").collect())
    size = max(1, wave_bytes // CHUNK_BYTES)
    for at in range(0, len(numbers), size):
        wave = chunks.filter(F.col("number").between(numbers[at], numbers[min(at + size, len(numbers)) - 1])).collect()
        sent = spark.sparkContext.broadcast([(r.number, bytes(r.ids), bytes(r.entries), bytes(r.floors), bytes(r.edges)) for r in wave])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            held = [(number, Queries(np.frombuffer(ids, np.int64), np.frombuffer(entries, np.int64).reshape(-1, dimensions),
                                     np.frombuffer(floors, np.int64).copy(), np.frombuffer(edges, np.int64).copy(), turn, k))
                    for number, ids, entries, floors, edges in sent.value]
            for batch in batches:
                for ids, entries in zip(batch["ids"], batch["entries"]):
                    ids, entries = _numbers(ids), _numbers(entries).reshape(-1, dimensions)
                    turned = entries @ turn
                    for _, chunk in held:
                        chunk.meet(ids, entries, turned)
            for number, chunk in held:
                query, ids, scores = chunk.found
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query), number)), pa.array(query), pa.array(chunk.ids[query]), pa.array(ids), pa.array(scores)],
                                                 ["chunk", "place", "query_id", "vec_id", "score"])

        found = blocks.select("ids", "entries").mapInArrow(search, "chunk long, place long, query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("chunk", "place").orderBy(F.desc("score"), "vec_id"))
        found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
            "query_id", "rank", F.col("vec_id").alias(id_col), "score").write.mode("append").parquet(path)
        sent.unpersist()
    return spark.read.schema(result).parquet(path) if numbers else spark.createDataFrame([], result)
