"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a tall matrix A.  Each step multiplies a direction by A
and the result by A's transpose, in one pass over blocks of rows, and makes both
orthogonal to all directions before.  That leaves a small bidiagonal matrix with
A's singular values.  The tall factor is never stored: each of its columns is A
times a short vector, which the blocks multiply anew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from townsquare.llm.vectors import scaled, summed, usable_vectors
from townsquare.session import scratch_table

#: Entries are whole steps of 1/1024, moved up so that common ones are positive.
SCALE, SHIFT = 1024, 100_000
#: Bits of the lower part when squares are added up exactly.
LOW_BITS = 24


@dataclass(frozen=True)
class Whitening:
    """Components of centred vectors by falling variance; those without variance are left out."""

    n: int
    totals: np.ndarray
    #: Each dimension's mean, as a whole number and a rest below one, so that centring loses no digits.
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest

    def __call__(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components / np.sqrt(self.variances)


def bidiagonalise(multiply: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], dimensions: int,
                  square_sum: float, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of A and their right singular vectors as columns.

    ``multiply(q, p)`` returns w.w, (A p)'w and A'w for w = A q.  ``square_sum``
    is the sum of A's squared entries.  Steps go on until the values have
    settled and what no direction has covered yet is too small to hold another
    value as large, so equal values are all found.
    """
    rng = np.random.default_rng(seed)
    right = np.empty((dimensions, 0))
    left, back = np.empty((dimensions, 0)), np.empty((dimensions, 0))  # A @ left is the tall factor, back is A' times it
    small = np.zeros((dimensions, dimensions))

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    def fresh() -> np.ndarray:
        v = apart(rng.normal(size=dimensions))
        return v / np.linalg.norm(v)

    direction, beta = fresh(), 0.0
    for j in range(dimensions):
        q = direction - beta * left[:, -1] if j else direction
        norm, along, image = multiply(q, left)
        q, image = q - left @ along, image - back @ along
        alpha = math.sqrt(max(norm - along @ along, 0.0))
        if alpha <= 1e-13 * math.sqrt(square_sum):
            alpha, q, image = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            q, image = q / alpha, image / alpha
        small[j, j] = alpha
        right, left, back = np.c_[right, direction], np.c_[left, q], np.c_[back, image]
        onward = apart(image - alpha * direction)
        beta = float(np.linalg.norm(onward))
        rows, values, _ = np.linalg.svd(small[:j + 1, :j + 1])
        uncovered = square_sum - (small ** 2).sum()
        settled = j + 1 >= count and (beta * np.abs(rows[-1, :count]) <= np.finfo(float).eps * values[0]).all()
        if j + 1 == dimensions or settled and uncovered < max(values[count - 1] ** 2, 1e-13 * square_sum):
            break
        if beta <= 1e-13 * math.sqrt(square_sum):
            direction, beta = fresh(), 0.0
        else:
            direction = onward / beta
        small[j, j + 1] = beta
    size = right.shape[1]
    _, values, turned = np.linalg.svd(small[:size, :size])
    return values[:count], right @ turned[:count].T


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading components of ``vectors`` (id, vector) as :func:`usable_vectors` returns them; None without rows."""
    sums = summed(vectors, lambda b: np.append((x := scaled(b["vector"], SCALE, SHIFT)).sum(0), len(x)), "long")
    if not len(sums):
        return None
    *totals, n = map(int, sums)
    base = np.array([t // n for t in totals])
    rest = np.array([t % n / n for t in totals])
    dimensions = len(totals)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = (scaled(batch["vector"], SCALE, SHIFT) - base).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    blocks = scratch_table(vectors.sparkSession, "centred", vectors.mapInArrow(pack, "block binary"))

    def over_rows(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return summed(blocks, lambda batch: sum(part(np.frombuffer(b.as_buffer()).reshape(-1, dimensions) - rest) for b in batch["block"]))

    def multiply(q: np.ndarray, left: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def part(rows: np.ndarray) -> np.ndarray:
            w = rows @ q
            image = w @ rows
            return np.concatenate([[w @ w], w @ (rows @ left), image])

        found = over_rows(part)
        return float(found[0]), found[1:-dimensions], found[-dimensions:]

    square_sum = float(over_rows(lambda rows: np.array([(rows ** 2).sum()]))[0])
    values, directions = bidiagonalise(multiply, dimensions, square_sum, min(components, dimensions)) if square_sum else (np.empty(0), np.empty((dimensions, 0)))
    kept = values ** 2 > 1e-24 * square_sum
    return Whitening(n, np.array(totals), base, rest, directions[:, kept], values[kept] ** 2 / n, square_sum / n)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry, without sign, of the whitened vectors' covariance minus the identity."""
    k = len(whitening.variances)

    def part(batch: pa.RecordBatch) -> np.ndarray:
        z = whitening(whitening.centred(scaled(batch["vector"], SCALE, SHIFT)))
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    found = summed(vectors, part) / whitening.n
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates: one row per vector and component, components numbered from 1 by falling variance.

    Columns: ``id_col``; component; n, the number of vectors; deviation, the
    exact sum over dimensions of (n x - total) squared for entries x in whole
    steps (see SCALE), as a decimal; whitened; explained, the component's share
    of all variance; identity_error.

    Vectors that are NULL, empty or hold NULL or infinite entries or NaN are
    left out.  Repeated rows count as often as they occur, and rows with a NULL
    id like any other.  Components without variance have no rows, so equal
    vectors alone give none, as does an empty table.  Vectors of different
    lengths end the job with an error.
    """
    given = usable_vectors(vectors, id_col, vector_col)
    whitening = fit(given, components)
    columns = "component int, whitened double, explained double, high long, middle long, low long"
    schema = StructType([StructField("id", vectors.schema[id_col].dataType), *StructType.fromDDL(columns)])
    k = len(whitening.variances) if whitening else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = scaled(batch["vector"], SCALE, SHIFT)
            z = whitening(whitening.centred(x))
            high, low = np.divmod(whitening.n * x - whitening.totals, 1 << LOW_BITS)
            squares = [np.repeat((a * b).sum(1), k) for a, b in ((high, high), (high, low), (low, low))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(z.ravel()), pa.array(np.tile(whitening.variances / whitening.total_variance, len(x))), *map(pa.array, squares)],
                schema.names)

    wide = "cast(cast({} as decimal(19,0)) * {} as decimal(38,0))"
    deviation = " + ".join(wide.format(name, f"{factor}BD") for name, factor in (("high", 1 << 2 * LOW_BITS), ("middle", 2 << LOW_BITS), ("low", 1)))
    return given.mapInArrow(project, schema).select(
        F.col("id").alias(id_col), "component", F.lit(whitening.n if whitening else 0).cast("long").alias("n"),
        F.expr(f"cast({deviation} as decimal(38,0))").alias("deviation"), "whitened", "explained",
        F.lit(identity_error(given, whitening) if k else 0.0).alias("identity_error"))
