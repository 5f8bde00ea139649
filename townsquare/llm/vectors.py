"""Embedding tables as integer matrices, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.llm.workers import giving_back


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id and vector (doubles) of the rows whose vector has entries, all of them finite numbers."""
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter((F.size("vector") > 0) & finite)


def scaled(column: pa.Array, scale: int = 1024, shift: int = 0) -> np.ndarray:
    """A column of vectors as a matrix of integers: each entry times ``scale``, rounded down, plus ``shift``."""
    sizes = column.value_lengths().unique()
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(sizes.to_pylist())[:5]}")
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(entries * scale).astype(np.int64).reshape(len(column), -1) + shift


def summed(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of ``table``: added up within each task, then by Spark.

    ``part`` returns a flat array of numbers, of the same size for each batch.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total]).cast(pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["part"])

    entries = table.mapInArrow(giving_back(add), f"part array<{kind}>").select(F.posexplode("part").alias("at", "entry"))
    rows = sorted(entries.groupBy("at").agg(F.sum("entry")).collect())
    return np.array([r[1] for r in rows], np.int64 if kind == "long" else np.float64)
