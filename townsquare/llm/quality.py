"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics: its length, the shares
of kinds of characters, and how far words and lines repeat.  For each label the
mean and covariance of these are kept; covariances are shrunk towards the
pooled one and its diagonal.  A text's score is the probability that the two
Gaussian densities and label frequencies give for label 1.

Fitting sums counts, means and products within Spark and brings one small
matrix per task and label to the driver, so all labelled rows are used.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from townsquare.llm.vectors import summed
from townsquare.llm.workers import giving_back

_LETTERS = string.ascii_letters.encode()
#: Byte kinds whose shares of the text are counted.
_KINDS = (string.ascii_uppercase.encode(), string.digits.encode(), b".,;:'\"", b"!?", b"#%$&*@~^=+|/\\", b"<>{}[]()_", b"\n",
          b" \t\r", bytes(range(128, 256)))
_KIND_OF = np.zeros((len(_KINDS), 256))
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[_i, list(_kind)] = 1
N_FEATURES = len(_KINDS) + 7


def _log_share(part: float, whole: float) -> float:
    return float(np.log((part + 0.5) / (whole + 20.0)))


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a UTF-8 text; defined for an empty one."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.log((_KIND_OF @ counts + 0.5) / (len(text) + 20.0)).tolist()
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    seen = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    return [*shares, float(np.log1p(len(text))), float(np.log1p(len(text) / (len(words) + 1))),
            float(np.log((len(seen) + 1.0) / (len(words) + 2.0) ** 0.8)), float(np.log((pairs + 1.0) / (len(words) + 1.0))),
            _log_share(max(seen.values(), default=0), len(words)),
            float(np.log((len(set(lines)) + 1.0) / (len(lines) + 1.0))), float(np.log1p(len(text) / (len(lines) + 1)))]


@dataclass(frozen=True)
class QualityModel:
    """Per label: mean, inverse Cholesky factor of the shrunk covariance, and log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        logs = [w - 0.5 * np.square((features - m) @ c.T).sum(axis=1) for m, c, w in zip(self.means, self.whiteners, self.weights)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def _table(texts: pa.Array) -> np.ndarray:
    rows = [statistics(t.as_py() or b"") for t in texts.cast(pa.binary())]
    return np.array(rows, np.float64).reshape(len(rows), N_FEATURES)


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", shrink: float = 0.1, ridge: float = 0.05) -> QualityModel:
    """Learn from the documents that ``labels`` (id_col, label_col: 0 or 1) covers.

    ``learn`` may restrict the labels used.  ``shrink`` is the weight of the
    pooled covariance in each label's own, ``ridge`` that of its diagonal.
    Rows with other or NULL labels are ignored; a label without rows is given
    the pooled mean, so the score is then the other label's frequency.
    """
    used = labels.filter(F.col(label_col).isin(0, 1) & (F.lit(True) if learn is None else learn)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.array(_table(batch.column(1)).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                np.arange(batch.num_rows + 1, dtype=np.int32) * N_FEATURES, flat)], ["id", "features"])

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
        x = np.hstack([np.ones((len(x), 1)), x])
        own = [x[batch["label"].to_numpy() == label] for label in (0, 1)]
        return np.concatenate([(o.T @ o).ravel() for o in own])

    kind = documents.schema[id_col].dataType.simpleString()
    described = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        giving_back(describe), f"id {kind}, features array<double>")
    sums = summed(described.join(used, "id").select("label", "features"), products)
    if not len(sums):
        sums = np.zeros(2 * (N_FEATURES + 1) ** 2)
    return _model(sums.reshape(2, N_FEATURES + 1, N_FEATURES + 1), shrink, ridge)


def _model(sums: np.ndarray, shrink: float, ridge: float) -> QualityModel:
    """``sums``: per label, the sum of outer products of (1, features)."""
    n = sums[:, 0, 0]
    whole = sums.sum(axis=0)
    middle = whole[0, 1:] / max(n.sum(), 1)
    means = np.array([s[0, 1:] / s[0, 0] if s[0, 0] else middle for s in sums])
    spreads = np.array([s[1:, 1:] - s[0, 0] * np.outer(m, m) for s, m in zip(sums, means)])
    pooled = spreads.sum(axis=0) / max(n.sum(), 1) + 1e-6 * np.eye(N_FEATURES)
    whiteners, weights = [], []
    for spread, count in zip(spreads, n):
        own = spread / count if count > N_FEATURES else pooled
        mixed = (1 - shrink) * own + shrink * pooled
        factor = np.linalg.cholesky((1 - ridge) * mixed + ridge * np.diag(np.diag(pooled)))
        whiteners.append(np.linalg.inv(factor))
        weights.append(np.log((count + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiteners), np.array(weights))


def with_scores(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score_col``, the probability of label 1 (0 to 1); NULL texts count as empty.

    Every column passes through the Python workers, so select the needed ones
    first.  A column named like ``score_col`` is replaced.
    """
    rest = documents.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_table(batch.column(batch.schema.get_field_index(text_col))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    return rest.mapInArrow(giving_back(score), StructType([*rest.schema.fields, StructField(score_col, DoubleType())]))
