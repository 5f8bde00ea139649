"""Whitening and inner product search against numpy, over small built vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from townsquare.llm import inner_products, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, id string, vector int, number int"


def table(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2) for i, v in rows], SCHEMA)


def steps(vectors) -> np.ndarray:
    return np.floor(1024 * np.float32(vectors).astype(float)).astype(int)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    spread = np.array([3.0, 2.0, 2.0, 1.0, 0.5, 0.2, 0.1, 0.05, 0.01, 0.0])
    usable = [(i, v) for i, v in enumerate(rng.normal(size=(240, 10)) * spread + 5)]
    usable += usable[:3] + [(None, rng.normal(size=10))] + [(500 + i, usable[100][1]) for i in range(40)]
    return usable, [(900, None), (901, [None] * 10), (902, [math.nan] * 10), (1000, [math.inf] * 10), (903, [])]


def test_whitened_vectors_match_the_covariance(spark, rows):
    usable, odd = rows
    got = whitening.whiten(table(spark, usable + odd)).orderBy("vec_id", "component", "whitened").collect()
    x = steps([v for _, v in usable]) + whitening.SHIFT
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    assert len(got) == 8 * len(x) and {r.n for r in got} == {len(x)}
    assert got[0].identity_error < 1e-9
    own = {(i, c): z for (i, _), row in zip(usable, centred @ directions / np.sqrt(variances)) for c, z in enumerate(row, 1)}
    turned = {}
    for r in got:
        assert r.explained == pytest.approx(variances[r.component - 1] / (centred ** 2).sum() * len(x), rel=1e-9)
        want = own[r.vec_id, r.component]
        turned.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened * turned[r.component] == pytest.approx(want, abs=1e-8)
    deviations = ((len(x) * x.astype(object) - x.sum(0)) ** 2).sum(1)
    assert sorted(int(r.deviation) for r in got if r.component == 1) == sorted(deviations)


def test_equal_variances_are_all_found(spark):
    """Vertices of a box: three components of equal variance, then a smaller one."""
    corners = [(i, [1 - 2 * (i >> k & 1) for k in range(3)] + [0.5 * (-1) ** (i >> 3 & 1), 7]) for i in range(16)]
    got = whitening.whiten(table(spark, corners)).filter("vec_id = 0").orderBy("component").collect()
    assert [r.explained for r in got] == pytest.approx([4 / 13] * 3 + [1 / 13])


def test_tables_without_spread_have_no_components(spark, rows):
    assert whitening.whiten(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    assert whitening.whiten(table(spark, rows[1])).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(table(spark, [(1, [1, 2]), (2, [1, 2, 3])]).coalesce(1)).count()


def test_highest_inner_products_match_brute_force(spark, rows, monkeypatch):
    """In many small blocks and waves, with ties, repeated rows and a vector that forty rows share."""
    monkeypatch.setattr(inner_products, "BLOCK_BYTES", 8 * 10 * 16)
    monkeypatch.setattr(inner_products, "CHUNK_BYTES", 8 * 10 * 8)
    usable, odd = rows
    got = inner_products.top_inner_products(table(spark, usable + odd), F.col("vec_id") % 10 == 0, wave_bytes=3 * 8 * 10 * 8).collect()
    known = sorted({(i, *map(int, steps(v))) for i, v in usable if i is not None})
    want = []
    for query in known:
        if query[0] % 10 == 0:
            others = sorted((-sum(a * b for a, b in zip(query[1:], other[1:])), other[0]) for other in known if other[0] != query[0])
            want += [(query[0], rank, i, -score) for rank, (score, i) in enumerate(others[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_vectors_give_fewer_results(spark, rows):
    few = table(spark, [(0, [1, -1]), (1, [-2, 0]), (2, [0, 0]), (None, [1, 1])])
    assert sorted(map(tuple, inner_products.top_inner_products(few, F.col("vec_id") == 0).collect())) == [(0, 1, 2, 0), (0, 2, 1, -2 << 20)]
    assert inner_products.top_inner_products(few, F.lit(False)).count() == 0
    assert inner_products.top_inner_products(table(spark, rows[1]), F.lit(True)).count() == 0


def test_jobs_over_tables(spark, rows, tmp_path):
    table(spark, rows[0] + rows[1]).write.parquet(str(tmp_path / "embeddings.parquet"))
    whitened = queries.whitened_embeddings(spark, str(tmp_path))
    assert dict(whitened.dtypes)["deviation"] == "bigint" and whitened.filter("deviation > 0").count() == 8 * len(rows[0])
    assert queries.nearest_by_inner_product(spark, str(tmp_path)).groupBy("query_id").count().filter("count = 10").count() == 4
