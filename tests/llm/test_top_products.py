"""Top products against multiplying everything."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import top_products


def plain(rows, k):
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for q, a in whole:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return want


@pytest.mark.parametrize("kind", ["equal", "varied", "clustered", "few", "opposite"])
def test_equals_plain_search(spark, monkeypatch, kind):
    monkeypatch.setattr(top_products, "BUCKET_VECTORS", 32)
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", 17)
    rng = np.random.default_rng(11)
    v = rng.normal(size=(6 if kind == "few" else 500, 12))
    if kind == "clustered":
        v = rng.normal(size=(8, 12))[rng.integers(0, 8, len(v))] * 4 + v * 0.05
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    if kind == "varied":
        v *= rng.lognormal(sigma=1.5, size=(len(v), 1))
    if kind == "opposite":  # one query points away from all other vectors
        v = np.eye(12)[0] + v * 0.02
        v[0] = -v[0]
    v = np.where((rng.random((len(v), 1)) < 0.2) & (kind != "opposite"), v[:1], v).round(4 if kind == "opposite" else 2)  # many ties
    rows = [(i, row.tolist()) for i, row in enumerate(v)]
    rows += [(1000, None), (1001, [float("nan")] * 12), (1002, [None] * 12), (1010, [float("inf")] * 12), (None, [1.0] * 12), (1003, [0.5])]
    data = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = top_products.top_products(data, F.col("vec_id") % 10 == 0, k=7).collect()
    assert {tuple(r) for r in got} == plain(rows, 7) and len(got) == len({tuple(r) for r in got})


def test_empty_table_and_large_values(spark):
    data = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_products.top_products(data, F.lit(True)).count() == 0
    rows = [(1, [2.0e6, 1.0]), (2, [2.0e6, -1.0]), (3, [2.0e6, 1.0])]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1)
    assert [(r.vec_id, r.score) for r in sorted(got.collect())] == [(3, (2_000_000 * 1024) ** 2 + 1024**2), (2, (2_000_000 * 1024) ** 2 - 1024**2)]
