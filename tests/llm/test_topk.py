"""Nearest vectors against all inner products worked out outright."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stockyard.llm import topk


def best(rows: list[tuple], k: int, every: int) -> list[tuple]:
    whole = [
        (i, [math.floor(x * 1024) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for q, a in whole:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in whole if i != q)
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def search(spark, rows, k=10, every=7):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    result = topk.nearest(topk.whole_vectors(df), F.col("vec_id") % every == 0, k)
    return sorted(tuple(r) for r in result.collect())


def test_nearest_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS", 64)
    monkeypatch.setattr(topk, "QUERIES", 16)
    monkeypatch.setattr(topk, "HEAD", 40)
    monkeypatch.setattr(topk, "STEP", 16)
    draw = random.Random(2)
    # Eighths are exact as floats, so the sums below are exact too.
    rows = [(i, [draw.randint(-40, 40) * (i % 9) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 0.0]) for i in range(80)]
    rows += [(2001, None), (2002, [1.0, None]), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (None, [9.0] * 6)]
    rows += [(2100, [5.0]), (2107, []), (2114, [0.0] * 6)]
    assert search(spark, rows) == best(rows, 10, 7)


def test_fewer_vectors_than_asked_for_and_none(spark):
    rows = [(0, [1.0, -1.0]), (7, [0.5, 0.5]), (8, [2.0, 0.0])]
    assert search(spark, rows) == best(rows, 10, 7)
    assert search(spark, []) == []
