"""Hard negatives against a plain search over all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, v string, n int"


def plain(rows, is_anchor):
    """What mining must return, from every pair of usable rows."""
    usable = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        whole = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
        usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    found = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        others = [(-sum(x * y for x, y in zip(vector, w, strict=False)), i, m) for i, (m, w) in usable.items() if i != a]
        others = [(-s, i, m) for s, i, m in sorted(others)]
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            fits = [o for o in others if o[2] != label and 50 * score <= 100 * o[0] <= 95 * score][:3]
            found |= {(a, positive, k + 1, i, score, s) for k, (s, i, _) in enumerate(fits)}
    return found


@pytest.fixture
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 12))
    rows = [(i, i % 4, (centres[i % 4] * 0.4 + draw.normal(size=12) * 0.5 + 0.3).tolist(), "x", 1) for i in range(300)]
    rows += [(i, 1, rows[5][2], "x", 1) for i in range(300, 320)]  # ties
    rows += [rows[7], rows[7], (7, 0, [0.5] * 12, "x", 1)]  # a repeated id
    rows += [(400, None, [1.0] * 12, "x", 1), (None, 1, [1.0] * 12, "x", 1), (401, 1, None, "x", 1)]
    rows += [(402, 1, [1.0, None], "x", 1), (403, 1, [float("nan")], "x", 1), (404, 2, [float("inf")], "x", 1)]
    return [*rows, (405, 2, [], "x", 1), (410, 2, [2.0, 1.0], "x", 1), (411, 0, [0.7] * 300, "x", 1)]


def test_equals_a_search_over_all_pairs(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA).repartition(5)
    found = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(vectors, lambda i: i % 5 == 0)


def test_small_blocks_give_the_same(spark, vectors, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    df = spark.createDataFrame(vectors, SCHEMA)
    found = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == plain(vectors, lambda i: i % 5 == 0)


def test_no_rows_and_no_anchors(spark, vectors):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 2**20])
def test_products_by_remainders_are_exact(size):
    draw = np.random.default_rng(size)
    a, b = (draw.integers(-size, size + 1, (n, 700)) for n in (9, 11))
    exact = a @ b.T
    primes = negatives.primes_for(int((np.abs(a).max() ** 2) * 700))
    assert (negatives.inner_products(a, b, primes) == exact).all()
