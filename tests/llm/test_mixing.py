"""Targets solved by hand and what the mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockyard.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(i, "w " * 10, "a", "x") for i in range(10)] + [(20, "\tone\ntwo three ", "b", "x")]
    rows += [(30 + i, "w " * 100, None, "x") for i in range(9)] + [(50, None, "b", "x"), (51, "", "c", "x")]
    found = {r.source: (r.source_size, r.target) for r in mixing.source_targets(spark.createDataFrame(rows, SCHEMA)).collect()}
    # 1003 words; a, b and c reach three times their size, and what is left goes to the unnamed source.
    assert found["b"] == (3, 9.0) and found["c"] == (0, 0.0)
    assert found["a"] == (100, 300.0)
    assert found[None] == (900, pytest.approx(1003 - 309))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3], "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    targets = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    taken = mixing.mix(docs)
    sizes = taken.groupBy("source").agg(F.sum(mixing.text_size()).alias("n")).collect()
    assert taken.columns == docs.columns
    for row in sizes:
        assert row.n == pytest.approx(targets[row.source], rel=0.05)
    again = mixing.mix(docs.repartition(3))
    assert taken.exceptAll(again).count() == again.exceptAll(taken).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_equal_sharing_the_excess_again_and_again(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i:02}": draw.choice([0, 1, 5, 40, 300, 2000]) for i in range(12)} | {None: 100}
    weights = dict(zip(sizes, [5, 2, 1] * 5, strict=False))
    targets, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        below = [s for s in sizes if targets[s] < 3 * sizes[s]]
        shares = {s: left * weights[s] / sum(weights[b] for b in below) for s in below}
        left = 0.0
        for source, share in shares.items():
            left += max(0.0, targets[source] + share - 3 * sizes[source])
            targets[source] = min(3.0 * sizes[source], targets[source] + share)
    rows = [(i, "w " * n, source, None) for i, (source, n) in enumerate(sizes.items())]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {s: pytest.approx(t, abs=1e-6) for s, t in targets.items()}
