"""Forecasts that add up, and products bought together, against plain Python on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockyard.marts.baskets import products_bought_together
from stockyard.marts.forecast import reconcile, reconciled_forecast

SALES = "product_id string, customer_id string, order_date date, qty int"
START = dt.date(2025, 12, 1)


def test_reconciled_is_the_weighted_least_squares_solution(spark):
    products = {"a": ("X", 4.0), "b": ("X", 6.0), "c": ("Y", 3.0), "d": (None, 8.0), "e": (None, 0.5)}
    categories, total = {"X": 14.0, "Y": 2.0, None: 9.0}, 30.0
    rows = [("product", p, c, v) for p, (c, v) in products.items()]
    rows += [("category", c, c, v) for c, v in categories.items()] + [("total", None, None, total)]
    found = reconcile(spark.createDataFrame(rows, "level string, node string, category string, forecast double")).collect()
    # Each row of `sums` says which products a node holds; the solution minimises squared changes over forecasts.
    held = [[p == q for q in products] for p in products]
    held += [[products[q][0] == c for q in products] for c in categories] + [[True] * len(products)]
    sums, own = np.array(held, float), np.array([r[3] for r in rows])
    root = 1 / np.sqrt(own)
    best = sums @ np.linalg.lstsq(sums * root[:, None], own * root, rcond=None)[0]
    assert {(r.level, r.node): pytest.approx(r.forecast_qty) for r in found} == {r[:2]: b for r, b in zip(rows, best, strict=True)}


def test_no_demand_stays_none(spark):
    rows = [("product", "a", "X", 0.0), ("category", "X", "X", 3.0), ("total", None, None, 3.0)]
    found = reconcile(spark.createDataFrame(rows, "level string, node string, category string, forecast double"))
    assert [r.forecast_qty for r in found.collect()] == [0.0] * 3


def test_every_week_adds_up(spark):
    draw = random.Random(4)
    category = {f"p{i}": draw.choice(["x ", "X", "y", None]) for i in range(12)}
    rows = [
        (p, "c", START - dt.timedelta(draw.randrange(1, 200)), draw.randrange(-1, 9))
        for p in [*category, "unlisted"] for _ in range(60)
    ] + [("late", "c", START, 5), ("new", "c", START - dt.timedelta(2), 5)]
    products = spark.createDataFrame(list(category.items()), "product_id string, category string")
    found = reconciled_forecast(spark.createDataFrame(rows, SALES), products).collect()
    by_week = defaultdict(dict)
    for r in found:
        assert r.forecast_qty >= 0 and (r.level, r.node) not in by_week[r.week_start]
        by_week[r.week_start][r.level, r.node] = r.forecast_qty
    assert sorted(by_week) == [START + dt.timedelta(7 * i) for i in range(4)]
    for week in by_week.values():
        parts = defaultdict(float)
        for (level, node), forecast in week.items():
            if level == "product":
                parts[(category.get(node) or "").strip().upper() or None] += forecast
        assert {n for level, n in week if level == "product"} == {*category, "unlisted", "new"}
        assert {n: pytest.approx(f) for (level, n), f in week.items() if level == "category"} == parts
        assert math.isclose(week["total", None], sum(parts.values()))


def test_baskets_equal_counting_all_subsets(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice("aabbcdefgh"), draw.choice(["u", "v", "w", None]), START + dt.timedelta(draw.randrange(40)), draw.choice([1, 2, 0, None]))
        for _ in range(900)
    ]
    rows += rows[:50] + [(f"x{i}", "huge", START, 1) for i in range(3000)] + [("a", "v", None, 1), (None, "v", START, 1)]
    baskets = defaultdict(set)
    for product, customer, day, qty in rows:
        if product and customer and day and qty and qty > 0:
            baskets[customer, day].add(product)
    baskets = [b for b in baskets.values() if len(b) > 1]
    n, least = len(baskets), max(2, math.ceil(len(baskets) / 20))
    counts = Counter(s for b in baskets if len(b) < 100 for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    expected = {
        "|".join(s): (len(s), c, pytest.approx(c / n / math.prod(counts[i,] / n for i in s)))
        for s, c in counts.items() if len(s) > 1 and c >= least
    }
    found = products_bought_together(spark.createDataFrame(rows, SALES), one_in=20).collect()
    assert len(found) == len(expected) > 20
    assert {r.products: (r.n_products, r.n_baskets, r.lift) for r in found} == expected
    assert products_bought_together(spark.createDataFrame([], SALES)).count() == 0
