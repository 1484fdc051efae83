"""Demand levels against a search over every possible cut, on small made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

from stockyard.marts.levels import demand_level_shifts

MONDAY = dt.date(2025, 1, 6)


def cheapest(demand: list[int]) -> tuple[int, ...]:
    """The starts of the best cut among all of them."""
    n = len(demand)
    changes = [(b - a) ** 2 for a, b in itertools.pairwise(demand)]
    penalty = sum(changes) / len(changes) * math.log(n) if changes else 0.0
    cuts = []
    for size in range(n):
        for starts in itertools.combinations(range(1, n), size):
            ends = [*starts, n]
            parts = [demand[a:b] for a, b in zip([0, *starts], ends, strict=True)]
            spread = sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
            cuts.append((float(spread) + penalty * len(parts), len(parts), (0, *starts)))
    least = min(c for c, *_ in cuts)
    return min((k, starts) for c, k, starts in cuts if c <= least * (1 + 1e-9) + 1e-9)[1]


def test_equals_a_search_over_all_cuts(spark):
    draw = random.Random(8)
    series = {f"p{i}": [draw.choice([0, 5, 40]) + draw.randrange(4) for _ in range(draw.randint(1, 9))] for i in range(60)}
    series |= {"flat": [7] * 9, "one": [3], "step": [10] * 4 + [50] * 5, "even": [0, 9, 0, 9, 0, 9], "low": [-4, -4, 90, 90]}
    rows = [(p, MONDAY + dt.timedelta(7 * i), d) for p, demand in series.items() for i, d in enumerate(demand)]
    draw.shuffle(rows)
    found = demand_level_shifts(spark.createDataFrame(rows, "product_id string, week_start date, demand long")).collect()
    for product, demand in series.items():
        own = sorted((r.week_start, r.n_weeks, r.level, r.change) for r in found if r.product_id == product)
        starts = tuple((week - MONDAY).days // 7 for week, *_ in own)
        assert starts == cheapest(demand), (product, demand)
        assert sum(n for _, n, *_ in own) == len(demand)
        before = None
        for start, (_, n, level, change) in zip(starts, own, strict=True):
            assert math.isclose(level, sum(demand[start : start + n]) / n)
            assert change is None if before is None else math.isclose(change, level - before, abs_tol=1e-9)
            before = level
