"""Costs at the time of sale, open orders, drift and sessions against plain Python, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.marts.drift import delivery_drift, delivery_summaries
from stockyard.marts.survival import receipt_time_survival
from stockyard.operators.asof import with_last_known
from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import SALES

DAY = dt.date(2025, 1, 1)


def test_last_known_value_carries_over_days_without_one(spark):
    draw = random.Random(2)
    facts = {(k, DAY + dt.timedelta(draw.randrange(60))): draw.randrange(100) for k in "abc" for _ in range(8)}
    asked = [(i, draw.choice(["a", "a", "a", "b", "d", None]), DAY + dt.timedelta(draw.randrange(70))) for i in range(400)]
    asked.append((400, "a", None))
    df = spark.createDataFrame(asked, "id int, key string, day date")
    known = spark.createDataFrame([(k, d, v) for (k, d), v in facts.items()], "key string, day date, v int")
    known = known.select("key", "day", F.struct("v", F.col("day").alias("since")).alias("last"))
    found = {r.id: r.last and tuple(r.last) for r in with_last_known(df, known, "key", "day", "last").collect()}
    assert len(found) == len(asked)
    for i, key, day in asked:
        before = [(d, v) for (k, d), v in facts.items() if k == key and day and d <= day]
        assert found[i] == (max(before)[::-1] if before else None)


def test_open_orders_keep_the_curve_up(spark):
    def line(route, ordered, received):
        return (route, DAY + dt.timedelta(ordered), None if received is None else DAY + dt.timedelta(received))

    # Route a: received after 2, 2 and 5 days; one open since day 7 (3 days until day 10), one since day 0.
    rows = [line("a", 0, 2), line("a", 3, 5), line("a", 5, 10), line("a", 7, None), line("a", 0, None)]
    rows += [line(None, 4, 3), line("open", 1, None), ("a", None, DAY)]
    found = receipt_time_survival(spark.createDataFrame(rows, "route_id string, order_date date, receipt_date date"))
    curve = {(r.route_id, r.days): (r.n_received, r.n_at_risk, round(r.share_open, 9)) for r in found.collect()}
    assert curve == {("a", 2): (2, 5, 0.6), ("a", 5): (1, 2, 0.3), (None, -1): (1, 1, 0.0)}


def test_drift_is_close_to_the_exact_distance(spark):
    configure(spark)
    draw = np.random.default_rng(1)
    prices = {"a": draw.normal(10, 2, 4000), "b": draw.normal(10, 2, 3000), "c": draw.normal(12, 2, 3000), "d": []}
    rows = []
    for hour, (batch, values) in enumerate(prices.items()):
        at = dt.datetime(2026, 1, 1, hour)
        rows += [(batch, "d", at, "s", "p", "c", "ch", "2025-01-01", "NA", f"{v:.3f}", None, "EUR") for v in values]
    rows.append(("d", "d", dt.datetime(2026, 1, 1, 9), "s", "p", "c", "ch", None, "1", "NA", None, "EUR"))
    path = new_work_dir(spark, "summaries")
    for batch in "abcd":  # each delivery is read once, when it arrives
        feed = spark.createDataFrame([r for r in rows if r[0] == batch], SALES.schema)
        delivery_summaries(feed, SALES.table).write.mode("append").parquet(path)
    found = {(r.batch_id, r.column_name): r for r in delivery_drift(spark.read.parquet(path)).collect()}
    assert len(found) == 16
    for batch, earlier in (("b", "a"), ("c", "ab")):
        x, y = np.round(prices[batch], 3), np.round(np.concatenate([prices[e] for e in earlier]), 3)
        every = np.concatenate((x, y))
        exact = max(abs((x <= v).mean() - (y <= v).mean()) for v in every)
        r = found[batch, "unit_price"]
        assert (r.n_values, r.n_before, r.missing_share) == (len(x), len(y), 0)
        assert abs(r.distance - exact) <= 0.01
        assert r.drifted == (batch == "c")
    for key in (("a", "unit_price"), ("d", "unit_price"), ("b", "qty"), ("d", "qty")):
        assert found[key].distance is None and found[key].drifted is None
    assert found["b", "order_date"].distance == 0


def plain_sessions(rows):
    events, found = defaultdict(list), set()
    for event, ts, user, kind in rows:
        if ts and user is not None:
            events[user].append((ts, event, kind))
    for user, seen in events.items():
        groups = []
        for e in sorted(seen, key=lambda e: e[:2]):
            if not groups or e[0] - groups[-1][-1][0] > dt.timedelta(minutes=30):
                groups.append([])
            groups[-1].append(e)
        found |= {
            (user, g[0][0], g[-1][0], len({e[1] for e in g}), len({e[1] for e in g if e[2] == "purchase"})) for g in groups
        }
    return found
