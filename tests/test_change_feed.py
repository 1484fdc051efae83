"""The change feed and the reorder replay against plain Python, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stockyard.marts.history import sales_change_feed
from stockyard.marts.replay import reorder_policy_backtest
from stockyard.operators import gold, silver, staging
from stockyard.operators.landing import current_rows, feed_envelope
from stockyard.session import configure
from stockyard.sources.feeds import SALES


def _staged(feed):
    return staging.stage_sales(feed_envelope(feed, SALES, payload_as_json=False), with_logical_date=True)


def test_changes_turn_each_published_state_into_the_next(spark):
    configure(spark)

    def row(batch, date, hour, sale, product, qty):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
        return (batch, date, at, sale, product, "C", "CH", "2025-05-01", qty, "2.5", None, "EUR")

    feed = spark.createDataFrame(
        [
            row("a", "d1", 1, "s1", "p", "1"), row("a", "d1", 1, "s2", "p", "1"), row("a", "d1", 1, None, "p", "1"),
            row("a", "d1", 1, "s2", "p", "3"), row("a", "d1", 1, "s4", "p", "4"), row("a", "d1", 1, "s5", "p", "5"),
            row("b", "d2", 2, "s1", "p", "2"), row("b", "d2", 2, "s3", None, "2"), row("b", "d2", 2, "s4", "NA", "4"),
            row("c", "d2", 3, "s3", "p", "7"), row("c", "d2", 3, None, "p", "8"),
            row("d", "d1", 4, "s2", "p", "3"), row("d", "d1", 4, "s1", "p", None),
            row("e", "d2", 5, "s9", "p", "9"), row("e", "d3", 5, "s9", "p", "8"),
        ],
        SALES.schema,
    )
    changes = sales_change_feed(_staged(feed)).collect()
    assert len({(c.batch_id, c.sales_id) for c in changes}) == len(changes)
    state = {}
    for hour, batch in enumerate("abcde", 1):
        before = dict(state)
        for c in (c for c in changes if c.batch_id == batch):
            values = tuple(c)[4:]
            if c.change == "delete":
                assert set(values) == {None}
                del state[c.sales_id]
            else:
                assert (c.sales_id in before) == (c.change == "update")
                assert before.get(c.sales_id) != values
                state[c.sales_id] = values
        loaded = feed.where(F.col("ingested_at") <= dt.datetime(2026, 1, 1, hour))
        staged = staging.stage_sales(feed_envelope(current_rows(loaded), SALES, payload_as_json=False))
        expected = gold.fact_sales(silver.silver_sales(staged)).collect()
        assert state == {r.sales_id: tuple(r)[1:] for r in expected}, batch


def _replay(demand, point, mean, lead):
    stock, orders, lost, short, total, placed = max(math.ceil(point), 0), {}, 0, 0, 0, 0
    size, wait = max(math.ceil(28 * mean), 1), max(math.floor(max(lead, 0) + 0.5), 1)
    for day in range(365):
        stock += orders.pop(day, 0)
        missing = max(demand.get(day, 0) - stock, 0)
        stock -= demand.get(day, 0) - missing
        lost, short = lost + missing, short + (missing > 0)
        if stock + sum(orders.values()) <= point:
            orders[day + wait], placed = size, placed + 1
        total += stock
    asked = sum(demand.values())
    return asked, lost, placed, short, total / 365, (asked - lost) / asked if asked else None


def test_replay_equals_a_plain_loop(spark):
    products = {
        "steady": ({d: 3 for d in range(365)}, 20.2, 3.0, 6.5),
        "bursts": ({d: 40 for d in range(5, 365, 30)}, 12.0, 1.3, 400.0),
        "returns": ({}, -1.0, -0.1, -3.0),
        "none": ({}, 0.0, 0.0, 2.0),
    }
    points = spark.createDataFrame(
        [(k, v[1], v[2], v[3]) for k, v in products.items()],
        "product_id string, reorder_point double, mean_daily double, lead_days double",
    )
    first = dt.date(2025, 1, 1)
    sold = [(k, first + dt.timedelta(d), q) for k, v in products.items() for d, q in v[0].items()]
    sold += [("returns", first, -5), ("none", dt.date(2024, 12, 31), 9)]
    daily = spark.createDataFrame(sold, "product_id string, day date, qty long")
    got = {r.product_id: tuple(r)[1:] for r in reorder_policy_backtest(points, daily).collect()}
    assert got == {k: _replay(*v) for k, v in products.items()}
