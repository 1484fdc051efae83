"""A year of demand replayed under each product's reorder point."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An order covers this many days of mean demand.
ORDER_DAYS = 28

RESULT = (
    "product_id string, demand_qty long, lost_qty long, n_orders long, days_short long, avg_stock double, "
    "fill_rate double"
)


def replay(demand: np.ndarray, reorder_point: np.ndarray, order_size: np.ndarray, lead: np.ndarray) -> dict:
    """Replay all products (rows of ``demand``) day by day (columns).

    Each day due orders arrive, demand is served as far as stock reaches and
    the rest is lost; then one order is placed if stock and open orders
    together are not above the reorder point.
    """
    n, days = demand.shape
    stock = np.maximum(np.ceil(reorder_point), 0).astype(np.int64)
    due = np.zeros((n, days), np.int64)
    on_order, lost, orders, short, held = (np.zeros(n, np.int64) for _ in range(5))
    for day in range(days):
        stock += due[:, day]
        on_order -= due[:, day]
        missing = np.maximum(demand[:, day] - stock, 0)
        stock -= demand[:, day] - missing
        lost += missing
        short += missing > 0
        ordered = stock + on_order <= reorder_point
        orders += ordered
        on_order += np.where(ordered, order_size, 0)
        arriving = np.flatnonzero(ordered & (day + lead < days))
        due[arriving, day + lead[arriving]] += order_size[arriving]
        held += stock
    return {"lost_qty": lost, "n_orders": orders, "days_short": short, "avg_stock": held / days}


def reorder_policy_backtest(reorder_points: DataFrame, daily_demand: DataFrame, year: int = 2025) -> DataFrame:
    """Served and lost demand, orders and stock per product of ``reorder_points``.

    ``daily_demand`` has one row per product and day (product_id, day, qty). A
    product's year travels as one array, and a batch of products is replayed at
    once in numpy; products do not depend on each other.
    """
    first = dt.date(year, 1, 1)
    days = (dt.date(year + 1, 1, 1) - first).days
    sold = (
        daily_demand.where((F.year("day") == year) & (F.col("qty") > 0))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct(F.datediff("day", F.lit(first)).alias("at"), F.col("qty").cast("long").alias("qty"))).alias("sold"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = {name: batch.column(name) for name in batch.schema.names}
            demand = np.zeros((len(batch), days), np.int64)
            for row, sales in enumerate(given["sold"].to_pylist()):
                for sale in sales or ():
                    demand[row, sale["at"]] = sale["qty"]
            point, mean, lead = (
                given[c].to_numpy(zero_copy_only=False) for c in ("reorder_point", "mean_daily", "lead_days")
            )
            size = np.maximum(np.ceil(ORDER_DAYS * mean), 1).astype(np.int64)
            wait = np.maximum(np.floor(np.maximum(lead, 0) + 0.5), 1).astype(np.int64)
            result = replay(demand, point, size, wait)
            total = demand.sum(axis=1)
            served = (total - result["lost_qty"]) / np.maximum(total, 1)
            yield pa.record_batch(
                {"product_id": given["product_id"], "demand_qty": total}
                | result
                | {"fill_rate": pa.array(served, mask=total == 0)}
            )

    wanted = reorder_points.select("product_id", "reorder_point", "mean_daily", "lead_days")
    return wanted.join(sold, "product_id", "left").mapInArrow(run, RESULT)
