"""What to reorder, and whether the books agree with the stock reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.marts.inventory import safety_stock_reorder_point
from stockyard.operators.terms import with_euro_rate

#: An order brings stock up to the reorder point and covers the mean demand of so many days.
COVER_DAYS = 28


def cheapest_suppliers(purchasing: DataFrame, rates: DataFrame) -> DataFrame:
    """Per product the supplier with the lowest mean price in euros, weighted by quantity; the smallest id on a tie."""
    lines = purchasing.where("supplier_id is not null and qty_ordered > 0 and unit_cost is not null")
    lines = with_euro_rate(lines, rates, "purch_currency", "order_date").where("euro_rate is not null")
    cost = F.col("unit_cost").cast("double") / F.col("euro_rate")
    prices = lines.groupBy("product_id", "supplier_id").agg(
        (F.sum(cost * F.col("qty_ordered")) / F.sum("qty_ordered")).alias("unit_cost_eur")
    )
    best = prices.groupBy("product_id").agg(F.min(F.struct("unit_cost_eur", "supplier_id")).alias("best"))
    return best.select("product_id", "best.supplier_id", "best.unit_cost_eur")


def replenishment_plan(stock: DataFrame, sales: DataFrame, purchasing: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Products below their reorder point, with the quantity to order and the cheapest supplier.

    ``purchasing`` are the published lines that lead times come from; ``orders``
    are all cleaned ones, which tell prices. Stock on its way counts, reserved stock doesn't.
    """
    def units(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    position = F.col("on_hand_qty") + units("in_transit_qty") - units("reserved_qty")
    latest = (
        stock.where("date_day is not null and on_hand_qty is not null")
        .groupBy("product_id")
        .agg(F.max(F.struct("date_day", position.alias("position")))["position"].alias("position"))
    )
    low = latest.join(safety_stock_reorder_point(sales, purchasing), "product_id").where("position < reorder_point")
    wanted = F.ceil(F.col("reorder_point") + COVER_DAYS * F.col("mean_daily") - F.col("position"))
    return (
        low.withColumn("order_qty", F.greatest(wanted, F.lit(1)).cast("bigint"))
        .join(cheapest_suppliers(orders, rates), "product_id", "left")
        .select(
            "product_id",
            "position",
            "reorder_point",
            "order_qty",
            "supplier_id",
            "unit_cost_eur",
            (F.col("order_qty") * F.col("unit_cost_eur")).alias("order_value_eur"),
        )
    )


def stock_reconciliation(stock: DataFrame, purchasing: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock report against the one before it and what was received and sold in between.

    Movements are summed per product and day first, so the windows hold a row
    per day. Running totals up to two reports differ by what moved between them.
    """
    def movements(lines: DataFrame, day: str, qty: str, name: str) -> DataFrame:
        dated = lines.where(F.col(day).isNotNull())
        return dated.groupBy("product_id", F.col(day).alias("date_day")).agg(F.sum(qty).alias(name))

    reports = stock.where("date_day is not null and on_hand_qty is not null").select("product_id", "date_day", "on_hand_qty")
    days = (
        reports.unionByName(movements(purchasing, "receipt_date", "qty_received", "received"), allowMissingColumns=True)
        .unionByName(movements(sales, "order_date", "qty", "sold"), allowMissingColumns=True)
    )
    by_day = Window.partitionBy("product_id").orderBy("date_day")
    for name in ("received", "sold"):  # the default frame takes in all rows of the day
        days = days.withColumn(name, F.coalesce(F.sum(name).over(by_day), F.lit(0)))
    reported = days.where("on_hand_qty is not null")
    before = F.lag(F.struct("date_day", "on_hand_qty", "received", "sold")).over(by_day)
    received, sold = (F.col(name) - F.col(f"before.{name}") for name in ("received", "sold"))
    return reported.withColumn("before", before).where("before is not null").select(
        "product_id",
        "date_day",
        F.col("before.date_day").alias("previous_day"),
        "on_hand_qty",
        received.alias("received_qty"),
        sold.alias("sold_qty"),
        (F.col("on_hand_qty").cast("bigint") - F.col("before.on_hand_qty") - received + sold).alias("unexplained_qty"),
    )
