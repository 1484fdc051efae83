"""Inventory reports over the published stock, sales and purchasing facts.

Stock is one row per (product, day), so per-product windows hold at most one
row per calendar day of history. Sales are reduced to one row per
(product, day) before they meet the stock series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_SERVICE_95 = 1.65  # one-sided normal quantile for a 95 % service level


def negative_stock_spells(stock: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with negative on-hand stock per product.

    Gaps and islands: among a product's negative days, consecutive dates share
    ``date - row_number``; a missing or non-negative day breaks the run.
    """
    neg = stock.where(F.col("date_day").isNotNull() & (F.col("on_hand_qty") < 0))
    w = Window.partitionBy("product_id").orderBy("date_day")
    islands = neg.withColumn("_grp", F.date_sub(F.col("date_day"), F.row_number().over(w).cast("int")))
    spells = islands.groupBy("product_id", "_grp").agg(
        F.min("date_day").alias("start_day"),
        F.max("date_day").alias("end_day"),
        F.min("on_hand_qty").alias("min_on_hand"),
    )
    return spells.select(
        "product_id",
        "start_day",
        "end_day",
        (F.datediff("end_day", "start_day") + 1).cast("int").alias("n_days"),
        F.col("min_on_hand").cast("int"),
    )


def stock_series_gap_fill(stock: DataFrame) -> DataFrame:
    """Every day between a product's first and last report; missing days carry the last report.

    The report is carried as one struct, so a reported NULL quantity stays
    NULL on the following filled days instead of reaching further back.
    """
    reported = stock.where(F.col("date_day").isNotNull()).select(
        "product_id",
        "date_day",
        F.struct("on_hand_qty", "in_transit_qty", "reserved_qty").alias("q"),
    )
    spans = reported.groupBy("product_id").agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi"))
    days = spans.select("product_id", F.explode(F.sequence("lo", "hi")).alias("date_day"))
    joined = days.join(reported, ["product_id", "date_day"], "left")
    w = Window.partitionBy("product_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    carried = joined.select(
        "product_id",
        "date_day",
        F.last("q", ignorenulls=True).over(w).alias("c"),
        F.col("q").isNull().alias("filled"),
    )
    return carried.select(
        "product_id",
        "date_day",
        F.col("c.on_hand_qty").alias("on_hand_qty"),
        F.col("c.in_transit_qty").alias("in_transit_qty"),
        F.col("c.reserved_qty").alias("reserved_qty"),
        "filled",
    )


def daily_sales_qty(sales: DataFrame) -> DataFrame:
    """Sold quantity per product and order day (NULL dates and quantities skipped)."""
    return (
        sales.where(F.col("order_date").isNotNull() & F.col("qty").isNotNull())
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.sum("qty").alias("qty"))
    )


def days_of_supply(stock: DataFrame, sales: DataFrame, window_days: int = 28) -> DataFrame:
    """On-hand stock over the trailing ``window_days`` average daily sales, per product and day."""
    stock_days = stock.where(F.col("date_day").isNotNull()).select(
        "product_id", F.col("date_day").alias("day"), "on_hand_qty", F.lit(True).alias("_is_stock")
    )
    sold = daily_sales_qty(sales)
    both = stock_days.join(sold, ["product_id", "day"], "full")
    w = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(-(window_days - 1), 0)
    avg = (F.coalesce(F.sum("qty").over(w), F.lit(0)).cast("double") / float(window_days)).alias("avg_daily_qty")
    rolled = both.select("product_id", "day", "on_hand_qty", "_is_stock", avg).where(F.col("_is_stock"))
    dos = F.when((F.col("avg_daily_qty") > 0) & F.col("on_hand_qty").isNotNull(),
                 F.col("on_hand_qty").cast("double") / F.col("avg_daily_qty"))
    return rolled.select(
        "product_id", F.col("day").alias("date_day"), "on_hand_qty", "avg_daily_qty", dos.alias("days_of_supply")
    )


def holding_cost_by_category_month(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Holding cost per category, month and currency: max(on hand, 0) x price x annual rate / 365."""
    joined = stock.where(F.col("date_day").isNotNull()).join(
        products.select("product_id", "category", "currency", "base_price", "holding_cost_rate"), "product_id", "inner"
    )
    daily = (
        # greatest() skips NULL, but an unreported stock has no cost rather than none.
        F.when(F.col("on_hand_qty").isNotNull(), F.greatest(F.col("on_hand_qty"), F.lit(0))).cast("double")
        * F.col("base_price").cast("double")
        * F.col("holding_cost_rate").cast("double")
        / 365.0
    )
    return joined.groupBy("category", F.trunc("date_day", "month").alias("month"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("stock_days"),
        F.sum(daily).cast("double").alias("holding_cost"),
    )


def inbound_outbound_balance(purchasing: DataFrame, sales: DataFrame) -> DataFrame:
    """Received against sold quantity per product and month."""
    inbound = (
        purchasing.where(F.col("receipt_date").isNotNull() & F.col("qty_received").isNotNull())
        .groupBy("product_id", F.trunc("receipt_date", "month").alias("month"))
        .agg(F.sum("qty_received").cast("bigint").alias("qty_in"))
    )
    outbound = (
        sales.where(F.col("order_date").isNotNull() & F.col("qty").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("qty").cast("bigint").alias("qty_out"))
    )
    both = inbound.join(outbound, ["product_id", "month"], "full")
    qin = F.coalesce("qty_in", F.lit(0)).cast("bigint")
    qout = F.coalesce("qty_out", F.lit(0)).cast("bigint")
    return both.select("product_id", "month", qin.alias("qty_in"), qout.alias("qty_out"), (qin - qout).alias("net_flow"))


def safety_stock_reorder_point(
    sales: DataFrame,
    purchasing: DataFrame,
    year: int = 2025,
    z: float = Z_SERVICE_95,
) -> DataFrame:
    """Safety stock and reorder point from daily demand variability and mean lead time.

    Demand statistics cover every day of ``year`` with days without sales as
    zero; they are computed from per-day sums without materialising the zero
    days (mean = S1/D, population variance = (S2 - S1^2/D)/D).
    """
    n_days = (dt.date(year, 12, 31) - dt.date(year, 1, 1)).days + 1
    products = sales.select("product_id").distinct()
    in_year = sales.where(F.year("order_date") == year)
    daily = daily_sales_qty(in_year)
    moments = daily.groupBy("product_id").agg(
        F.sum(F.col("qty").cast("double")).alias("s1"),
        F.sum(F.col("qty").cast("double") * F.col("qty").cast("double")).alias("s2"),
    )
    demand = products.join(moments, "product_id", "left").select(
        "product_id",
        F.coalesce("s1", F.lit(0.0)).alias("s1"),
        F.coalesce("s2", F.lit(0.0)).alias("s2"),
    )
    mean = F.col("s1") / n_days
    var = (F.col("s2") - F.col("s1") * F.col("s1") / n_days) / n_days
    demand = demand.select("product_id", mean.alias("mean_daily"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd_daily"))
    lead = (
        purchasing.where(F.col("receipt_date").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id")
        .agg(F.avg(F.datediff("receipt_date", "order_date").cast("double")).alias("lead_days"))
    )
    both = demand.join(lead, "product_id", "inner")
    lead_pos = F.greatest(F.col("lead_days"), F.lit(0.0))
    safety = F.lit(z) * F.col("sd_daily") * F.sqrt(lead_pos)
    return both.select(
        "product_id",
        "mean_daily",
        "sd_daily",
        "lead_days",
        safety.alias("safety_stock"),
        (F.col("mean_daily") * lead_pos + safety).alias("reorder_point"),
    )


def stockout_days(stock: DataFrame, sales: DataFrame, window_days: int = 7) -> DataFrame:
    """Days a product had no stock on hand while it sold in the trailing ``window_days`` days.

    Such days point at lost sales or late replenishment. Sales are reduced to
    one row per product and day before they meet the stock series; the
    trailing sum is a range window over those daily rows.
    """
    stock_days = stock.where(F.col("date_day").isNotNull()).select(
        "product_id", F.col("date_day").alias("day"), "on_hand_qty", F.lit(True).alias("_is_stock")
    )
    sold = daily_sales_qty(sales).withColumn("_lines", F.lit(1))
    both = stock_days.join(sold, ["product_id", "day"], "full")
    w = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(-(window_days - 1), 0)
    rolled = both.select(
        "product_id",
        "day",
        "on_hand_qty",
        "_is_stock",
        F.sum("qty").over(w).cast("bigint").alias("qty_recent"),
        F.sum("_lines").over(w).cast("bigint").alias("sale_days_recent"),
    )
    return rolled.where(F.col("_is_stock") & (F.col("on_hand_qty") <= 0) & (F.col("qty_recent") > 0)).select(
        "product_id", F.col("day").alias("date_day"), "on_hand_qty", "qty_recent", "sale_days_recent"
    )


def stock_turnover_by_category(stock: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly cost of goods sold over average inventory value, per category and product currency.

    Both sides are valued at base cost, in the product's own currency: cost of
    goods sold is sold quantity x base cost (returns reduce it), inventory
    value is the mean over reported days of max(on hand, 0) x base cost.
    """
    cost = products.select("product_id", "category", "currency", "base_cost").where(F.col("base_cost").isNotNull())
    sold = (
        sales.where(F.col("order_date").isNotNull() & F.col("qty").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("qty").alias("qty"))
        .join(cost, "product_id", "inner")
        .groupBy("category", "currency", "month")
        .agg(F.sum((F.col("qty").cast("decimal(20,0)") * F.col("base_cost"))).cast("decimal(38,3)").alias("cogs"))
    )
    held = (
        stock.where(F.col("date_day").isNotNull() & F.col("on_hand_qty").isNotNull())
        .join(cost, "product_id", "inner")
        .select(
            "category",
            "currency",
            F.trunc("date_day", "month").alias("month"),
            "date_day",
            (F.greatest(F.col("on_hand_qty"), F.lit(0)).cast("decimal(20,0)") * F.col("base_cost")).alias("value"),
        )
        .groupBy("category", "currency", "month", "date_day")
        .agg(F.sum("value").alias("value"))
        .groupBy("category", "currency", "month")
        .agg(F.avg(F.col("value").cast("double")).alias("avg_inventory_value"), F.count(F.lit(1)).alias("stock_days"))
    )
    # Grouped rather than joined, so that a missing category or currency meets itself.
    both = held.unionByName(sold, allowMissingColumns=True).groupBy("category", "currency", "month")
    both = both.agg(*[F.max(c).alias(c) for c in ("cogs", "avg_inventory_value", "stock_days")])
    turnover = F.when(
        F.col("avg_inventory_value") > 0, F.col("cogs").cast("double") / F.col("avg_inventory_value")
    )
    return both.select(
        "category",
        "currency",
        "month",
        F.coalesce("cogs", F.lit(0).cast("decimal(38,3)")).cast("decimal(38,3)").alias("cogs"),
        "avg_inventory_value",
        F.coalesce("stock_days", F.lit(0)).cast("bigint").alias("stock_days"),
        turnover.alias("turnover"),
    )


def reorder_alerts(stock: DataFrame, sales: DataFrame, purchasing: DataFrame) -> DataFrame:
    """Products whose stock on their latest reported day is below the reorder point.

    The latest report per product is one aggregate (the greatest (day, stock)
    pair), joined to the safety-stock figures; ``shortfall`` is the reorder
    point minus stock on hand, ``days_of_supply`` the stock over mean daily demand.
    """
    latest = (
        stock.where(F.col("date_day").isNotNull() & F.col("on_hand_qty").isNotNull())
        .groupBy("product_id")
        .agg(F.max(F.struct("date_day", "on_hand_qty")).alias("r"))
        .select("product_id", F.col("r.date_day").alias("last_day"), F.col("r.on_hand_qty").alias("on_hand_qty"))
    )
    policy = safety_stock_reorder_point(sales, purchasing)
    both = latest.join(policy, "product_id", "inner")
    supply = F.when(F.col("mean_daily") > 0, F.col("on_hand_qty").cast("double") / F.col("mean_daily"))
    return both.where(F.col("on_hand_qty") < F.col("reorder_point")).select(
        "product_id",
        "last_day",
        "on_hand_qty",
        "safety_stock",
        "reorder_point",
        (F.col("reorder_point") - F.col("on_hand_qty")).alias("shortfall"),
        supply.alias("days_of_supply"),
    )
