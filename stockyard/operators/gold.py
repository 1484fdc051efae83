"""Published dimensions and facts (gold).

The product star (``dim_product``, ``dim_date`` and the sales, purchasing and
stock facts) and the video/comment pair are built from silver with plain
projections; the video pair is never joined to products or sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.silver import COMMENT_COLUMNS, PRODUCT_COLUMNS, VIDEO_COLUMNS

CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def dim_product(silver: DataFrame) -> DataFrame:
    """Current product master: one row per product, inactive ones included."""
    return silver.select(*PRODUCT_COLUMNS)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included.

    ``day_of_week`` counts Sunday as 0; ``year`` is the calendar year while
    ``iso_week`` is the ISO week, so 2027-01-01 is year 2027, week 53.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        (F.dayofweek(d) - 1).cast("bigint").alias("day_of_week"),
        F.weekofyear(d).cast("bigint").alias("iso_week"),
    )


def net_revenue(qty="qty", unit_price="unit_price", discount_rate="discount_rate"):
    """qty x unit_price x (1 - discount), exact; a NULL discount counts as 0."""
    one_minus = F.lit(1) - F.coalesce(F.col(discount_rate), F.lit(0).cast("decimal(18,3)"))
    return (F.col(qty) * F.col(unit_price) * one_minus).cast("decimal(38,6)")


def total_cost(qty="qty_ordered", unit_cost="unit_cost"):
    """Ordered quantity x unit cost, exact (the received quantity does not enter)."""
    return (F.col(qty) * F.col(unit_cost)).cast("decimal(29,3)")


def fact_sales(silver: DataFrame) -> DataFrame:
    return silver.select(
        "sales_id",
        "product_id",
        "customer_id",
        "channel_id",
        "order_date",
        "qty",
        "unit_price",
        "discount_rate",
        "sale_currency",
        net_revenue().alias("net_revenue"),
    )


def fact_purchasing(silver: DataFrame) -> DataFrame:
    return silver.select(
        "po_line_id",
        "product_id",
        "supplier_id",
        "route_id",
        "order_date",
        "receipt_date",
        "qty_ordered",
        "qty_received",
        "unit_cost",
        total_cost().alias("total_cost"),
    )


def fact_daily_stock(silver: DataFrame) -> DataFrame:
    return silver.select(
        "product_id",
        F.col("stock_date").alias("date_day"),
        "on_hand_qty",
        "in_transit_qty",
        "reserved_qty",
    )


def fact_youtube_videos(silver: DataFrame) -> DataFrame:
    return silver.select(*VIDEO_COLUMNS)


def fact_youtube_comments(silver: DataFrame) -> DataFrame:
    return silver.select(*COMMENT_COLUMNS)
