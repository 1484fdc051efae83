"""Latest version per business key (silver).

``latest_per_key`` keeps, for every key, the version with the greatest load
time; ties go to the row greater in the remaining columns (compared in order,
NULL lowest), so the winner never depends on row order or partitioning.

Planned as ``row_number() = 1`` over a key window: Catalyst turns it into a
``WindowGroupLimit`` on both sides of the single hash exchange, so a hot key
(for example one NULL key holding many rows) is cut to one row per map task
before it is shuffled.

Where a filter sits matters: a filter before ranking removes bad versions and
lets an older good one win; a filter after ranking drops the key when its
newest version is bad, with no fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.casts import is_blank

SALES_COLUMNS = (
    "sales_id",
    "product_id",
    "customer_id",
    "channel_id",
    "order_date",
    "qty",
    "unit_price",
    "discount_rate",
    "sale_currency",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_code",
    "product_name",
    "category",
    "uom",
    "is_active",
    "currency",
    "base_price",
    "base_cost",
    "holding_cost_rate",
)
PURCHASING_COLUMNS = (
    "po_line_id",
    "product_id",
    "supplier_id",
    "route_id",
    "order_date",
    "receipt_date",
    "qty_ordered",
    "qty_received",
    "unit_cost",
    "purch_currency",
)
STOCK_COLUMNS = ("product_id", "stock_date", "on_hand_qty", "in_transit_qty", "reserved_qty")
VIDEO_COLUMNS = (
    "video_id",
    "topic_id",
    "search_query",
    "channel_title",
    "video_title",
    "published_at",
    "view_count",
    "like_count",
    "comment_count",
)
COMMENT_COLUMNS = ("comment_id", "video_id", "topic_id", "comment_text", "like_count", "published_at")


def latest_order(tie_break: Sequence[str], time_col: str = "ingestion_timestamp") -> list:
    """Newest load first, then greater values first with NULL lowest."""
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str],
    time_col: str = "ingestion_timestamp",
) -> DataFrame:
    """One row per key: the newest version, ties broken on ``tie_break``."""
    w = Window.partitionBy(*keys).orderBy(*latest_order(tie_break, time_col))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def silver_sales(staged: DataFrame) -> DataFrame:
    latest = latest_per_key(staged, ["sales_id"], SALES_COLUMNS[1:])
    return latest.where(F.col("product_id").isNotNull()).select(*SALES_COLUMNS)


def silver_product(staged: DataFrame) -> DataFrame:
    valid = staged.where(F.col("product_id").isNotNull())
    return latest_per_key(valid, ["product_id"], PRODUCT_COLUMNS[1:]).select(*PRODUCT_COLUMNS)


def silver_purchasing(staged: DataFrame) -> DataFrame:
    latest = latest_per_key(staged, ["po_line_id"], PURCHASING_COLUMNS[1:])
    return latest.where(F.col("product_id").isNotNull()).select(*PURCHASING_COLUMNS)


def silver_daily_stock(staged: DataFrame) -> DataFrame:
    valid = staged.where(F.col("product_id").isNotNull())
    latest = latest_per_key(valid, ["product_id", "stock_date"], STOCK_COLUMNS[2:])
    return latest.select(*STOCK_COLUMNS)


def silver_youtube_videos(staged: DataFrame) -> DataFrame:
    valid = staged.where(F.col("video_id").isNotNull())
    return latest_per_key(valid, ["video_id"], VIDEO_COLUMNS[1:]).select(*VIDEO_COLUMNS)


def silver_youtube_comments(staged: DataFrame) -> DataFrame:
    valid = staged.where(F.col("comment_id").isNotNull())
    latest = latest_per_key(valid, ["comment_id"], COMMENT_COLUMNS[1:])
    text = F.col("comment_text")
    return latest.where(text.isNotNull() & ~is_blank(text)).select(*COMMENT_COLUMNS)
