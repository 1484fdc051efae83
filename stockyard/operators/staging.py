"""Typed projections of raw records (staging).

Every raw record version becomes one typed row; nothing is dropped. The payload
is parsed once per row with a fixed all-text schema (an extra key is ignored,
an absent key reads as NULL) and then cast. Strict casts fail the job on an
unconvertible value, even when a newer version would supersede the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.casts import currency_code, lenient_bigint, to_bool, to_date, to_dec3, to_int, to_utc_ntz
from stockyard.functions.nulls import missing_to_null
from stockyard.sources.feeds import CHARGE, DAILY_STOCK, PRODUCT, PURCHASING, RATE, SALES, SUPPLIER

VIDEO_PAYLOAD = (
    "video_id",
    "topic_id",
    "query",
    "channel_title",
    "title",
    "published_at",
    "view_count",
    "like_count",
    "comment_count",
)
COMMENT_PAYLOAD = ("comment_id", "video_id", "topic_id", "text", "like_count", "published_at")

LINEAGE = ("batch_id", "ingestion_timestamp", "record_timestamp")


def _text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def with_payload(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``p`` struct column holding the payload fields as text."""
    payload_type = bronze.schema["payload"].dataType
    if isinstance(payload_type, T.StringType):
        parsed = F.from_json("payload", _text_schema(columns))
    else:
        parsed = F.struct(*[F.col("payload").getField(c).cast("string").alias(c) for c in columns])
    return bronze.withColumn("p", parsed)


def _f(name: str) -> Column:
    """A payload field with missing-value tokens read as NULL."""
    return missing_to_null(F.col("p").getField(name))


def _lineage() -> list[Column]:
    return [F.col(c) for c in LINEAGE]


def stage_sales(bronze: DataFrame, with_logical_date: bool = False) -> DataFrame:
    """Typed sales versions; ``with_logical_date`` keeps the date whose slice a version belongs to."""
    df = with_payload(bronze, SALES.columns)
    dated = [F.col("partition_date").alias("logical_date")] if with_logical_date else []
    return df.select(
        F.col("source_record_id").alias("sales_id"),
        *_lineage(),
        _f("product_id").alias("product_id"),
        _f("customer_id").alias("customer_id"),
        _f("channel_id").alias("channel_id"),
        to_date(_f("order_date")).alias("order_date"),
        to_int(_f("qty")).alias("qty"),
        to_dec3(_f("unit_price")).alias("unit_price"),
        to_dec3(_f("discount_rate")).alias("discount_rate"),
        _f("sale_currency").alias("sale_currency"),
        *dated,
    )


def stage_product(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, PRODUCT.columns)
    return df.select(
        F.col("source_record_id").alias("product_id"),
        *_lineage(),
        _f("product_code").alias("product_code"),
        _f("product_name").alias("product_name"),
        _f("category").alias("category"),
        _f("uom").alias("uom"),
        to_bool(_f("is_active")).alias("is_active"),
        _f("pro_currency").alias("currency"),
        to_dec3(_f("base_price")).alias("base_price"),
        to_dec3(_f("base_cost")).alias("base_cost"),
        to_dec3(_f("holding_cost_rate")).alias("holding_cost_rate"),
    )


def stage_purchasing(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, PURCHASING.columns)
    return df.select(
        F.col("source_record_id").alias("po_line_id"),
        *_lineage(),
        _f("product_id").alias("product_id"),
        _f("supplier_id").alias("supplier_id"),
        _f("route_id").alias("route_id"),
        to_date(_f("order_date")).alias("order_date"),
        to_date(_f("receipt_date")).alias("receipt_date"),
        to_int(_f("qty_ordered")).alias("qty_ordered"),
        to_int(_f("qty_received")).alias("qty_received"),
        to_dec3(_f("unit_cost")).alias("unit_cost"),
        _f("purch_currency").alias("purch_currency"),
    )


def stage_daily_stock(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, DAILY_STOCK.columns)
    return df.select(
        F.col("source_record_id"),
        *_lineage(),
        _f("product_id").alias("product_id"),
        to_date(_f("date")).alias("stock_date"),
        to_int(_f("on_hand_qty")).alias("on_hand_qty"),
        to_int(_f("in_transit_qty")).alias("in_transit_qty"),
        to_int(_f("reserved_qty")).alias("reserved_qty"),
    )


def stage_suppliers(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, SUPPLIER.columns)
    return df.select(
        F.col("source_record_id").alias("supplier_id"),
        *_lineage(),
        _f("supplier_name").alias("supplier_name"),
        _f("region").alias("region"),
        to_int(_f("agreed_lead_days")).alias("agreed_lead_days"),
    )


def stage_charges(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, CHARGE.columns)
    return df.select(
        F.col("source_record_id").alias("charge_id"),
        *_lineage(),
        _f("po_line_id").alias("po_line_id"),
        F.lower(F.trim(_f("charge_type"))).alias("charge_type"),
        to_date(_f("charge_date")).alias("charge_date"),
        to_dec3(_f("amount")).alias("amount"),
        _f("charge_currency").alias("charge_currency"),
    )


def stage_rates(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, RATE.columns)
    return df.select(
        currency_code(_f("currency")).alias("currency"),
        *_lineage(),
        to_date(_f("rate_date")).alias("rate_date"),
        _f("rate").cast("decimal(18,4)").alias("rate"),
    )


def stage_youtube_videos(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, VIDEO_PAYLOAD)
    p = F.col("p")
    return df.select(
        F.col("source_record_id").alias("video_id"),
        *_lineage(),
        p.topic_id.alias("topic_id"),
        p.query.alias("search_query"),
        p.channel_title.alias("channel_title"),
        p.title.alias("video_title"),
        to_utc_ntz(p.published_at).alias("published_at"),
        lenient_bigint(p.view_count).alias("view_count"),
        lenient_bigint(p.like_count).alias("like_count"),
        lenient_bigint(p.comment_count).alias("comment_count"),
    )


def stage_youtube_comments(bronze: DataFrame) -> DataFrame:
    df = with_payload(bronze, COMMENT_PAYLOAD)
    p = F.col("p")
    return df.select(
        F.col("source_record_id").alias("comment_id"),
        *_lineage(),
        p.video_id.alias("video_id"),
        p.topic_id.alias("topic_id"),
        p.text.alias("comment_text"),
        lenient_bigint(p.like_count).alias("like_count"),
        to_utc_ntz(p.published_at).alias("published_at"),
    )
