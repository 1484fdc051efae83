"""The CSV-style feeds: what they hold and how to read them.

``FEEDS`` are the four operational feeds of the daily refresh. Supplier terms,
purchase charges and exchange rates come with less urgency and are published
by jobs of their own.

A feed table carries three delivery columns (``batch_id``, ``logical_date``,
``ingested_at``) in front of the feed's own text columns. One delivery is all
rows sharing those three values; a later delivery of the same logical date
replaces the earlier one when landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DELIVERY_COLUMNS = ("batch_id", "logical_date", "ingested_at")


@dataclass(frozen=True)
class FeedSpec:
    """One feed: its raw-table name, text columns, record key and business time."""

    source_name: str
    table: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    business_time: str | None = None

    @property
    def schema(self) -> T.StructType:
        """Explicit read schema: delivery columns, then every feed column as text."""
        fields = [
            T.StructField("batch_id", T.StringType()),
            T.StructField("logical_date", T.StringType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
        ]
        fields += [T.StructField(c, T.StringType()) for c in self.columns]
        return T.StructType(fields)

    @property
    def text_schema(self) -> T.StructType:
        """The feed's own columns, all text (also the payload schema)."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


PRODUCT = FeedSpec(
    source_name="product",
    table="product_feed",
    columns=(
        "product_id",
        "product_code",
        "product_name",
        "category",
        "uom",
        "is_active",
        "pro_currency",
        "base_price",
        "base_cost",
        "holding_cost_rate",
    ),
    key=("product_id",),
)

PURCHASING = FeedSpec(
    source_name="purchasing",
    table="purchasing_feed",
    columns=(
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
    ),
    key=("po_line_id",),
    business_time="order_date",
)

SALES = FeedSpec(
    source_name="sales",
    table="sales_feed",
    columns=(
        "sales_id",
        "product_id",
        "customer_id",
        "channel_id",
        "order_date",
        "qty",
        "unit_price",
        "discount_rate",
        "sale_currency",
    ),
    key=("sales_id",),
    business_time="order_date",
)

DAILY_STOCK = FeedSpec(
    source_name="daily_stock",
    table="stock_feed",
    columns=("product_id", "date", "on_hand_qty", "in_transit_qty", "reserved_qty"),
    key=("product_id", "date"),
    business_time="date",
)

SUPPLIER = FeedSpec(
    source_name="supplier",
    table="supplier_feed",
    columns=("supplier_id", "supplier_name", "region", "agreed_lead_days"),
    key=("supplier_id",),
)

CHARGE = FeedSpec(
    source_name="purchase_charge",
    table="charge_feed",
    columns=("charge_id", "po_line_id", "charge_type", "charge_date", "amount", "charge_currency"),
    key=("charge_id",),
    business_time="charge_date",
)

RATE = FeedSpec(
    source_name="exchange_rate",
    table="rate_feed",
    columns=("currency", "rate_date", "rate"),
    key=("currency", "rate_date"),
    business_time="rate_date",
)

FEEDS = {spec.source_name: spec for spec in (PRODUCT, PURCHASING, SALES, DAILY_STOCK)}


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Every delivery of a feed, read with its fixed all-text schema (no inference)."""
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, spec.table))
