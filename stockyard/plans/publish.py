"""Jobs that land, clean and publish the delivered tables.

Each job takes a session and the folder holding the delivered tables and
returns a DataFrame. Jobs whose purpose is to write (landing, cleaning,
publishing) write into a fresh warehouse under the cluster's shared folder and
return the table read back from storage; staging and the market flattening
steps are views and return lazy plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans import published
from stockyard.plans.inputs import Inputs
from stockyard.plans.layers import Layers
from stockyard.plans.warehouse import Warehouse
from stockyard.session import configure, new_work_dir
from stockyard.sources import responses
from stockyard.sources.feeds import DAILY_STOCK, PRODUCT, PURCHASING, SALES, FeedSpec, read_feed


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, new_work_dir(spark, name))


def _landed(spark: SparkSession, tables_dir: str, spec: FeedSpec, name: str) -> Warehouse:
    wh = fresh_warehouse(spark, name)
    wh.land(read_feed(spark, tables_dir, spec), spec)
    return wh


def _market_landed(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    wh = fresh_warehouse(spark, name)
    wh.land_market(
        responses.read_topics(spark, tables_dir),
        responses.read_search(spark, tables_dir),
        responses.read_videos(spark, tables_dir),
        responses.read_comments(spark, tables_dir),
    )
    return wh


# landing
def land_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales delivery landed into the raw table, one slice per logical date."""
    return _landed(spark, tables_dir, SALES, "land_sales").bronze("sales")


def land_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product delivery landed into the raw table."""
    return _landed(spark, tables_dir, PRODUCT, "land_product").bronze("product")


def land_purchasing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchasing delivery landed into the raw table."""
    return _landed(spark, tables_dir, PURCHASING, "land_purchasing").bronze("purchasing")


def land_stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily-stock delivery landed, keyed by product and date."""
    return _landed(spark, tables_dir, DAILY_STOCK, "land_stock").bronze("daily_stock")


def land_market_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw video records of each logical date's current market run."""
    return _market_landed(spark, tables_dir, "land_market").bronze("youtube_videos")


def land_market_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comment records of each logical date's current market run."""
    return _market_landed(spark, tables_dir, "land_market").bronze("youtube_comments")


# staging (views)
def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_sales


def stage_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_product


def stage_purchasing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_purchasing


def stage_daily_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_daily_stock


def stage_youtube_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_youtube_videos


def stage_youtube_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).stage_youtube_comments


# market flattening (views)
def topic_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).search_hits


def first_topic_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).attributed


def flatten_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).video_details.drop("logical_date")


def flatten_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers(spark, tables_dir).comment_threads.drop("logical_date")


# cleaned tables (written)
def _silver(spark: SparkSession, tables_dir: str, spec: FeedSpec, name: str) -> DataFrame:
    wh = _landed(spark, tables_dir, spec, name)
    return wh.rebuild_silver([name])[name]


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, SALES, "silver_sales")


def silver_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, PRODUCT, "silver_product")


def silver_purchasing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, PURCHASING, "silver_purchasing")


def silver_daily_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, DAILY_STOCK, "silver_daily_stock")


def silver_youtube_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _market_landed(spark, tables_dir, "silver_youtube_videos")
    return wh.rebuild_silver(["silver_youtube_videos"])["silver_youtube_videos"]


def silver_youtube_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _market_landed(spark, tables_dir, "silver_youtube_comments")
    return wh.rebuild_silver(["silver_youtube_comments"])["silver_youtube_comments"]


# published tables (written)
def _publish(wh: Warehouse, silver_name: str, gold_name: str) -> DataFrame:
    cleaned = wh.rebuild_silver([silver_name])
    return wh.rebuild_gold(cleaned, [gold_name])[gold_name]


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sales lines with net revenue."""
    return _publish(_landed(spark, tables_dir, SALES, "fact_sales"), "silver_sales", "fact_sales")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published current product master."""
    return _publish(_landed(spark, tables_dir, PRODUCT, "dim_product"), "silver_product", "dim_product")


def fact_purchasing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published purchase lines with total cost."""
    return _publish(_landed(spark, tables_dir, PURCHASING, "fact_purchasing"), "silver_purchasing", "fact_purchasing")


def fact_daily_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published stock position per product and day."""
    return _publish(
        _landed(spark, tables_dir, DAILY_STOCK, "fact_daily_stock"), "silver_daily_stock", "fact_daily_stock"
    )


def fact_youtube_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published videos with their latest statistics."""
    wh = _market_landed(spark, tables_dir, "fact_youtube_videos")
    return _publish(wh, "silver_youtube_videos", "fact_youtube_videos")


def fact_youtube_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published non-blank comments with their latest like counts."""
    wh = _market_landed(spark, tables_dir, "fact_youtube_comments")
    return _publish(wh, "silver_youtube_comments", "fact_youtube_comments")


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published supplier master with agreed lead times."""
    return published.publish_suppliers(fresh_warehouse(spark, "dim_supplier"), Inputs(spark, tables_dir))


def dim_exchange_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published euro rates with the period in which each holds."""
    return published.publish_rates(fresh_warehouse(spark, "dim_exchange_rate"), Inputs(spark, tables_dir))


def fact_purchase_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published freight and duty charges with their value in euros."""
    return published.publish_charges(fresh_warehouse(spark, "fact_purchase_charges"), Inputs(spark, tables_dir))
