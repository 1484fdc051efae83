"""Every warehouse layer derived from the delivered tables, as one lazy plan.

``Layers`` answers "what would the raw, staged, cleaned and published tables
hold after loading everything in this folder" without writing anything: each
property is a DataFrame whose plan starts at the delivered tables, so Catalyst
prunes columns and pushes filters all the way to the Parquet scans. Staging
views, market flattening and version-history reports use these plans; reports
over the published tables read them from a written warehouse instead
(``stockyard.plans.published`` or ``Warehouse.published``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import gold, market, silver, staging
from stockyard.operators.landing import landed_feed
from stockyard.session import configure
from stockyard.sources import responses
from stockyard.sources.feeds import DAILY_STOCK, PRODUCT, PURCHASING, SALES, FeedSpec, read_feed


class Layers:
    """Lazy raw → staged → cleaned → published layers over one folder of delivered tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    # delivered inputs
    def feed(self, spec: FeedSpec) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, spec)

    @cached_property
    def topics(self) -> DataFrame:
        return responses.read_topics(self.spark, self.tables_dir)

    @cached_property
    def search(self) -> DataFrame:
        return responses.read_search(self.spark, self.tables_dir)

    @cached_property
    def video_responses(self) -> DataFrame:
        return responses.read_videos(self.spark, self.tables_dir)

    @cached_property
    def comment_responses(self) -> DataFrame:
        return responses.read_comments(self.spark, self.tables_dir)

    # raw layer (what landing keeps)
    def bronze(self, spec: FeedSpec) -> DataFrame:
        return landed_feed(self.feed(spec), spec, payload_as_json=False)

    @cached_property
    def search_hits(self) -> DataFrame:
        return market.topic_search_hits(self.topics, self.search)

    @cached_property
    def attributed(self) -> DataFrame:
        return market.first_topic_wins(self.search_hits)

    @cached_property
    def video_details(self) -> DataFrame:
        return market.flatten_video_details(self.attributed, self.video_responses, self.topics)

    @cached_property
    def comment_threads(self) -> DataFrame:
        return market.flatten_comment_threads(self.video_details, self.comment_responses)

    @cached_property
    def kept_runs(self) -> list[market.MarketRun]:
        return market.latest_runs(market.market_runs(self.search))

    @cached_property
    def kept_runs_frame(self) -> DataFrame:
        return market.runs_frame(self.spark, self.kept_runs)

    @cached_property
    def bronze_youtube_videos(self) -> DataFrame:
        return market.video_records(self.video_details, self.kept_runs_frame, payload_as_json=False)

    @cached_property
    def bronze_youtube_comments(self) -> DataFrame:
        return market.comment_records(self.comment_threads, self.kept_runs_frame, payload_as_json=False)

    # staged
    @cached_property
    def stage_sales(self) -> DataFrame:
        return staging.stage_sales(self.bronze(SALES))

    @cached_property
    def stage_product(self) -> DataFrame:
        return staging.stage_product(self.bronze(PRODUCT))

    @cached_property
    def stage_purchasing(self) -> DataFrame:
        return staging.stage_purchasing(self.bronze(PURCHASING))

    @cached_property
    def stage_daily_stock(self) -> DataFrame:
        return staging.stage_daily_stock(self.bronze(DAILY_STOCK))

    @cached_property
    def stage_youtube_videos(self) -> DataFrame:
        return staging.stage_youtube_videos(self.bronze_youtube_videos)

    @cached_property
    def stage_youtube_comments(self) -> DataFrame:
        return staging.stage_youtube_comments(self.bronze_youtube_comments)

    # cleaned
    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.stage_sales)

    @cached_property
    def silver_product(self) -> DataFrame:
        return silver.silver_product(self.stage_product)

    @cached_property
    def silver_purchasing(self) -> DataFrame:
        return silver.silver_purchasing(self.stage_purchasing)

    @cached_property
    def silver_daily_stock(self) -> DataFrame:
        return silver.silver_daily_stock(self.stage_daily_stock)

    @cached_property
    def silver_youtube_videos(self) -> DataFrame:
        return silver.silver_youtube_videos(self.stage_youtube_videos)

    @cached_property
    def silver_youtube_comments(self) -> DataFrame:
        return silver.silver_youtube_comments(self.stage_youtube_comments)

    # published
    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_product)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_sales)

    @cached_property
    def fact_purchasing(self) -> DataFrame:
        return gold.fact_purchasing(self.silver_purchasing)

    @cached_property
    def fact_daily_stock(self) -> DataFrame:
        return gold.fact_daily_stock(self.silver_daily_stock)

    @cached_property
    def fact_youtube_videos(self) -> DataFrame:
        return gold.fact_youtube_videos(self.silver_youtube_videos)

    @cached_property
    def fact_youtube_comments(self) -> DataFrame:
        return gold.fact_youtube_comments(self.silver_youtube_comments)

    def published(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in PUBLISHED_TABLES}


PUBLISHED_TABLES = (
    "dim_product",
    "dim_date",
    "fact_sales",
    "fact_purchasing",
    "fact_daily_stock",
    "fact_youtube_videos",
    "fact_youtube_comments",
)
