"""Report jobs: each takes a session and the folder of delivered tables.

Reports over published tables read them from the warehouse written once per
snapshot of the folder (``stockyard.plans.published``), so they scan written
Parquet with pruned columns instead of re-running the cleaning shuffle.
Reports over every landed version (history, search hits) use the lazy
``Layers`` plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockyard.marts import (
    approx,
    baskets,
    costing,
    demand,
    drift,
    euros,
    forecast,
    history,
    inventory,
    levels,
    market,
    names,
    payloads,
    replay,
    replenishment,
    sales,
    sentiment,
    survival,
)
from stockyard.operators import staging
from stockyard.operators.landing import feed_envelope
from stockyard.plans.layers import Layers
from stockyard.plans.published import published_tables
from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import CHARGE, FEEDS, RATE, SALES, SUPPLIER, read_feed


# inventory
def negative_stock_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.negative_stock_spells(published_tables(spark, tables_dir)["fact_daily_stock"])


def stock_series_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_series_gap_fill(published_tables(spark, tables_dir)["fact_daily_stock"])


def days_of_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.days_of_supply(pub["fact_daily_stock"], pub["fact_sales"])


def holding_cost_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.holding_cost_by_category_month(pub["fact_daily_stock"], pub["dim_product"])


def inbound_outbound_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.inbound_outbound_balance(pub["fact_purchasing"], pub["fact_sales"])


def safety_stock_reorder_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.safety_stock_reorder_point(pub["fact_sales"], pub["fact_purchasing"])


def reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.reorder_alerts(pub["fact_daily_stock"], pub["fact_sales"], pub["fact_purchasing"])


def reorder_policy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    points = inventory.safety_stock_reorder_point(pub["fact_sales"], pub["fact_purchasing"])
    return replay.reorder_policy_backtest(points, inventory.daily_sales_qty(pub["fact_sales"]))


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return replenishment.replenishment_plan(
        pub["fact_daily_stock"], pub["fact_sales"], pub["fact_purchasing"], pub["silver_purchasing"], pub["dim_exchange_rate"]
    )


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return replenishment.stock_reconciliation(pub["fact_daily_stock"], pub["silver_purchasing"], pub["fact_sales"])


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.stockout_days(pub["fact_daily_stock"], pub["fact_sales"])


def stock_turnover_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return inventory.stock_turnover_by_category(pub["fact_daily_stock"], pub["fact_sales"], pub["dim_product"])


# sales and purchasing
def monthly_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_revenue_by_product(published_tables(spark, tables_dir)["fact_sales"])


def category_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return sales.category_revenue_by_currency(pub["fact_sales"], pub["dim_product"])


def channel_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.channel_mix_monthly(published_tables(spark, tables_dir)["fact_sales"])


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_purchase_summary(published_tables(spark, tables_dir)["fact_sales"])


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return sales.top_products_per_category(pub["fact_sales"], pub["dim_product"])


def supplier_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.supplier_lead_time(published_tables(spark, tables_dir)["fact_purchasing"])


def open_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.open_purchase_orders(published_tables(spark, tables_dir)["fact_purchasing"])


def supplier_price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.supplier_price_variance(published_tables(spark, tables_dir)["fact_purchasing"])


def supplier_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.supplier_fill_rate(published_tables(spark, tables_dir)["fact_purchasing"])


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_7day_sales(published_tables(spark, tables_dir)["fact_sales"])


def gross_margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return sales.gross_margin_by_product(pub["fact_sales"], pub["dim_product"])


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.abc_classification(published_tables(spark, tables_dir)["fact_sales"])


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_line_anomalies(published_tables(spark, tables_dir)["fact_sales"])


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(published_tables(spark, tables_dir)["fact_sales"])


def sales_sample_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sample_lines(published_tables(spark, tables_dir)["fact_sales"])


# across currencies
def landed_cost_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return euros.landed_cost_by_route(
        pub["silver_purchasing"], pub["fact_purchase_charges"], pub["dim_exchange_rate"]
    )


def monthly_profit_in_euros(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return euros.monthly_profit_in_euros(pub["fact_sales"], pub["dim_product"], pub["dim_exchange_rate"])


def sales_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return euros.sales_dashboard_cube(pub["fact_sales"], pub["dim_product"], pub["dim_exchange_rate"])


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return euros.supplier_scorecard(pub["silver_purchasing"], pub["dim_supplier"], pub["dim_exchange_rate"])


def fifo_cost_of_goods_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return euros.fifo_cost_of_goods_sold(pub["fact_sales"], pub["silver_purchasing"], pub["dim_exchange_rate"])


# market
def demand_uplift_after_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return demand.demand_uplift_after_video(pub["fact_youtube_videos"], pub["fact_sales"])


def comment_price_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.weekly_sentiment(published_tables(spark, tables_dir)["fact_youtube_comments"])


def topic_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    lay = Layers(spark, tables_dir)
    return market.topic_engagement_summary(lay.topics, pub["fact_youtube_videos"], pub["fact_youtube_comments"])


def video_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = Layers(spark, tables_dir)
    return market.video_stats_history(lay.stage_youtube_videos, lay.kept_runs_frame)


def comment_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.comment_like_growth(Layers(spark, tables_dir).stage_youtube_comments)


def top_videos_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_videos_per_topic(published_tables(spark, tables_dir)["fact_youtube_videos"])


def channel_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.channel_leaderboard(published_tables(spark, tables_dir)["fact_youtube_videos"])


def topic_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.topic_overlap_pairs(Layers(spark, tables_dir).search_hits)


def comment_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.comment_word_frequency(published_tables(spark, tables_dir)["fact_youtube_comments"])


def duplicate_comment_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.duplicate_comment_texts(published_tables(spark, tables_dir)["fact_youtube_comments"])


def comment_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.comment_activity_daily(published_tables(spark, tables_dir)["fact_youtube_comments"])


def search_rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = Layers(spark, tables_dir)
    return market.search_rank_stability(lay.search_hits, lay.search, lay.kept_runs_frame)


# history
def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_version_history(Layers(spark, tables_dir).stage_product)


def _every_sales_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered sales version, typed, superseded deliveries included."""
    envelope = feed_envelope(Layers(spark, tables_dir).feed(SALES), SALES, payload_as_json=False)
    return staging.stage_sales(envelope, with_logical_date=True)


def delivery_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.delivery_change_summary(_every_sales_version(spark, tables_dir))


def sales_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sales_change_feed(_every_sales_version(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries are stored as each feed is read once; the comparison reads nothing else."""
    configure(spark)
    folder = new_work_dir(spark, "summaries")
    for spec in FEEDS.values():
        drift.delivery_summaries(read_feed(spark, tables_dir, spec), spec.table).write.mode("append").parquet(folder)
    return drift.delivery_drift(spark.read.parquet(folder))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    specs = [*FEEDS.values(), SUPPLIER, CHARGE, RATE]
    types = [payloads.delivered_types(read_feed(spark, tables_dir, spec), spec) for spec in specs]
    return payloads.payload_schema_drift(reduce(DataFrame.unionByName, types))


# demand
def weekly_demand_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.exponential_smoothing(demand.weekly_demand(published_tables(spark, tables_dir)["fact_sales"]))


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    published = published_tables(spark, tables_dir)
    return levels.demand_level_shifts(demand.weekly_demand(published["fact_sales"], levels.LAST_WHOLE_WEEK))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return forecast.weekly_demand_forecast(pub["fact_sales"], pub["dim_product"])


def reconciled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return forecast.reconciled_forecast(pub["fact_sales"], pub["dim_product"])


def demand_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_profile_clusters(published_tables(spark, tables_dir)["fact_sales"])


# sketches and percentiles
def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(published_tables(spark, tables_dir)["fact_sales"])


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return approx.approx_price_quantiles(pub["fact_sales"], pub["dim_product"])


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(published_tables(spark, tables_dir)["fact_sales"])


def approx_lead_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_lead_time_percentiles(published_tables(spark, tables_dir)["fact_purchasing"])


# costs and orders
def cost_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    pub = published_tables(spark, tables_dir)
    return costing.cost_at_sale(pub["fact_sales"], pub["silver_purchasing"], pub["dim_exchange_rate"])


def receipt_time_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.receipt_time_survival(published_tables(spark, tables_dir)["silver_purchasing"])


def supplier_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.supplier_name_matches(published_tables(spark, tables_dir)["dim_supplier"])
