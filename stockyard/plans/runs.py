"""Whole-run jobs: the daily refresh, its audit log, and a backfill."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import quality
from stockyard.plans import refresh
from stockyard.plans.inputs import Inputs
from stockyard.plans.publish import fresh_warehouse
from stockyard.plans.published import build_warehouse
from stockyard.sources.feeds import SALES


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the first logical date end to end and return its quality report.

    The gate's failure is audited; the report of all 43 checks is returned
    so the outcome can be inspected.
    """
    wh = fresh_warehouse(spark, "medallion_refresh")
    inputs = Inputs(spark, tables_dir)
    first = refresh.logical_dates_in_load_order(inputs)[0]
    result = refresh.medallion_refresh(inputs, wh, first, raise_on_gate=False)
    return result.gate


def run_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of one full daily run (the first logical date), failed gate included."""
    wh = fresh_warehouse(spark, "run_audit_log")
    inputs = Inputs(spark, tables_dir)
    first = refresh.logical_dates_in_load_order(inputs)[0]
    try:
        refresh.medallion_refresh(inputs, wh, first)
    except quality.QualityGateFailed:
        pass
    return wh.audit.read()


def backfill_logical_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the sales deliveries one load at a time (the backfill after newer dates), then publish."""
    wh = fresh_warehouse(spark, "backfill")
    inputs = Inputs(spark, tables_dir, with_market=False)
    refresh.replay_deliveries(wh, inputs.feed(SALES), SALES)
    return refresh.rebuild_tables(wh, ["silver_sales"], ["fact_sales"], run_id="backfill")["fact_sales"]


#: The measure whose total tells whether a published table is complete.
MEASURES = {
    "dim_product": "base_cost",
    "fact_sales": "net_revenue",
    "fact_purchasing": "total_cost",
    "fact_daily_stock": "on_hand_qty",
    "fact_youtube_videos": "view_count",
    "fact_youtube_comments": "like_count",
}


def published_totals(inputs: Inputs) -> DataFrame:
    """Load everything in ``inputs``, publish, and report each table's rows and the total of its measure."""
    wh = build_warehouse(inputs, fresh_warehouse(inputs.spark, "publish").root)
    parts = [
        inputs.spark.read.parquet(wh.gold_path(name)).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.sum(F.col(measure).cast("decimal(38,6)")).cast("decimal(38,6)").alias("total"),
        )
        for name, measure in MEASURES.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)
