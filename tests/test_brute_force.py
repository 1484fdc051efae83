"""Jobs without a SQL statement, checked against brute force, bounds or held-out accuracy."""

from __future__ import annotations

import collections
import datetime as dt

import regex
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard.marts import approx, demand, forecast, sales
from stockyard.plans import runs
from stockyard.plans.layers import Layers

FOLDER = "odd"


def test_distinct_customer_estimates_within_bound(spark, tables_root):
    fact = Layers(spark, f"{tables_root}/sf0.01").fact_sales
    est = approx.approx_distinct_customers(fact)
    exact = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, ["product_id", "order_month"], "full").collect()
    assert rows
    for r in rows:
        assert r.n_lines == r.n
        bound = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.approx_customers - r.exact) <= bound


def test_sample_is_reproducible_and_unique(spark, tables_root):
    fact = Layers(spark, f"{tables_root}/sf0.01").fact_sales
    a = sales.sample_lines(fact)
    b = sales.sample_lines(fact.repartition(5).orderBy(F.rand(1)))
    ids_a = sorted(r.sales_id for r in a.collect())
    assert ids_a == sorted(r.sales_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    assert a.exceptAll(fact).count() == 0


def test_forecast_beats_recent_mean_on_actual_weeks(spark, tables_root):
    layers = Layers(spark, f"{tables_root}/sf0.01")
    fact = layers.fact_sales
    start = forecast.FORECAST_START
    fc = forecast.weekly_demand_forecast(fact, layers.dim_product)
    weekly = demand.weekly_demand(fact)
    actual = fc.select("product_id", "week_start").join(weekly, ["product_id", "week_start"], "left").fillna({"demand": 0})
    hist = weekly.where(F.col("week_start") < F.lit(start))
    recent = Window.partitionBy("product_id").orderBy(F.col("week_start").desc())
    base = hist.withColumn("r", F.row_number().over(recent)).where("r <= 4").groupBy("product_id").agg(
        F.avg("demand").alias("b")
    )
    scored = fc.join(actual, ["product_id", "week_start"]).join(base, "product_id", "left")
    err = scored.agg(
        F.sum(F.abs(F.col("forecast_qty") - F.col("demand"))).alias("model"),
        F.sum(F.abs(F.coalesce("b", F.lit(0.0)) - F.col("demand"))).alias("baseline"),
        F.min("forecast_qty").alias("lowest"),
    ).first()
    assert err.model <= err.baseline and err.lowest >= 0
    weeks = {r.week_start for r in fc.select("week_start").distinct().collect()}
    assert weeks == {start + dt.timedelta(days=7 * i) for i in range(4)}
    sold_before = {r.product_id for r in fact.where(F.col("order_date") < F.lit(start)).select("product_id").distinct().collect()}
    assert {r.product_id for r in fc.select("product_id").distinct().collect()} == sold_before


def test_clusters_cover_each_selling_product_once(spark, tables_root):
    fact = Layers(spark, f"{tables_root}/sf0.01").fact_sales
    out = demand.demand_profile_clusters(fact, k=3).collect()
    ids = [r.product_id for r in out]
    assert len(ids) == len(set(ids)) > 0
    assert {r.cluster for r in out} <= {0, 1, 2}
    assert all(1 <= r.peak_week <= 53 for r in out)


def test_daily_run_audits_every_task(spark, tables_root):
    audit = runs.run_audit_log(spark, f"{tables_root}/sf0.001").collect()
    tasks = {r.task_id: r for r in audit}
    assert set(tasks) == {
        "load_product",
        "load_purchasing",
        "load_sales",
        "load_daily_stock",
        "load_market",
        "rebuild_silver",
        "rebuild_gold",
        "quality_gate",
    }
    assert len({r.run_id for r in audit}) == 1
    assert all(r.start_time <= r.end_time for r in audit)
    assert tasks["load_sales"].records_processed > 0 and tasks["load_sales"].status == "success"
    assert tasks["quality_gate"].status == "failed" and "quality check" in tasks["quality_gate"].error_message
