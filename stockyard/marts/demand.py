"""Weekly demand: smoothing and demand-pattern clusters.

Weekly series are built in Spark (one row per product and ISO week). The
smoothing recursion runs per product with array higher-order functions on the
JVM, and the clusters use Spark ML's k-means, so training is distributed over the
products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir

SMOOTHING_ALPHA = 0.3
LAST_WEEK = dt.date(2025, 12, 29)


def _week(col: str):
    return F.date_trunc("week", F.col(col)).cast("date")


def weekly_demand(sales: DataFrame, last_week: dt.date = LAST_WEEK) -> DataFrame:
    """Sold quantity per product and ISO week (Monday), every week from its first sale to ``last_week``.

    One aggregate per product gathers its (week -> quantity) map, bounded by
    the weeks of history; the full week sequence is then expanded from it,
    so weeks without sales appear as 0 without a second pass or a join.
    """
    weekly = (
        sales.where(F.col("order_date").isNotNull() & F.col("qty").isNotNull())
        .groupBy("product_id", _week("order_date").alias("week_start"))
        .agg(F.sum("qty").cast("bigint").alias("demand"))
    )
    per_product = (
        weekly.groupBy("product_id")
        .agg(
            F.min("week_start").alias("lo"),
            F.map_from_entries(F.collect_list(F.struct("week_start", "demand"))).alias("m"),
        )
        .where(F.col("lo") <= F.lit(last_week))
    )
    weeks = per_product.select(
        "product_id",
        "m",
        F.explode(F.sequence("lo", F.lit(last_week), F.expr("interval 7 days"))).alias("week_start"),
    )
    return weeks.select(
        "product_id",
        "week_start",
        F.coalesce(F.element_at("m", F.col("week_start")), F.lit(0)).cast("bigint").alias("demand"),
    )


def exponential_smoothing(weekly: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Simple exponential smoothing per product: level_1 = d_1, level_t = a*d_t + (1-a)*level_(t-1).

    Each product's series (one value per week of history) is gathered in
    week order and folded with ``aggregate``, all inside the JVM.
    """
    series = weekly.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("week_start", "demand"))).alias("s")
    )
    fold = F.aggregate(
        "s",
        F.array().cast("array<double>"),
        lambda acc, x: F.concat(
            acc,
            F.array(
                F.when(F.size(acc) == 0, x["demand"].cast("double")).otherwise(
                    F.lit(alpha) * x["demand"].cast("double") + F.lit(1 - alpha) * F.element_at(acc, -1)
                )
            ),
        ),
    )
    levels = series.select("product_id", "s", fold.alias("levels"))
    return levels.select("product_id", F.explode(F.arrays_zip("s", "levels")).alias("z")).select(
        "product_id",
        F.col("z.s.week_start").alias("week_start"),
        F.col("z.s.demand").alias("demand"),
        F.col("z.levels").alias("level"),
    )


def demand_profile_clusters(sales: DataFrame, k: int = 4, year: int = 2025, seed: int = 11) -> DataFrame:
    """Cluster products by their normalised weekly sales profile over ``year`` (k-means).

    A profile is the share of the product's yearly quantity sold in each ISO
    week, so clusters group products by when they sell, not by how much.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    first_monday = F.date_trunc("week", F.lit(dt.date(year, 1, 1))).cast("date")
    weekly = (
        sales.where((F.year("order_date") == year) & F.col("qty").isNotNull())
        .groupBy("product_id", F.floor(F.datediff(_week("order_date"), first_monday) / 7).cast("int").alias("wk"))
        .agg(F.sum("qty").cast("double").alias("q"))
    )
    n_weeks = 53
    per_product = weekly.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("wk", "q"))).alias("m"),
        F.sum("q").alias("total"),
    ).where(F.col("total") > 0)
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(n_weeks - 1)),
        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)) / F.col("total"),
    )
    # One row per product; checkpointed in the shared folder so the k-means
    # iterations read it back instead of re-running the sales pipeline.
    ensure_checkpoint_dir(sales.sparkSession)
    vectors = per_product.select("product_id", "total", "m", array_to_vector(profile).alias("features")).checkpoint(
        eager=True
    )
    n = vectors.count()
    if n == 0:
        return vectors.select(
            "product_id", F.lit(0).alias("cluster"), F.col("total").alias("total_qty"), F.lit(0).alias("peak_week")
        )
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    peak = F.aggregate(
        F.map_entries("m"),
        F.struct(F.lit(-1.0).alias("q"), F.lit(-1).alias("wk")),
        lambda acc, e: F.when(e["value"] > acc["q"], F.struct(e["value"].alias("q"), e["key"].alias("wk"))).otherwise(acc),
    )
    return model.transform(vectors).select(
        "product_id",
        F.col("cluster").cast("int"),
        F.col("total").cast("bigint").alias("total_qty"),
        (peak["wk"] + 1).cast("int").alias("peak_week"),
    )


def demand_uplift_after_video(videos: DataFrame, sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Total sold quantity in the ``window_days`` days before and after each video appeared.

    A comparison of trends, not of causes: videos name no products. Demand is
    summed per calendar day first, and only days with full windows on both
    sides within the sales period take part.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    sold = dated.groupBy("order_date").agg(F.sum("qty").alias("qty"))
    period = sold.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = period.where(F.col("first").isNotNull()).select(
        "first", "last", F.explode(F.sequence("first", "last")).alias("order_date")
    )
    # One row per calendar day: one window over all of them stays small.
    by_day = Window.orderBy("order_date")
    windows = days.join(sold, "order_date", "left").select(
        F.col("order_date").alias("publish_date"),
        "first",
        "last",
        F.coalesce(F.sum("qty").over(by_day.rowsBetween(-window_days, -1)), F.lit(0)).alias("qty_before"),
        F.coalesce(F.sum("qty").over(by_day.rowsBetween(1, window_days)), F.lit(0)).alias("qty_after"),
    )
    full = windows.where(
        (F.date_sub("publish_date", window_days) >= F.col("first"))
        & (F.date_add("publish_date", window_days) <= F.col("last"))
    )
    uplift = F.when(F.col("qty_before") > 0, F.col("qty_after") / F.col("qty_before") - 1)
    return (
        videos.select("video_id", "topic_id", F.to_date("published_at").alias("publish_date"))
        .join(full, "publish_date")
        .select("video_id", "topic_id", "publish_date", "qty_before", "qty_after", uplift.alias("uplift"))
    )
