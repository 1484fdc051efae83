"""Sketch-style reports: distinct counts, percentiles and heavy hitters.

Distinct customers use a HyperLogLog sketch that starts small and is merged
map-side. Percentiles are computed exactly but
cheaply: rows are first counted per (group, value), which collapses repeated
prices or lead times, and the rank of each value then comes from a running
count over the group's distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.marts.ordering import with_running_total

#: Sketches have 2**LOG_BUCKETS buckets at most, for a relative error of about 0.7 percent.
LOG_BUCKETS = 14


def approx_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per product and order month."""
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("product_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", LOG_BUCKETS)).cast("bigint").alias("approx_customers"),
    )


def value_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: the row count and, for each p, the smallest value whose cumulative count reaches p*n.

    That value's rank range contains ceil(p*n), so it is an exact quantile and
    always a value present in the group.
    """
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value)
    cum = counted.select(
        *groups,
        value,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*groups)).alias("_n"),
    )
    aggs = [F.count(F.lit(1)).alias("_k"), F.max("_n").alias("n")]
    for p, name in zip(probs, names):
        reach = F.col("_cum") >= F.ceil(F.lit(p) * F.col("_n"))
        aggs.append(F.min(F.when(reach, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs).drop("_k")


def approx_price_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile unit price per product category and currency."""
    priced = sales.where(F.col("unit_price").isNotNull()).groupBy("product_id", "sale_currency", "unit_price").agg(
        F.count(F.lit(1)).alias("lines")
    )
    joined = priced.join(products.select("product_id", "category"), "product_id", "inner")
    counted = joined.groupBy("category", "sale_currency", "unit_price").agg(F.sum("lines").alias("_c"))
    groups = ["category", "sale_currency"]
    cum = with_running_total(counted, groups, [F.col("unit_price")], "_c").withColumnsRenamed(
        {"running": "_cum", "total": "_n"}
    )
    aggs = [F.max("_n").cast("bigint").alias("n_lines")]
    for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        reach = F.col("_cum") >= F.ceil(F.lit(p) * F.col("_n"))
        aggs.append(F.min(F.when(reach, F.col("unit_price"))).cast("double").alias(name))
    return cum.groupBy(*groups).agg(*aggs)


def heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all lines, with their line counts.

    Counts per product come from one partially aggregated group-by, which is
    exact and as cheap as a sketch here; only the single total reaches the
    Spark driver.
    """
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = sales.count()
    if total == 0:
        return per_product.select("product_id", "approx_lines", F.lit(0.0).alias("share")).where(F.lit(False))
    return per_product.where(F.col("approx_lines") > F.lit(share * total)).select(
        "product_id",
        F.col("approx_lines").cast("bigint"),
        (F.col("approx_lines") / F.lit(float(total))).alias("share"),
    )


def approx_lead_time_percentiles(purchasing: DataFrame) -> DataFrame:
    """Median and 95th percentile receipt lead time (days) per route."""
    rows = purchasing.where(F.col("receipt_date").isNotNull() & F.col("order_date").isNotNull()).select(
        "route_id", F.datediff("receipt_date", "order_date").alias("lead")
    )
    q = value_quantiles(rows, ["route_id"], "lead", (0.5, 0.95), ("p50", "p95"))
    return q.select(
        "route_id", F.col("n").cast("bigint").alias("n_received"), F.col("p50").cast("int"), F.col("p95").cast("int")
    )
