"""Sales and purchasing reports over the published facts.

Inputs are the published tables (``fact_sales``, ``fact_purchasing``,
``dim_product``). Every report aggregates before it joins or ranks: sales are
reduced per product (and currency or day) first, so a product holding a large
share of all lines is collapsed by map-side partial aggregation and never
reaches a join or window as one oversized group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.marts.approx import value_quantiles
from stockyard.marts.ordering import with_running_total

REPORT_DATE = dt.date(2025, 12, 31)


def _month(col: str):
    return F.trunc(F.col(col), "month")


def monthly_revenue_by_product(sales: DataFrame) -> DataFrame:
    """Lines, quantity and exact net revenue per product, order month and currency."""
    return sales.groupBy("product_id", _month("order_date").alias("order_month"), "sale_currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("net_revenue").cast("decimal(38,6)").alias("net_revenue"),
    )


def category_revenue_by_currency(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and quantity per product category and currency; unknown products under NULL."""
    per_product = sales.groupBy("product_id", "sale_currency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("qty"),
        F.sum("net_revenue").alias("rev"),
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "left")
    return joined.groupBy("category", "sale_currency").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_distinct("product_id").cast("bigint").alias("n_products"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("rev").cast("decimal(38,6)").alias("net_revenue"),
    )


def channel_mix_monthly(sales: DataFrame) -> DataFrame:
    """Each channel's share of a month's order lines."""
    monthly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("order_month"), "channel_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sum("qty").cast("bigint").alias("total_qty"))
    )
    month_total = F.sum("n_lines").over(Window.partitionBy("order_month"))
    return monthly.select(
        "order_month",
        "channel_id",
        "n_lines",
        (F.col("n_lines").cast("double") / month_total.cast("double")).alias("line_share"),
        "total_qty",
    )


def customer_purchase_summary(sales: DataFrame, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """First and last order, recency, lines, distinct products, quantity and returns per customer."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
            F.count_distinct("product_id").cast("bigint").alias("n_products"),
            F.sum("qty").cast("bigint").alias("total_qty"),
            F.count_if(F.col("qty") < 0).cast("bigint").alias("n_returns"),
        )
        .select(
            "customer_id",
            "first_order",
            "last_order",
            F.datediff(F.lit(report_date), F.col("last_order")).cast("int").alias("recency_days"),
            "n_lines",
            "n_products",
            "total_qty",
            "n_returns",
        )
    )


def top_products_per_category(sales: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by quantity sold within each category."""
    per_product = sales.groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("total_qty"))
    ranked = per_product.where(F.col("total_qty").isNotNull()).join(
        products.select("product_id", "category"), "product_id", "inner"
    )
    w = Window.partitionBy("category").orderBy(F.col("total_qty").desc(), F.col("product_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category", F.col("rank").cast("int"), "product_id", "total_qty")
    )


def _lead_days():
    return F.datediff(F.col("receipt_date"), F.col("order_date"))


def supplier_lead_time(purchasing: DataFrame) -> DataFrame:
    """Receipt lead time per supplier, receipts dated before their order included."""
    both = F.col("receipt_date").isNotNull() & F.col("order_date").isNotNull()
    lead = F.when(both, _lead_days())
    return purchasing.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(both).cast("bigint").alias("n_received"),
        F.avg(lead).cast("double").alias("avg_lead_days"),
        F.min(lead).cast("int").alias("min_lead_days"),
        F.max(lead).cast("int").alias("max_lead_days"),
        F.count_if(F.col("receipt_date") < F.col("order_date")).cast("bigint").alias("n_early"),
    )


def supplier_fill_rate(purchasing: DataFrame) -> DataFrame:
    """Received against ordered quantity per supplier and route."""
    rows = purchasing.where(F.col("qty_ordered").isNotNull() & F.col("qty_received").isNotNull())
    agg = rows.groupBy("supplier_id", "route_id").agg(
        F.sum("qty_ordered").cast("bigint").alias("qty_ordered"),
        F.sum("qty_received").cast("bigint").alias("qty_received"),
        F.count_if(F.col("qty_received") < F.col("qty_ordered")).cast("bigint").alias("n_short"),
        F.count_if(F.col("qty_received") > F.col("qty_ordered")).cast("bigint").alias("n_over"),
        F.sum("total_cost").cast("decimal(38,3)").alias("total_cost"),
    )
    fill = F.when(F.col("qty_ordered") != 0, F.col("qty_received").cast("double") / F.col("qty_ordered").cast("double"))
    return agg.select(
        "supplier_id", "route_id", "qty_ordered", "qty_received", fill.alias("fill_rate"), "n_short", "n_over", "total_cost"
    )


def rolling_7day_sales(sales: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day quantity and lines per product on every day it sold."""
    daily = (
        sales.where(F.col("order_date").isNotNull() & F.col("qty").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum("qty").cast("bigint").alias("day_qty"), F.count(F.lit(1)).cast("bigint").alias("day_lines"))
    )
    w = Window.partitionBy("product_id").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select(
        "product_id",
        "order_date",
        "day_qty",
        F.sum("day_qty").over(w).cast("bigint").alias("qty_7d"),
        F.sum("day_lines").over(w).cast("bigint").alias("lines_7d"),
    )


def gross_margin_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue minus quantity at base cost, for lines sold in the product's own currency.

    Lines are reduced per (product, currency) first; the cost of the counted
    lines is base cost times their summed quantity, which is exact in decimal.
    """
    counted = F.col("qty").isNotNull() & F.col("net_revenue").isNotNull()
    per_currency = sales.groupBy("product_id", "sale_currency").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(counted).alias("n_counted"),
        F.sum(F.when(counted, F.col("qty"))).alias("qty"),
        F.sum(F.when(counted, F.col("net_revenue"))).alias("rev"),
    )
    joined = per_currency.join(
        products.select("product_id", "currency", "base_cost"), "product_id", "inner"
    )
    same = F.col("sale_currency") == F.col("currency")
    own = F.coalesce(same, F.lit(False)) & F.col("base_cost").isNotNull()
    per_product = joined.groupBy("product_id", "currency", "base_cost").agg(
        F.sum(F.when(own, F.col("n_counted"))).alias("n_lines"),
        F.sum(F.when(~F.coalesce(same, F.lit(False)), F.col("n_all"))).alias("n_other_currency"),
        F.sum(F.when(own, F.col("qty"))).alias("qty"),
        F.sum(F.when(own, F.col("rev"))).alias("rev"),
    )
    cost = (F.col("qty").cast("decimal(20,0)") * F.col("base_cost")).cast("decimal(38,6)")
    out = per_product.where(F.col("n_lines") > 0).select(
        "product_id",
        "currency",
        F.col("n_lines").cast("bigint"),
        F.coalesce(F.col("n_other_currency"), F.lit(0)).cast("bigint").alias("n_other_currency"),
        F.col("rev").cast("decimal(38,6)").alias("net_revenue"),
        cost.alias("cost"),
    )
    return out.withColumn("margin", (F.col("net_revenue") - F.col("cost")).cast("decimal(38,6)"))


def abc_classification(sales: DataFrame) -> DataFrame:
    """A/B/C class per product by cumulative share of net revenue within each currency.

    The products of a currency are ranked in ranges of revenue, each in a task
    of its own.
    """
    rev = (
        sales.where(F.col("sale_currency").isNotNull())
        .groupBy("sale_currency", "product_id")
        .agg(F.sum("net_revenue").cast("decimal(38,6)").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    share = F.col("running").cast("double") / F.col("total").cast("double")
    ranked = with_running_total(rev, ["sale_currency"], order, "revenue").select(
        "sale_currency",
        "product_id",
        "revenue",
        F.col("rank").cast("int"),
        share.alias("cum_share"),
    )
    cls = F.when(F.col("cum_share") <= 0.80, "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C")
    return ranked.withColumn("abc_class", cls)


def daily_line_anomalies(sales: DataFrame, year: int = 2025, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose line count is more than ``threshold`` sd from the trailing ``lookback``-day norm.

    Counts are aggregated per day in parallel; the trailing statistics then
    run over the calendar of one year (365 rows), whatever the data size.
    """
    spark = sales.sparkSession
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day")
    )
    counts = (
        sales.where(F.col("order_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    series = days.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    stats = series.select(
        "day",
        "n",
        F.count(F.lit(1)).over(w).alias("k"),
        F.avg(F.col("n").cast("double")).over(w).alias("mean"),
        F.stddev_pop(F.col("n").cast("double")).over(w).alias("sd"),
    ).where(F.col("k") >= lookback)
    z = F.when(F.col("sd") != 0, (F.col("n") - F.col("mean")) / F.col("sd"))
    return stats.select("day", "n", "mean", "sd", z.alias("z")).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))
    )


def sample_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "sales_id") -> DataFrame:
    """Keep each line with probability ``fraction``, decided by its key and ``seed`` only.

    The hash of (key, seed) is uniform, so the same seed gives the same sample
    under any partitioning or row order.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return sales.where(u < F.lit(int(round(fraction * buckets))))


OUTLIER_SHARE = 0.25


def supplier_price_variance(purchasing: DataFrame, outlier_share: float = OUTLIER_SHARE) -> DataFrame:
    """Unit-cost spread and drift per product and supplier, with lines far from the pair's median.

    The exact median comes from counts per distinct cost (a running count over
    the pair's distinct costs), and outlier lines are counted on those same
    (pair, cost) rows, so a pair holding a large share of all lines is reduced
    map-side before anything is joined. First and last cost follow order date
    (ties by line id); lines without an order date are left out of both.
    """
    pair = ["product_id", "supplier_id"]
    lines = purchasing.where(F.col("unit_cost").isNotNull())
    dated = F.when(F.col("order_date").isNotNull(), F.struct("order_date", "po_line_id", "unit_cost"))
    spread = lines.groupBy(*pair).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.min("unit_cost").alias("min_cost"),
        F.max("unit_cost").alias("max_cost"),
        F.min(dated).alias("first"),
        F.max(dated).alias("last"),
    )
    median = value_quantiles(lines, pair, "unit_cost", (0.5,), ("median_cost",)).drop("n")

    def same_pair(left: DataFrame, right: DataFrame):
        # NULL supplier ids form their own group, so pairs are matched null-safely.
        return [left[c].eqNullSafe(right[c]) for c in pair]

    per_cost = lines.groupBy(*pair, "unit_cost").agg(F.count(F.lit(1)).alias("c"))
    far = F.abs(F.col("unit_cost") - F.col("median_cost")) > F.lit(outlier_share) * F.abs(F.col("median_cost"))
    outliers = (
        per_cost.join(median, same_pair(per_cost, median), "inner")
        .select(*[per_cost[c] for c in pair], "unit_cost", "c", "median_cost")
        .groupBy(*pair)
        .agg(F.sum(F.when(far, F.col("c")).otherwise(0)).cast("bigint").alias("n_outliers"))
    )
    joined = spread.join(median, same_pair(spread, median), "inner").select(
        *[spread[c] for c in pair], *[spread[c] for c in spread.columns if c not in pair], "median_cost"
    )
    joined = joined.join(outliers, same_pair(joined, outliers), "inner").select(
        *[joined[c] for c in joined.columns], "n_outliers"
    )
    first = F.col("first.unit_cost")
    last = F.col("last.unit_cost")
    drift = F.when(first != 0, (last - first).cast("double") / first.cast("double"))
    return (
        joined.select(
            *pair,
            "n_lines",
            "min_cost",
            "median_cost",
            "max_cost",
            first.alias("first_cost"),
            last.alias("last_cost"),
            drift.alias("drift"),
            "n_outliers",
        )
    )


def open_purchase_orders(purchasing: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Purchase lines not yet received, per supplier and product, with quantity on order and age.

    A line is open while it has no receipt date. Age counts days from the
    oldest open order date to ``as_of``; lines without an order date are
    counted but have no age.
    """
    open_lines = purchasing.where(F.col("receipt_date").isNull())
    return open_lines.groupBy("supplier_id", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_open"),
        F.sum("qty_ordered").cast("bigint").alias("qty_on_order"),
        F.sum("total_cost").cast("decimal(38,3)").alias("value_on_order"),
        F.min("order_date").alias("oldest_order"),
        F.datediff(F.lit(as_of), F.min("order_date")).cast("int").alias("max_age_days"),
    )
