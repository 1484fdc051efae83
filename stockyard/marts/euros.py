"""Reports that compare money across currencies, in euros.

Rates join on (currency, day), see ``operators.terms.with_euro_rate``. Lines
are summed to a coarser grain before they meet products or suppliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.terms import with_euro_rate


def _total(value: Column | str) -> Column:
    """The sum of the values that are known, 0 if none is."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def _ordered_value(purchasing: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchase lines with ``spend_eur``: ordered quantity x unit cost at the order date's rate."""
    cost = (F.col("qty_ordered") * F.col("unit_cost")).cast("double")
    lines = with_euro_rate(purchasing, rates, "purch_currency", "order_date")
    return lines.withColumn("spend_eur", cost / F.col("euro_rate"))


def landed_cost_by_route(purchasing: DataFrame, charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchase value plus freight and duty per route and order month, with receipt times.

    Charges are summed per purchase line first, so a line with several charges
    still counts once, and count in the month of their line.
    """
    of_type = {
        name: _total(F.when(F.col("charge_type") == name, F.col("amount_eur"))).alias(name)
        for name in ("freight", "duty")
    }
    per_line = charges.groupBy("po_line_id").agg(*of_type.values(), _total("amount_eur").alias("charged"))
    lines = _ordered_value(purchasing, rates).join(per_line, "po_line_id", "left")
    return lines.groupBy("route_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("n_lines"),
        _total("spend_eur").alias("purchase_eur"),
        _total("freight").alias("freight_eur"),
        _total("duty").alias("duty_eur"),
        (_total("spend_eur") + _total("charged")).alias("landed_eur"),
        F.count_if(F.col("spend_eur").isNull()).alias("n_unpriced"),
        F.avg(F.datediff("receipt_date", "order_date")).alias("avg_receipt_days"),
        F.count_if(F.col("receipt_date").isNull()).alias("n_unreceived"),
    )


def monthly_profit_in_euros(sales: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue against cost of goods per order month and product category.

    A line counts only if both its revenue and its cost are known in euros.
    Lines are summed per product, day and currency before the products join.
    """
    known = F.col("net_revenue").isNotNull() & F.col("qty").isNotNull()
    daily = sales.groupBy("product_id", "order_date", "sale_currency").agg(
        F.count("*").alias("lines"),
        F.count_if(known).alias("known"),
        F.sum(F.when(known, F.col("net_revenue"))).cast("double").alias("revenue"),
        F.sum(F.when(known, F.col("qty"))).alias("qty"),
    )
    master = products.select(
        "product_id", F.upper(F.trim("category")).alias("category"), F.col("currency").alias("cost_currency"), "base_cost"
    )
    priced = with_euro_rate(daily, rates, "sale_currency", "order_date", "sale_rate").join(master, "product_id", "left")
    priced = with_euro_rate(priced, rates, "cost_currency", "order_date", "cost_rate")
    revenue = F.col("revenue") / F.col("sale_rate")
    cost = F.col("qty") * F.col("base_cost").cast("double") / F.col("cost_rate")
    counts = revenue.isNotNull() & cost.isNotNull()
    totals = priced.groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.coalesce(F.sum(F.when(counts, F.col("known"))), F.lit(0)).alias("n_lines"),
        F.sum("lines").alias("lines"),
        _total(F.when(counts, revenue)).alias("revenue_eur"),
        _total(F.when(counts, cost)).alias("cost_eur"),
    )
    margin = F.col("revenue_eur") - F.col("cost_eur")
    return totals.select(
        "month",
        "category",
        "n_lines",
        (F.col("lines") - F.col("n_lines")).alias("n_left_out"),
        "revenue_eur",
        "cost_eur",
        margin.alias("margin_eur"),
        F.when(F.col("revenue_eur") != 0, margin / F.col("revenue_eur")).alias("margin_rate"),
    )


def supplier_scorecard(purchasing: DataFrame, suppliers: DataFrame, rates: DataFrame) -> DataFrame:
    """On-time in-full rate, delay and spend per supplier, ranked within its region.

    Lines are counted per supplier, receipt time and completeness before the
    agreed lead time joins. Ranks come from the counts of distinct rates in a
    region, so no task sorts all suppliers of one.
    """
    outcomes = (
        _ordered_value(purchasing.where(F.col("supplier_id").isNotNull()), rates)
        .groupBy(
            "supplier_id",
            F.datediff("receipt_date", "order_date").alias("days"),
            (F.col("qty_received") >= F.col("qty_ordered")).alias("in_full"),
        )
        .agg(F.count("*").alias("lines"), F.sum("spend_eur").alias("spend"))
    )
    late = F.greatest(F.col("days") - F.col("agreed_lead_days"), F.lit(0))
    judged = F.col("days").isNotNull() & F.col("in_full").isNotNull() & F.col("agreed_lead_days").isNotNull()
    scored = (
        outcomes.join(suppliers, "supplier_id", "full")
        .groupBy("supplier_id", "supplier_name", "region", "agreed_lead_days")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.sum(F.when(judged, F.col("lines"))), F.lit(0)).alias("n_judged"),
            F.sum(F.when(judged & (late == 0) & F.col("in_full"), F.col("lines")).otherwise(0)).alias("good"),
            F.sum(F.when(judged, late * F.col("lines"))).alias("late"),
            _total("spend").alias("spend_eur"),
        )
        .withColumn("otif_rate", F.when(F.col("n_judged") > 0, F.col("good") / F.col("n_judged")))
        .withColumn("_region", F.upper(F.trim("region")))
    )
    better = Window.partitionBy("_region").orderBy(F.col("otif_rate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        scored.where(F.col("_region").isNotNull() & F.col("otif_rate").isNotNull())
        .groupBy("_region", "otif_rate")
        .agg(F.count("*").alias("n"))
        .select("_region", "otif_rate", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("region_rank"))
    )
    return scored.join(ranks, ["_region", "otif_rate"], "left").select(
        "supplier_id",
        "supplier_name",
        "region",
        "agreed_lead_days",
        "n_lines",
        "n_judged",
        "otif_rate",
        F.when(F.col("n_judged") > 0, F.col("late") / F.col("n_judged")).alias("avg_days_late"),
        "spend_eur",
        "region_rank",
    )


def fifo_cost_of_goods_sold(sales: DataFrame, purchasing: DataFrame, rates: DataFrame) -> DataFrame:
    """What the units sold in each month cost to buy, first in, first out.

    Units are numbered per product in the order of their receipt and of their
    sale. A receipt's numbers follow from running sums over days, then within
    its day, so a product with very many receipts is not sorted in one task. A
    product's months with their first and last number travel as one array to
    its receipts, and each receipt gives its units to the months it overlaps.
    """
    sold = (
        sales.where((F.col("qty") > 0) & F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("qty").alias("qty_sold"))
    )
    by_month = Window.partitionBy("product_id").orderBy("month")
    sold = sold.withColumn("end", F.sum("qty_sold").over(by_month))
    months = sold.groupBy("product_id").agg(
        F.collect_list(F.struct("month", (F.col("end") - F.col("qty_sold")).alias("start"), "end")).alias("months")
    )

    received = purchasing.where(
        (F.col("qty_received") > 0) & F.col("receipt_date").isNotNull() & F.col("product_id").isNotNull()
    )
    by_day = Window.partitionBy("product_id").orderBy("receipt_date")
    days = (
        received.groupBy("product_id", "receipt_date")
        .agg(F.sum("qty_received").alias("_of_day"))
        .select("product_id", "receipt_date", (F.sum("_of_day").over(by_day) - F.col("_of_day")).alias("_before"))
    )
    in_day = Window.partitionBy("product_id", "receipt_date").orderBy(F.col("po_line_id").asc_nulls_first())
    lines = with_euro_rate(received, rates, "purch_currency", "receipt_date").select(
        "product_id",
        "receipt_date",
        "qty_received",
        (F.col("unit_cost").cast("double") / F.col("euro_rate")).alias("cost"),
        F.sum("qty_received").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_in_day"),
    )
    end = F.col("_before") + F.col("_in_day")
    queued = lines.join(days, ["product_id", "receipt_date"]).select(
        "product_id", "cost", (end - F.col("qty_received")).alias("first"), end.alias("last")
    )
    overlapping = F.filter("months", lambda m: (m["start"] < F.col("last")) & (m["end"] > F.col("first")))
    used = (
        queued.where(F.col("cost").isNotNull())
        .join(months, "product_id")
        .select("product_id", "cost", "first", "last", F.explode(overlapping).alias("m"))
        .withColumn("units", F.least("last", "m.end") - F.greatest("first", "m.start"))
        .groupBy("product_id", F.col("m.month").alias("month"))
        .agg(F.sum("units").alias("qty_costed"), F.sum(F.col("units") * F.col("cost")).alias("cost_eur"))
    )
    return sold.join(used, ["product_id", "month"], "left").select(
        "product_id", "month", "qty_sold", F.coalesce("qty_costed", F.lit(0)).alias("qty_costed"), "cost_eur"
    )


def sales_dashboard_cube(sales: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines, customers, units and revenue for every combination of month, category and channel, and all their totals.

    Lines are summed per customer first, since distinct customers can't be
    added up; the eight levels are then built from those sums.
    """
    by = ["month", "category", "channel_id"]
    priced = with_euro_rate(sales, rates, "sale_currency", "order_date").join(
        products.select("product_id", F.upper(F.trim("category")).alias("category")), "product_id", "left"
    )
    per_customer = priced.groupBy(F.trunc("order_date", "month").alias("month"), "category", "channel_id", "customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("qty").alias("qty"),
        F.sum(F.col("net_revenue").cast("double") / F.col("euro_rate")).alias("revenue"),
    )
    levels = per_customer.cube(*by).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in zip(by, ("all_months", "all_categories", "all_channels"), strict=True)],
        F.sum("lines").alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("total_qty"),
        _total("revenue").alias("revenue_eur"),
    )
    return levels.select(
        "all_months", "all_categories", "all_channels", *by, "n_lines", "n_customers", "total_qty", "revenue_eur"
    )
