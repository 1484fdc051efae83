"""Sales against what the sold units cost, at the prices of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.asof import with_last_known
from stockyard.operators.terms import with_euro_rate


def cost_at_sale(sales: DataFrame, purchasing: DataFrame, rates: DataFrame) -> DataFrame:
    """Every sales line with the purchase cost of its product last known on its order date.

    Of several purchase lines of a day the one with the greatest id counts.
    Revenue is converted at the day of the sale, cost at the day of the purchase.
    """
    line = ["po_line_id", "unit_cost", "purch_currency"]
    known = purchasing.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("unit_cost").isNotNull())
    daily = known.groupBy("product_id", "order_date").agg(F.max(F.struct(*line)).alias("line"))
    daily = with_euro_rate(daily.select("product_id", "order_date", "line.*"), rates, "purch_currency", "order_date")
    cost = F.struct(*line, F.col("order_date").alias("cost_date"), "euro_rate").alias("cost")
    priced = with_last_known(sales, daily.select("product_id", "order_date", cost), "product_id", "order_date", "cost")
    return with_euro_rate(priced, rates, "sale_currency", "order_date").select(
        "sales_id",
        "product_id",
        "order_date",
        "cost.po_line_id",
        "cost.cost_date",
        "cost.unit_cost",
        "cost.purch_currency",
        (F.col("net_revenue").cast("double") / F.col("euro_rate")).alias("revenue_eur"),
        ((F.col("qty") * F.col("cost.unit_cost")).cast("double") / F.col("cost.euro_rate")).alias("cost_eur"),
    )
