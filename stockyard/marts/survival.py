"""How long purchase orders stay open, with orders that haven't arrived yet counted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def receipt_time_survival(purchasing: DataFrame) -> DataFrame:
    """Per route the share of orders still open after so many days (the product-limit estimate).

    An order that is still open counts as at risk up to the latest day in the
    data and then leaves without having been received. Lines are summed per
    route and day count first, so the windows hold one row for each.
    """
    as_of = purchasing.agg(F.max(F.greatest("order_date", "receipt_date")).alias("as_of"))
    lines = purchasing.where(F.col("order_date").isNotNull()).groupBy("route_id", "order_date", "receipt_date").count()
    received = F.when(F.col("receipt_date").isNotNull(), F.col("count")).otherwise(0)
    times = (
        lines.crossJoin(F.broadcast(as_of))  # a single row
        .groupBy("route_id", F.datediff(F.coalesce("receipt_date", "as_of"), "order_date").alias("days"))
        .agg(F.sum(received).alias("n_received"), F.sum("count").alias("n"))
    )
    by_days = Window.partitionBy("route_id").orderBy("days")
    not_before = Window.partitionBy("route_id").orderBy(F.desc("days"))
    return (
        times.withColumn("n_at_risk", F.sum("n").over(not_before))
        .withColumn("share_open", F.product(1 - F.col("n_received") / F.col("n_at_risk")).over(by_days))
        .where("n_received > 0")
        .select("route_id", "days", "n_received", "n_at_risk", "share_open")
    )
