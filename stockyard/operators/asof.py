"""The last value known on a day: an as-of join for daily records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_known(df: DataFrame, facts: DataFrame, key: str, day: str, name: str) -> DataFrame:
    """``df`` with the struct ``name`` of the fact with its ``key`` on the nearest day not after its own.

    ``facts`` has one row per key and day, with ``name``. Each range of days
    takes over the value that the ranges before it left: values are carried from day to day
    over one row per key and day, however many rows of ``df`` fall on it. The rows
    then find their day by equality, so a key that holds most of them is
    dealt out by day. Rows without a key or a day get NULL.
    """
    asked = df.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    days = asked.withColumn("_asked", F.lit(True)).unionByName(facts.select(key, day, name), allowMissingColumns=True)
    # The default frame holds all rows up to the day, the day's own fact included.
    carried = F.last(name, ignorenulls=True).over(Window.partitionBy(key).orderBy(day))
    days = days.withColumn(name, carried).where("_asked").select(key, day, name)
    return df.join(days, [key, day], "left")
