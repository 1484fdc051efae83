"""Ranks and running totals of large groups, without one task per group."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir


def with_running_total(df: DataFrame, groups: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """``df`` with ``rank`` (from 1), ``running`` and ``total``: the sums of ``value`` up to a row and over its group.

    The rows are cut into ranges of (groups, order), so a large group spreads
    over several tasks. The ranges' counts and sums, about one row per range and
    group, say where each range starts. The ranges are fixed by a checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*groups, "_range")
        .agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
        .select(
            F.col("_range").alias("_of"),
            *[F.col(g).alias(f"_of_{g}") for g in groups],
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
            F.sum("_sum").over(earlier).alias("_sum_before"),
            F.sum("_sum").over(group).alias("total"),
        )
    )
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    running = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.withColumn("_row", F.row_number().over(within)).withColumn("_running", running)
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    joined = placed.join(starts, functools.reduce(operator.and_, same, F.col("_range") == F.col("_of")))
    return joined.select(
        *df.columns,
        (F.col("_rows_before") + F.col("_row")).alias("rank"),
        F.when(F.col("_sum_before").isNull(), F.col("_running"))
        .otherwise(F.col("_sum_before") + F.col("_running"))
        .alias("running"),
        "total",
    )
