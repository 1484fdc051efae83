"""Whether a delivery's numbers and dates are distributed like those of earlier deliveries.

Each delivery leaves one quantile sketch per column. A sketch is a few tens of
kilobytes whatever the delivery's size, and sketches can be merged, so a new
delivery is compared with the stored sketches and no old delivery is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.casts import to_date, to_dec3, to_int
from stockyard.functions.nulls import missing_to_null
from stockyard.sources.feeds import DAILY_STOCK, PRODUCT, PURCHASING, SALES

#: Sketch size. Shares read from a sketch of this size are off by about 0.002 at most.
SKETCH = 2_000
#: Quantiles of both sides at which the distributions are compared, which adds 1 / STEPS to the error.
STEPS = 200
#: A distance up to this is never a drift.
TOLERANCE = 0.02

_MEASURES = {
    PRODUCT.table: {"base_price": to_dec3, "base_cost": to_dec3, "holding_cost_rate": to_dec3},
    PURCHASING.table: {
        "order_date": to_date,
        "receipt_date": to_date,
        "qty_ordered": to_int,
        "qty_received": to_int,
        "unit_cost": to_dec3,
    },
    SALES.table: {"order_date": to_date, "qty": to_int, "unit_price": to_dec3, "discount_rate": to_dec3},
    DAILY_STOCK.table: {"date": to_date, "on_hand_qty": to_int, "in_transit_qty": to_int, "reserved_qty": to_int},
}


def _number(name: str, typed) -> Column:
    value = typed(missing_to_null(name))
    return F.unix_date(value).cast("double") if typed is to_date else value.cast("double")


def delivery_summaries(feed: DataFrame, table: str) -> DataFrame:
    """One row per delivery in ``feed`` and number or date column: row counts and a quantile sketch."""
    columns = _MEASURES[table]
    numbers = feed.select("batch_id", "ingested_at", *[_number(c, typed).alias(c) for c, typed in columns.items()])
    summaries = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("n_values"), F.kll_sketch_agg_double(c, SKETCH).alias("sketch")
        )
        for c in columns
    ]
    per_delivery = numbers.groupBy("batch_id").agg(
        F.min("ingested_at").alias("ingested_at"), F.count("*").alias("n_rows"), F.array(*summaries).alias("columns")
    )
    return per_delivery.select(F.lit(table).alias("feed"), "batch_id", "ingested_at", "n_rows", F.inline("columns"))


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Each delivery's columns against all earlier deliveries of the feed, from their summaries alone."""
    earlier = Window.partitionBy("feed", "column_name").orderBy("ingested_at", "batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    filled = F.when(F.col("n_values") > 0, F.col("sketch"))
    both = summaries.withColumns(
        {
            "n_before": F.coalesce(F.sum("n_values").over(earlier), F.lit(0)),
            "before": F.kll_merge_agg_double(filled, SKETCH).over(earlier),
        }
    )
    shares = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])

    def not_above(side: str, x: Column) -> Column:
        """How many of a side's quantiles are not above x, which gives its share of values not above x."""
        return F.size(F.filter(side, lambda quantile: quantile <= x))

    gaps = F.transform(F.concat("own", "others"), lambda x: F.abs(not_above("own", x) - not_above("others", x)) / STEPS)
    compared = (F.col("n_values") > 0) & (F.col("n_before") > 0)
    chance = 1.63 * F.sqrt(1 / F.col("n_values") + 1 / F.col("n_before"))
    return (
        both.withColumn("own", F.when(compared, F.kll_sketch_get_quantile_double("sketch", shares)))
        .withColumn("others", F.when(compared, F.kll_sketch_get_quantile_double("before", shares)))
        .withColumn("distance", F.when(compared, F.array_max(gaps)))
        .select(
            "feed",
            "batch_id",
            "column_name",
            "n_values",
            "n_before",
            (1 - F.col("n_values") / F.col("n_rows")).alias("missing_share"),
            "distance",
            F.when(compared, F.col("distance") > TOLERANCE + chance).alias("drifted"),
        )
    )
