"""Which kinds of values each delivered column holds, and kinds that appear or vanish between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.nulls import missing_to_null
from stockyard.sources.feeds import FeedSpec

#: Kinds of values by the pattern that the whole value must fit; other text is 'text'.
PATTERNS = {"integer": r"-?[0-9]+", "decimal": r"-?[0-9]+\.[0-9]+", "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}"}
VALUE_TYPES = ("missing", *PATTERNS, "text")


def delivered_types(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per delivery of ``feed``, column and value type, with the number of such values (0 included)."""

    def kind(column: str):
        value = missing_to_null(column)
        found = F.when(value.isNull(), "missing")
        for name, pattern in PATTERNS.items():
            found = found.when(value.rlike(rf"\A{pattern}\z"), name)
        return found.otherwise("text").alias(column)

    counts = [
        F.struct(F.lit(c).alias("key_name"), F.lit(t).alias("value_type"), F.count_if(F.col(c) == t).alias("n_values"))
        for c in spec.columns
        for t in VALUE_TYPES
    ]
    kinds = feed.select("batch_id", "ingested_at", *[kind(c) for c in spec.columns])
    per_delivery = kinds.groupBy("batch_id").agg(F.min("ingested_at").alias("ingested_at"), F.array(*counts).alias("counts"))
    return per_delivery.select(F.lit(spec.table).alias("feed"), "batch_id", "ingested_at", F.inline("counts"))


def payload_schema_drift(types: DataFrame) -> DataFrame:
    """The value types of each delivery against the feed's previous one; types in neither are left out."""
    order = Window.partitionBy("feed", "key_name", "value_type").orderBy("ingested_at", "batch_id")
    compared = types.withColumn("n_previous", F.coalesce(F.lag("n_values").over(order), F.lit(0)))
    change = F.when(F.col("n_previous") == 0, "added").when(F.col("n_values") == 0, "lost")
    return compared.where("n_values > 0 or n_previous > 0").select(
        "feed", "batch_id", "key_name", "value_type", "n_values", "n_previous", change.alias("change")
    )
