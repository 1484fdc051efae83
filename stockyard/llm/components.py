"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both
    keep components whole and turn each into a star around its smallest node
    in a few passes, without ever gathering one in a single task. Loops are
    ignored; a table without edges gives no rows.
    """
    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a != b").distinct()
        # In ``larger`` b is always below a, so the groups are the smaller neighbours.
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        handed = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = stored(handed.union(least.select("a", F.col("root").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
