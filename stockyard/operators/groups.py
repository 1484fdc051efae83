"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for both ends of every link (a, b): the smallest id that is linked to it.

    Every id takes the smallest group among its neighbours, and then the group that this
    one has itself moved to, until nothing changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("group_id")).checkpoint()
    while True:
        near = both.join(groups, F.col("b") == F.col("id")).groupBy("a").agg(F.min("group_id").alias("near"))
        moved = groups.join(near, F.col("id") == F.col("a")).select("id", "group_id", F.least("group_id", "near").alias("now"))
        onward = groups.select(F.col("id").alias("now"), F.col("group_id").alias("further"))
        moved = moved.join(onward, "now", "left").select("id", "group_id", F.least("now", "further").alias("now")).checkpoint()
        groups = moved.select("id", F.col("now").alias("group_id"))
        if moved.where("now != group_id").isEmpty():
            return groups
