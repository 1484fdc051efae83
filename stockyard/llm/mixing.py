"""Mix sources to target weights by repeating or thinning whole documents.

Each source gets a share of all words by its weight, but never more than
``MAX_REPEATS`` times what it holds; the excess goes to the other sources by
weight. A source's rate is its target over its size. Every document is taken
``floor(rate)`` times, plus one copy with probability equal to the fraction,
drawn from a hash of its id, so that a rerun takes the same documents.

Defined cases: a null text has no words; documents without a source form a
source of their own, ordered last; documents without an id share one draw;
repeated rows are taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.shared import carries_columns, pieces, small_side, stored

#: Sizes count whatever stands between ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def text_size(text: str | Column = "text") -> Column:
    return F.size(pieces(text, WHITE_SPACE)).cast("bigint")


def source_targets(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: source, source_size, target (both in words).

    ``weights`` are dealt to the sources in code-point order and repeat. The
    targets solve ``sum(min(max_repeats * size, level * weight)) = all words``:
    sources that reach their limit form a prefix when ordered by limit over
    weight, so running sums give the level.
    """
    sizes = docs.groupBy("source").agg(F.sum(text_size()).alias("source_size"))
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source",
        "source_size",
        F.get(dealt, rank % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("limit"),
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("level", left_over / F.sum("weight").over(later))
    # The first source below its limit sets the level for all that follow it.
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("common", level).select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.col("limit")).alias("target"),
    )


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes the document."""
    side = small_side(stored(targets)).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    own = docs.drop("source_size", "target", "copies")
    return (
        own.join(side, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("copies", copies.cast("int"))
    )


@carries_columns("doc_id", "source", "text")
def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each copy taken."""
    taken = with_copies(docs, source_targets(docs, weights, max_repeats))
    repeated = taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)
