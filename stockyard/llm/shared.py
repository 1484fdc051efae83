"""Small helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir

#: What stands between words; a word is a run of ASCII letters, digits and characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Most rows that are broadcast; each row holds a few numbers, so this is tens of megabytes.
BROADCAST_ROWS = 500_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row.

    A column named inside the lambda of ``transform`` or ``filter`` may be
    computed again for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), use)[0]


def pieces(text: str | Column, between: str) -> Column:
    """The non-empty pieces of a text around a separator pattern; none for a null text."""
    # Splitting is several times faster than collecting the matches of the opposite pattern.
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between, -1), "")


def carries_columns(*read: str):
    """For an operator on documents that reads only the named columns: all others pass through untouched.

    They travel in one struct, so their names can't clash with those that the
    operator uses. Columns that the operator adds replace any of the same name.
    """

    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            others = [c for c in docs.columns if c not in read]
            if not others:
                return work(docs, *args, **options)
            packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("_carried")
            done = work(docs.select(*read, packed), *args, **options)
            added = [c for c in done.columns if c not in (*read, "_carried")]
            own = [F.col(c) if c in read else F.col("_carried")[c].alias(c) for c in docs.columns if c not in added]
            return done.select(*own, *added)

        return run

    return decorate


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    Spark removes the files when the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (stored, few narrow columns) marked for broadcast if its counted rows allow it.

    Beyond ``rows`` the join is left to Spark, which shuffles and splits hot keys.
    """
    return F.broadcast(df) if df.count() <= rows else df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
