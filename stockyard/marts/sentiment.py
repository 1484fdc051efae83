"""Sentiment and willingness to pay in comments, followed per topic and week.

Both scores run from -1 to 1 and weigh words of one kind against the other:
praise against complaints, and readiness to buy against price worries. A
comment without such words has no score and leaves the means alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# English and Indonesian, the languages of the comments.
PRAISE = (
    "amazing", "best", "excellent", "fast", "good", "great", "happy", "honest", "love", "nice", "perfect",
    "bagus", "cepat", "hebat", "keren", "mantap", "puas", "suka",
)
COMPLAINTS = (
    "awful", "bad", "broken", "disappointed", "fake", "hate", "poor", "slow", "terrible", "worst",
    "buruk", "jelek", "kecewa", "lambat", "palsu", "rusak",
)
READY_TO_PAY = ("affordable", "buy", "buying", "order", "value", "worth", "beli", "layak", "pesan", "terjangkau")
PRICE_WORRIES = ("expensive", "inflation", "overpriced", "pricey", "kemahalan", "mahal", "naik")


def _balance(words: Column, good: Sequence[str], bad: Sequence[str]) -> Column:
    n_good = F.size(F.filter(words, lambda w: w.isin(*good)))
    n_bad = F.size(F.filter(words, lambda w: w.isin(*bad)))
    return F.when(n_good + n_bad > 0, (n_good - n_bad) / (n_good + n_bad))


def scored_comments(comments: DataFrame) -> DataFrame:
    """``comments`` with sentiment and willingness_to_pay."""
    words = comments.withColumn("_words", F.split(F.lower("comment_text"), r"[^\p{L}]+"))
    return words.select(
        *comments.columns,
        _balance(F.col("_words"), PRAISE, COMPLAINTS).alias("sentiment"),
        _balance(F.col("_words"), READY_TO_PAY, PRICE_WORRIES).alias("willingness_to_pay"),
    )


def weekly_sentiment(comments: DataFrame) -> DataFrame:
    """Mean scores per topic and week (from Monday), and their change since the topic's previous week with comments."""
    weekly = (
        scored_comments(comments.where(F.col("published_at").isNotNull()))
        .groupBy("topic_id", F.to_date(F.date_trunc("week", "published_at")).alias("week"))
        .agg(
            F.count("*").alias("n_comments"),
            F.avg("sentiment").alias("sentiment"),
            F.avg("willingness_to_pay").alias("willingness_to_pay"),
        )
    )
    by_week = Window.partitionBy("topic_id").orderBy("week")
    return weekly.select(
        "*",
        *[(F.col(c) - F.lag(c).over(by_week)).alias(f"{c}_change") for c in ("sentiment", "willingness_to_pay")],
    )
