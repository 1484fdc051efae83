"""Market side feed: saved search, video-detail and comment-thread responses.

A run (one ``batch_id``) searched every topic, fetched details for the videos
it kept, and fetched comment threads for each detailed video. These operators
rebuild that run as joins and windows over the saved responses:

* ``topic_search_hits``: the first ``limit`` hits per topic and run.
* ``first_topic_wins``: a video found by several topics belongs to the first
  topic in file order; a later topic gets no replacement hit.
* ``flatten_video_details`` / ``flatten_comment_threads``: one text row per
  detailed video, and up to ``limit`` comment threads per video; an error
  response skips the comments but keeps the video.
* ``market_runs`` / ``latest_runs``: which run is current for each logical date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.casts import to_utc_ntz
from stockyard.functions.records import json_payload

SEARCH_LIMIT = 10
COMMENT_LIMIT = 20


def topic_positions(topics: DataFrame) -> DataFrame:
    """One row per topic id: its first line in the topic file and that line's query."""
    first = topics.where(F.col("topic_id").isNotNull()).groupBy("topic_id").agg(
        F.min_by(F.struct("line_no", "query"), "line_no").alias("t")
    )
    return first.select("topic_id", F.col("t.line_no").alias("topic_pos"), F.col("t.query").alias("query"))


def topic_search_hits(topics: DataFrame, search: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Up to ``limit`` hits per topic and run, in response order (``hit_pos`` from 1).

    Exact repeats of a saved response count once. A topic missing from the
    topic list keeps its hits with NULL position and query.
    """
    hits = search.select(
        "batch_id",
        "logical_date",
        "topic_id",
        F.posexplode(F.slice("items", 1, limit)).alias("pos", "item"),
    ).select(
        "batch_id",
        "logical_date",
        "topic_id",
        (F.col("pos") + 1).cast("int").alias("hit_pos"),
        F.col("item.id.videoId").alias("video_id"),
    ).distinct()
    return hits.join(topic_positions(topics), "topic_id", "left").select(
        "batch_id", "logical_date", "topic_id", "topic_pos", "query", "hit_pos", "video_id"
    )


def first_topic_wins(hits: DataFrame) -> DataFrame:
    """Each (run, video) goes to the hit with the smallest topic position, then hit position."""
    w = Window.partitionBy("batch_id", "video_id").orderBy(
        F.col("topic_pos").asc_nulls_last(),
        F.col("hit_pos").asc(),
        F.col("topic_id").asc_nulls_last(),
        F.col("logical_date").asc_nulls_last(),
    )
    return (
        hits.where(F.col("video_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("batch_id", "logical_date", "video_id", "topic_id", "topic_pos", "hit_pos")
    )


def video_items(videos: DataFrame) -> DataFrame:
    """Detail items of the saved video responses, one row per distinct item."""
    return (
        videos.select("batch_id", "topic_id", F.explode("items").alias("it"))
        .select(
            "batch_id",
            "topic_id",
            F.col("it.id").alias("video_id"),
            F.col("it.snippet.channelTitle").alias("channel_title"),
            F.col("it.snippet.title").alias("title"),
            F.col("it.snippet.publishedAt").alias("published_at"),
            F.col("it.statistics.viewCount").alias("view_count"),
            F.col("it.statistics.likeCount").alias("like_count"),
            F.col("it.statistics.commentCount").alias("comment_count"),
        )
        .distinct()
    )


def flatten_video_details(winners: DataFrame, videos: DataFrame, topics: DataFrame) -> DataFrame:
    """Attributed videos with a detail item from the same run and topic, as text fields."""
    details = winners.join(video_items(videos), ["batch_id", "topic_id", "video_id"], "inner")
    return details.join(topic_positions(topics).select("topic_id", "query"), "topic_id", "left").select(
        "batch_id",
        "logical_date",
        "video_id",
        "topic_id",
        "query",
        "channel_title",
        "title",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
    )


def comment_thread_items(comments: DataFrame, limit: int = COMMENT_LIMIT) -> DataFrame:
    """The first ``limit`` threads of every successful comment response, one row per thread.

    Stateless (no de-duplication), so it also runs on a stream of responses.
    """
    return (
        comments.where(F.col("error").isNull())
        .select("batch_id", "video_id", "ingested_at", F.posexplode(F.slice("items", 1, limit)).alias("pos", "it"))
        .select(
            "batch_id",
            "video_id",
            "ingested_at",
            (F.col("pos") + 1).cast("int").alias("thread_pos"),
            F.col("it.snippet.topLevelComment.id").alias("comment_id"),
            F.col("it.snippet.topLevelComment.snippet.textDisplay").alias("text"),
            F.col("it.snippet.topLevelComment.snippet.likeCount").alias("like_count"),
            F.col("it.snippet.topLevelComment.snippet.publishedAt").alias("published_at"),
        )
    )


def video_owners(details: DataFrame) -> DataFrame:
    """(run, video) -> attributed topic, one row each."""
    return details.select("batch_id", "logical_date", "video_id", "topic_id").distinct()


def flatten_comment_threads(details: DataFrame, comments: DataFrame, limit: int = COMMENT_LIMIT) -> DataFrame:
    """Up to ``limit`` top-level comments per detailed video and run, in response order.

    Exact copies of a saved response count once.
    """
    threads = comment_thread_items(comments, limit).drop("ingested_at").distinct()
    return threads.join(video_owners(details), ["batch_id", "video_id"], "inner").select(
        "batch_id",
        "logical_date",
        "video_id",
        "thread_pos",
        "comment_id",
        "topic_id",
        "text",
        "like_count",
        "published_at",
    )


def error_responses(details: DataFrame, comments: DataFrame) -> DataFrame:
    """Comment calls for detailed videos that came back with an HTTP error (one per call)."""
    owners = details.select("batch_id", "video_id").distinct()
    return (
        comments.where(F.col("error").isNotNull())
        .select("batch_id", "video_id", "error")
        .distinct()
        .join(owners, ["batch_id", "video_id"], "left_semi")
    )


@dataclass(frozen=True)
class MarketRun:
    batch_id: str
    logical_date: str
    run_time: dt.datetime


def market_runs(search: DataFrame) -> list[MarketRun]:
    """Every (run, logical date) pair with the run's time: the earliest search call of the run.

    The time belongs to the whole run (``batch_id``), so a stray response that
    carries another logical date never makes its run look later than it was.
    """
    times = search.groupBy("batch_id").agg(F.min("ingested_at").alias("run_time"))
    pairs = search.select("batch_id", "logical_date").distinct()
    rows = (
        pairs.join(times, "batch_id")
        .orderBy("run_time", "batch_id", "logical_date")
        .collect()
    )
    return [MarketRun(r.batch_id, r.logical_date, r.run_time) for r in rows]


def latest_runs(runs: Sequence[MarketRun]) -> list[MarketRun]:
    """Per logical date, the run that loaded last."""
    last: dict[str, dt.datetime] = {}
    for r in runs:
        if r.logical_date not in last or r.run_time > last[r.logical_date]:
            last[r.logical_date] = r.run_time
    return [r for r in runs if r.run_time == last[r.logical_date]]


def runs_frame(spark, runs: Sequence[MarketRun]) -> DataFrame:
    """Runs as a small DataFrame (its size is the length of ``runs``)."""
    return spark.createDataFrame(
        [(r.batch_id, r.logical_date, r.run_time) for r in runs],
        "batch_id string, logical_date string, run_time timestamp_ntz",
    )


def video_records(details: DataFrame, runs: DataFrame, payload_as_json: bool = True) -> DataFrame:
    """Raw video records of the given runs (``runs``: batch_id, logical_date, run_time)."""
    rows = details.join(F.broadcast(runs), ["batch_id", "logical_date"], "inner")
    fields = [
        "video_id",
        "topic_id",
        "query",
        "channel_title",
        "title",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
    ]
    payload = json_payload(fields) if payload_as_json else F.struct(*fields)
    return rows.select(
        F.lit("youtube_videos").alias("source_name"),
        F.col("run_time").alias("ingestion_timestamp"),
        to_utc_ntz("published_at").alias("record_timestamp"),
        "batch_id",
        F.col("video_id").alias("source_record_id"),
        F.col("logical_date").alias("partition_date"),
        payload.alias("payload"),
    )


def comment_records(threads: DataFrame, runs: DataFrame, payload_as_json: bool = True) -> DataFrame:
    """Raw comment records of the given runs; ``like_count`` stays a JSON number."""
    rows = threads.join(F.broadcast(runs), ["batch_id", "logical_date"], "inner")
    fields = ["comment_id", "video_id", "topic_id", "text", "like_count", "published_at"]
    payload = json_payload(fields) if payload_as_json else F.struct(*fields)
    return rows.select(
        F.lit("youtube_comments").alias("source_name"),
        F.col("run_time").alias("ingestion_timestamp"),
        to_utc_ntz("published_at").alias("record_timestamp"),
        "batch_id",
        F.col("comment_id").alias("source_record_id"),
        F.col("logical_date").alias("partition_date"),
        payload.alias("payload"),
    )
