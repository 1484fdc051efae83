"""Where a run's deliveries come from: Parquet tables, or the files as they were received."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockyard.sources import csv_feed, responses
from stockyard.sources.feeds import FeedSpec, read_feed


@dataclass
class Inputs:
    """Deliveries, topics and saved responses in a folder of Parquet tables."""

    spark: SparkSession
    tables_dir: str
    with_market: bool = True

    def feed(self, spec: FeedSpec) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, spec)

    def topics(self) -> DataFrame:
        return responses.read_topics(self.spark, self.tables_dir)

    def search(self) -> DataFrame:
        return responses.read_search(self.spark, self.tables_dir)

    def videos(self) -> DataFrame:
        return responses.read_videos(self.spark, self.tables_dir)

    def comments(self) -> DataFrame:
        return responses.read_comments(self.spark, self.tables_dir)


@dataclass
class FileInputs(Inputs):
    """The same inputs as header CSV and JSON Lines files.

    ``tables_dir`` holds one folder per feed (``sales_feed``, ...) and per kind
    of response (``search_responses``, ...). Below it, folders name what a file
    cannot say itself: ``batch_id=…/logical_date=…/ingested_at=…``. A delivery
    may be split into any number of files. ``topic_list`` holds the one topic
    file; a topic's place in it decides which topic a shared video belongs to.
    """

    def feed(self, spec: FeedSpec) -> DataFrame:
        return csv_feed.read_deliveries(self.spark, f"{self.tables_dir}/{spec.table}", spec)

    def topics(self) -> DataFrame:
        return csv_feed.read_topic_file(self.spark, f"{self.tables_dir}/topic_list")

    def search(self) -> DataFrame:
        return responses.read_search_json(self.spark, f"{self.tables_dir}/search_responses")

    def videos(self) -> DataFrame:
        return responses.read_videos_json(self.spark, f"{self.tables_dir}/video_responses")

    def comments(self) -> DataFrame:
        return responses.read_comments_json(self.spark, f"{self.tables_dir}/comment_responses")
