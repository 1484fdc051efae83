"""Saved API responses of the market side feed and the search-topic list.

Each response table holds one saved call per row: the three delivery columns,
the id of the request (topic or video), and the response ``items`` as landed.
Explicit nested schemas are used on read so a drifting file can never change
the types the flattening code sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockyard.sources.feeds import table_path

_S = T.StringType()

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("topic_id", _S),
        T.StructField("query", _S),
        T.StructField("language", _S),
    ]
)

_DELIVERY = [
    T.StructField("batch_id", _S),
    T.StructField("logical_date", _S),
    T.StructField("ingested_at", T.TimestampNTZType()),
]

SEARCH_SCHEMA = T.StructType(
    _DELIVERY
    + [
        T.StructField("topic_id", _S),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType([T.StructField("id", T.StructType([T.StructField("videoId", _S)]))])
            ),
        ),
    ]
)

VIDEO_ITEM = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("channelTitle", _S),
                    T.StructField("title", _S),
                    T.StructField("publishedAt", _S),
                ]
            ),
        ),
        T.StructField(
            "statistics",
            T.StructType(
                [
                    T.StructField("viewCount", _S),
                    T.StructField("likeCount", _S),
                    T.StructField("commentCount", _S),
                ]
            ),
        ),
    ]
)

VIDEO_SCHEMA = T.StructType(
    _DELIVERY + [T.StructField("topic_id", _S), T.StructField("items", T.ArrayType(VIDEO_ITEM))]
)

COMMENT_ITEM = T.StructType(
    [
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField(
                        "topLevelComment",
                        T.StructType(
                            [
                                T.StructField("id", _S),
                                T.StructField(
                                    "snippet",
                                    T.StructType(
                                        [
                                            T.StructField("textDisplay", _S),
                                            T.StructField("likeCount", T.LongType()),
                                            T.StructField("publishedAt", _S),
                                        ]
                                    ),
                                ),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)

COMMENT_SCHEMA = T.StructType(
    _DELIVERY
    + [
        T.StructField("video_id", _S),
        T.StructField("error", _S),
        T.StructField("items", T.ArrayType(COMMENT_ITEM)),
    ]
)


def read_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, "topic_list"))


def read_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SEARCH_SCHEMA).parquet(table_path(tables_dir, "search_responses"))


def read_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(VIDEO_SCHEMA).parquet(table_path(tables_dir, "video_responses"))


def read_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COMMENT_SCHEMA).parquet(table_path(tables_dir, "comment_responses"))


def read_search_json(spark: SparkSession, path: str) -> DataFrame:
    """Search responses landed as JSON Lines."""
    return spark.read.schema(SEARCH_SCHEMA).json(path)


def read_videos_json(spark: SparkSession, path: str) -> DataFrame:
    """Video-detail responses landed as JSON Lines."""
    return spark.read.schema(VIDEO_SCHEMA).json(path)


def read_comments_json(spark: SparkSession, path: str) -> DataFrame:
    """Comment-thread responses landed as JSON Lines."""
    return spark.read.schema(COMMENT_SCHEMA).json(path)
