"""Comment responses as a stream: running distinct comment counts per video.

Comment-thread responses arrive in load order; the search and video-detail
responses they refer to are static tables. Each micro-batch is flattened
exactly as the batch job does (first 20 threads, error responses skipped,
only attributed and detailed videos) with a stream-static join, and a
streaming aggregation keeps per video the set of comment ids and runs seen.
The sets live in the checkpointed state store, so a restart resumes them.
Their size per video has a fixed bound whatever the data size: a run lands at
most 20 threads per video, so a video's set holds at most 20 ids per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators import market
from stockyard.session import configure, ensure_checkpoint_dir
from stockyard.sources.responses import COMMENT_SCHEMA


def comment_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(COMMENT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def running_comment_counts(comments: DataFrame, owners: DataFrame) -> DataFrame:
    """Per video: distinct comment ids and runs ever landed, and the latest run (streaming-safe)."""
    threads = market.comment_thread_items(comments)
    rows = threads.join(owners.drop("logical_date", "topic_id"), ["batch_id", "video_id"], "inner")
    # Sets leave out NULL ids, while a run counts whatever its comments hold.
    return rows.groupBy("video_id").agg(
        F.collect_set("comment_id").alias("comment_ids"),
        F.collect_set("batch_id").alias("batch_ids"),
        F.max(F.struct("ingested_at", "batch_id")).alias("last"),
    )


def start_comment_counts(
    spark: SparkSession,
    landing_dir: str,
    details: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the per-video counts under ``output_path`` as responses arrive; read them with ``comment_counts``.

    ``details`` is worked out once, when the stream starts.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    counts = running_comment_counts(comment_stream(spark, landing_dir), market.video_owners(details).checkpoint())

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # Only videos whose counts changed in this micro-batch are handed over.
        batch.where(F.size("comment_ids") > 0).select(
            "video_id",
            F.size("comment_ids").cast("bigint").alias("n_comments"),
            F.size("batch_ids").cast("bigint").alias("n_runs"),
            F.col("last.batch_id").alias("last_batch"),
        ).write.mode("overwrite").parquet(f"{output_path}/epoch={epoch_id:012d}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def comment_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Each video's counts as of the last micro-batch that changed them."""
    columns = ("n_comments", "n_runs", "last_batch")
    schema = "video_id string, n_comments bigint, n_runs bigint, last_batch string, epoch string"
    written = spark.read.schema(schema).parquet(output_path)
    last = written.groupBy("video_id").agg(F.max(F.struct("epoch", *columns)).alias("last"))
    return last.select("video_id", *[f"last.{c}" for c in columns])
