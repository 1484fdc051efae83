"""The written warehouse: raw tables, cleaned and published tables, audit log.

One root folder holds every table (``bronze/<source>``, ``silver/<table>``,
``gold/<table>``, ``audit/pipeline_runs``); the paths are derived here so jobs
never hard-code them. The load, rebuild and publish steps are separate
functions so a scheduler can run them as separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import gold, market, silver, staging
from stockyard.operators.landing import LoadResult, land_feed
from stockyard.session import configure
from stockyard.sources.feeds import FeedSpec
from stockyard.storage.audit import AuditLog, utcnow
from stockyard.storage.tables import clear_date_slices, full_refresh, read_bronze, replace_date_slices

# Independent table writes are submitted as concurrent Spark jobs.
WRITE_CONCURRENCY = 4

BRONZE_SOURCES = ("product", "purchasing", "sales", "daily_stock", "youtube_videos", "youtube_comments")


@dataclass
class MarketLoad:
    runs: list[market.MarketRun]
    kept: list[market.MarketRun]
    videos: int
    comments: int
    errors: int


class Warehouse:
    """Paths and load/rebuild steps of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.audit = AuditLog(spark, f"{self.root}/audit/pipeline_runs")

    def bronze_path(self, source: str) -> str:
        return f"{self.root}/bronze/{source}"

    def silver_path(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def bronze(self, source: str) -> DataFrame:
        return read_bronze(self.spark, self.bronze_path(source))

    # loads
    def land(self, feed: DataFrame, spec: FeedSpec) -> LoadResult:
        return land_feed(self.spark, feed, spec, self.bronze_path(spec.source_name), self.audit)

    def land_market(
        self,
        topics: DataFrame,
        search: DataFrame,
        videos: DataFrame,
        comments: DataFrame,
    ) -> MarketLoad:
        """Land the current run of every logical date in ``search`` into the two raw tables.

        A date whose current run found nothing is emptied. Audited per run:
        videos plus comments as processed, comment error responses as failed.
        """
        runs = market.market_runs(search)
        kept = market.latest_runs(runs)
        kept_frame = market.runs_frame(self.spark, kept)
        hits = market.topic_search_hits(topics, search)
        details = market.flatten_video_details(market.first_topic_wins(hits), videos, topics)
        details = details.join(
            F.broadcast(kept_frame.select("batch_id", "logical_date")), ["batch_id", "logical_date"], "left_semi"
        )
        # The attributed, detailed videos of the kept runs (at most topics x 10 per
        # run) feed three writes and the error count; keep them instead of
        # re-running the search attribution each time.
        details = details.persist()
        threads = market.flatten_comment_threads(details, comments)
        start = utcnow()
        dates = sorted({r.logical_date for r in kept})
        try:
            replace_date_slices(market.video_records(details, kept_frame), self.bronze_path("youtube_videos"))
            replace_date_slices(market.comment_records(threads, kept_frame), self.bronze_path("youtube_comments"))
            # A date whose current run produced no rows has nothing to swap in; clear it.
            landed_v = _count_by_batch(self.bronze("youtube_videos").where(F.col("partition_date").isin(dates)))
            landed_c = _count_by_batch(self.bronze("youtube_comments").where(F.col("partition_date").isin(dates)))
            # A run may find something on one of its dates and nothing on another.
            for source in ("youtube_videos", "youtube_comments"):
                landed = self.bronze(source).select("batch_id", "partition_date").distinct().collect()
                found = {(r.batch_id, r.partition_date) for r in landed}
                empty = [r.logical_date for r in kept if (r.batch_id, r.logical_date) not in found]
                clear_date_slices(self.spark, self.bronze_path(source), empty)
            failed = _count_by_batch(market.error_responses(details, comments))
        except BaseException as exc:
            details.unpersist()
            for r in kept:
                self.audit.append(r.batch_id, "load_market", start, utcnow(), "failed", 0, 0, f"{type(exc).__name__}: {exc}")
            raise
        details.unpersist()
        end = utcnow()
        for r in kept:
            v, c, e = landed_v.get(r.batch_id, 0), landed_c.get(r.batch_id, 0), failed.get(r.batch_id, 0)
            self.audit.append(r.batch_id, "load_market", start, end, "success", v + c, e)
        return MarketLoad(runs, kept, sum(landed_v.values()), sum(landed_c.values()), sum(failed.values()))

    # rebuilds
    def rebuild_silver(self, names=None, run_id: str = "rebuild") -> dict[str, DataFrame]:
        """Rebuild cleaned tables in full from the raw tables (all of them by default)."""
        names = list(names or SILVER_PLANS)

        def build(name: str) -> DataFrame:
            source, stage_fn, silver_fn = SILVER_PLANS[name]
            return full_refresh(silver_fn(stage_fn(self.bronze(source))), self.silver_path(name))

        with self.audit.step(run_id, "rebuild_silver"):
            return run_concurrently({name: (lambda n=name: build(n)) for name in names})

    def rebuild_gold(self, silver_tables: dict[str, DataFrame], names=None, run_id: str = "rebuild") -> dict[str, DataFrame]:
        """Rebuild published tables in full from the given cleaned tables."""
        names = list(names or GOLD_PLANS)

        def build(name: str) -> DataFrame:
            source, gold_fn = GOLD_PLANS[name]
            plan = gold_fn(self.spark) if source is None else gold_fn(silver_tables[source])
            return full_refresh(plan, self.gold_path(name))

        with self.audit.step(run_id, "rebuild_gold"):
            return run_concurrently({name: (lambda n=name: build(n)) for name in names})

    def published(self) -> dict[str, DataFrame]:
        """The published tables as written."""
        from stockyard.plans.layers import PUBLISHED_TABLES

        return {name: self.spark.read.parquet(self.gold_path(name)) for name in PUBLISHED_TABLES}

    def raw_tables(self) -> dict[str, DataFrame]:
        return {f"bronze_{s}": self.bronze(s) for s in BRONZE_SOURCES}


SILVER_PLANS = {
    "silver_product": ("product", staging.stage_product, silver.silver_product),
    "silver_purchasing": ("purchasing", staging.stage_purchasing, silver.silver_purchasing),
    "silver_sales": ("sales", staging.stage_sales, silver.silver_sales),
    "silver_daily_stock": ("daily_stock", staging.stage_daily_stock, silver.silver_daily_stock),
    "silver_youtube_videos": ("youtube_videos", staging.stage_youtube_videos, silver.silver_youtube_videos),
    "silver_youtube_comments": ("youtube_comments", staging.stage_youtube_comments, silver.silver_youtube_comments),
}

GOLD_PLANS = {
    "dim_product": ("silver_product", gold.dim_product),
    "dim_date": (None, gold.dim_date),
    "fact_sales": ("silver_sales", gold.fact_sales),
    "fact_purchasing": ("silver_purchasing", gold.fact_purchasing),
    "fact_daily_stock": ("silver_daily_stock", gold.fact_daily_stock),
    "fact_youtube_videos": ("silver_youtube_videos", gold.fact_youtube_videos),
    "fact_youtube_comments": ("silver_youtube_comments", gold.fact_youtube_comments),
}


def run_concurrently(tasks: dict[str, Callable[[], DataFrame]], workers: int = WRITE_CONCURRENCY) -> dict:
    """Run independent write tasks as concurrent Spark jobs; re-raise the first failure."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _count_by_batch(df: DataFrame) -> dict[str, int]:
    """Row counts per batch (one small aggregate; at most one row per run)."""
    return {r.batch_id: int(r["count"]) for r in df.groupBy("batch_id").count().collect()}

