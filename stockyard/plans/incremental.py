"""Cleaned tables that take in each delivery without being rebuilt.

A stored table keeps, for every delivery, the delivery's own newest version of
each record. Files are partitioned by delivery and bucketed by record key. Taking
in a delivery writes that delivery's rows and nothing else; a replaced delivery
is no longer read. The cleaned table is the newest version of each key among the
deliveries that count, and since the buckets already hold each key's versions together,
neither reading it nor comparing it before and after a delivery shuffles the stored rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import silver, staging
from stockyard.operators.landing import feed_envelope, latest_per_date, list_deliveries, select_deliveries
from stockyard.plans.warehouse import run_concurrently
from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import DAILY_STOCK, PRODUCT, PURCHASING, SALES, FeedSpec, read_feed


@dataclass(frozen=True)
class CleanedPlan:
    """How a feed becomes a cleaned table; a newest version without a product removes its key if ``drops_keys``."""

    spec: FeedSpec
    stage: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    drops_keys: bool


PLANS = {
    "silver_product": CleanedPlan(PRODUCT, staging.stage_product, ("product_id",), silver.PRODUCT_COLUMNS, False),
    "silver_purchasing": CleanedPlan(
        PURCHASING, staging.stage_purchasing, ("po_line_id",), silver.PURCHASING_COLUMNS, True
    ),
    "silver_sales": CleanedPlan(SALES, staging.stage_sales, ("sales_id",), silver.SALES_COLUMNS, True),
    "silver_daily_stock": CleanedPlan(
        DAILY_STOCK, staging.stage_daily_stock, ("product_id", "stock_date"), silver.STOCK_COLUMNS, False
    ),
}


class StoredTable:
    """One cleaned table, stored as the catalog table ``name`` under ``path``."""

    def __init__(self, spark: SparkSession, plan: CleanedPlan, name: str, path: str, buckets: int):
        self.spark, self.plan, self.name, self.path, self.buckets = spark, plan, name, path, buckets

    def append(self, rows: DataFrame, delivery: int) -> None:
        """Write the newest version of each key in a delivery's rows; other files stay as they are."""
        plan = self.plan
        staged = plan.stage(feed_envelope(rows, plan.spec, payload_as_json=False))
        if not plan.drops_keys:
            staged = staged.where(F.col("product_id").isNotNull())
        values = [c for c in plan.columns if c not in plan.keys]
        newest = F.max(F.struct("ingestion_timestamp", *values)).alias("newest")
        # A key may be NULL, and a bucketed join needs one that isn't.
        key = F.to_json(F.struct(*plan.keys)).alias("row_key")
        own = staged.groupBy(*plan.keys).agg(newest).select(key, *plan.keys, "newest.*", F.lit(delivery).alias("delivery"))
        (
            own.repartition(self.buckets, "row_key")
            .write.mode("append")
            .partitionBy("delivery")
            .bucketBy(self.buckets, "row_key")
            .option("path", self.path)
            .saveAsTable(self.name)
        )

    def _rows(self, deliveries: Iterable[int]) -> DataFrame:
        return self.spark.table(self.name).where(F.col("delivery").isin(sorted(deliveries)))

    def _newest(self, deliveries: Iterable[int]):
        """The newest version among some deliveries, NULL if the cleaned table has no row for the key."""
        values = [c for c in self.plan.columns if c not in self.plan.keys]
        version = F.struct("ingestion_timestamp", *values, *self.plan.keys)
        return F.max(F.when(F.col("delivery").isin(sorted(deliveries)), version))

    def _there(self, version: str):
        return F.col(f"{version}.product_id" if self.plan.drops_keys else version).isNotNull()

    def rows(self, current: Iterable[int]) -> DataFrame:
        """The cleaned table when the ``current`` deliveries count."""
        newest = self._rows(current).groupBy("row_key").agg(self._newest(current).alias("new"))
        return newest.where(self._there("new")).select([F.col(f"new.{c}").alias(c) for c in self.plan.columns])

    def versions_of_touched(self, before: set[int], after: set[int]) -> DataFrame:
        """``old`` and ``new`` version of each key in a delivery that came or went between ``before`` and ``after``."""
        touched = self._rows(before ^ after).select("row_key")
        both = self._rows(before | after).join(touched, "row_key", "left_semi")
        return both.groupBy("row_key").agg(self._newest(before).alias("old"), self._newest(after).alias("new"))

    def changes(self, before: set[int], after: set[int]) -> tuple[int, int, int]:
        """Keys inserted, updated and deleted when the deliveries that count change from ``before`` to ``after``."""
        old, new = self._there("old"), self._there("new")
        values = [F.struct(*[F.col(f"{side}.{c}") for c in self.plan.columns]) for side in ("old", "new")]
        return tuple(
            self.versions_of_touched(before, after)
            .agg(F.count_if(new & ~old), F.count_if(old & new & ~values[0].eqNullSafe(values[1])), F.count_if(old & ~new))
            .first()
        )


def merge_deliveries(table: StoredTable, feed: DataFrame) -> tuple[list[tuple], set[int]]:
    """Take in a feed's deliveries in load order: what each changed, and the deliveries that count in the end."""
    deliveries = list_deliveries(feed)
    current, n_rows, report = set(), 0, []
    for i, delivery in enumerate(deliveries):
        table.append(select_deliveries(feed, [delivery]), i)
        kept = latest_per_date(deliveries[: i + 1])
        after = {k for k, d in enumerate(deliveries[: i + 1]) if d in kept}
        inserted, updated, deleted = table.changes(current, after)
        current, n_rows = after, n_rows + inserted - deleted
        report.append((delivery.batch_id, delivery.ingested_at, inserted, updated, deleted, n_rows))
    return report, current


def incremental_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery of the four core feeds into stored cleaned tables and report what each changed."""
    configure(spark)
    run, folder = uuid.uuid4().hex[:12], new_work_dir(spark, "incremental")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merge(name: str, plan: CleanedPlan) -> list[tuple]:
        table = StoredTable(spark, plan, f"{name}_{run}", f"{folder}/{name}", buckets)
        return [(name, *row) for row in merge_deliveries(table, read_feed(spark, tables_dir, plan.spec))[0]]

    reports = run_concurrently({name: (lambda n=name, p=plan: merge(n, p)) for name, plan in PLANS.items()})
    return spark.createDataFrame(
        [row for report in reports.values() for row in report],
        "table_name string, batch_id string, ingested_at timestamp_ntz, "
        "n_inserted bigint, n_updated bigint, n_deleted bigint, n_rows bigint",
    )
