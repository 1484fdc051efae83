"""Landing feed deliveries into raw envelope tables.

A raw record is a fixed seven-column envelope around the delivered row:
source name, load time, business time, batch id, record key, logical date and
the row itself as a JSON object. Loading deliveries in ``ingested_at`` order
and replacing a logical date's slice on every load leaves, for each date, only
the rows of its last-loaded delivery; ``current_rows`` computes that final
state directly so a replay of many deliveries writes each kept row once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.casts import to_date
from stockyard.functions.nulls import missing_to_null
from stockyard.functions.records import json_payload, record_key
from stockyard.sources.feeds import FeedSpec
from stockyard.storage.audit import AuditLog
from stockyard.storage.tables import replace_date_slices


@dataclass(frozen=True)
class Delivery:
    batch_id: str
    logical_date: str
    ingested_at: dt.datetime
    rows: int


def list_deliveries(feed: DataFrame) -> list[Delivery]:
    """Deliveries in load order with their row counts (a tiny aggregate)."""
    rows = (
        feed.groupBy("batch_id", "logical_date", "ingested_at")
        .count()
        .orderBy("ingested_at", "batch_id", "logical_date")
        .collect()
    )
    return [Delivery(r.batch_id, r.logical_date, r.ingested_at, int(r["count"])) for r in rows]


def latest_per_date(deliveries: Sequence[Delivery]) -> list[Delivery]:
    """The deliveries that end up current: per logical date, the last-loaded one(s)."""
    last: dict[str, dt.datetime] = {}
    for d in deliveries:
        if d.logical_date not in last or d.ingested_at > last[d.logical_date]:
            last[d.logical_date] = d.ingested_at
    return [d for d in deliveries if d.ingested_at == last[d.logical_date]]


def select_deliveries(feed: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Rows of ``feed`` that belong to ``deliveries``, by literal filters that reach the Parquet scan."""
    belongs = F.lit(False)
    for d in deliveries:
        loaded = F.col("ingested_at") == F.lit(d.ingested_at).cast("timestamp_ntz")
        belongs = belongs | ((F.col("batch_id") == d.batch_id) & (F.col("logical_date") == d.logical_date) & loaded)
    return feed.where(belongs)


def current_rows(feed: DataFrame, date: str = "logical_date", loaded: str = "ingested_at") -> DataFrame:
    """Rows of the last-loaded delivery of each logical date, found by one aggregate and a semi-join.

    The aggregate has one row per date and is broadcast. A shuffle by date would
    put a whole delivery into one task, and the first one holds most of a feed.
    """
    last = feed.groupBy(date).agg(F.max(loaded).alias(loaded))
    return feed.join(F.broadcast(last), [date, loaded], "left_semi")


def feed_envelope(feed: DataFrame, spec: FeedSpec, payload_as_json: bool = True) -> DataFrame:
    """Wrap delivered feed rows in the raw envelope.

    Missing-value tokens become NULL first, so the key, the business time and
    the payload all see real NULLs. Business time is the feed's date at
    midnight (a date that cannot be parsed fails the load), or the load time
    for a feed without one. ``payload_as_json=False`` keeps the payload as a
    struct for plans that read it straight back in the same job.
    """
    clean = feed.select(
        "batch_id",
        "logical_date",
        "ingested_at",
        *[missing_to_null(c).alias(c) for c in spec.columns],
    )
    if spec.business_time:
        business = to_date(spec.business_time).cast("timestamp_ntz")
    else:
        business = F.col("ingested_at")
    payload = json_payload(spec.columns) if payload_as_json else F.struct(*spec.columns)
    return clean.select(
        F.lit(spec.source_name).alias("source_name"),
        F.col("ingested_at").alias("ingestion_timestamp"),
        business.alias("record_timestamp"),
        F.col("batch_id"),
        record_key(spec.key).alias("source_record_id"),
        F.col("logical_date").alias("partition_date"),
        payload.alias("payload"),
    )


def landed_feed(feed: DataFrame, spec: FeedSpec, payload_as_json: bool = True) -> DataFrame:
    """The raw table a replay of every delivery in ``feed`` leaves, without writing it."""
    return feed_envelope(current_rows(feed), spec, payload_as_json)


@dataclass(frozen=True)
class LoadResult:
    deliveries: list[Delivery]
    kept: list[Delivery]

    @property
    def rows_written(self) -> int:
        return sum(d.rows for d in self.kept)


def land_feed(
    spark: SparkSession,
    feed: DataFrame,
    spec: FeedSpec,
    bronze_path: str,
    audit: AuditLog | None = None,
) -> LoadResult:
    """Load every delivery in ``feed`` into the raw table at ``bronze_path``.

    Only the logical dates delivered are replaced; each keeps the rows of its
    last-loaded delivery, and loading the same deliveries again rewrites the
    same rows. One audit row is appended per delivery, with its row count.
    """
    deliveries = list_deliveries(feed)
    kept = latest_per_date(deliveries)
    start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    task = f"load_{spec.source_name}"
    try:
        replace_date_slices(feed_envelope(current_rows(feed), spec), bronze_path)
    except BaseException as exc:
        if audit is not None:
            end = dt.datetime.now(dt.UTC).replace(tzinfo=None)
            error = f"{type(exc).__name__}: {exc}"
            audit.append_all([(d.batch_id, task, start, end, "failed", 0, 0, error) for d in deliveries])
        raise
    end = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if audit is not None:
        audit.append_all([(d.batch_id, task, start, end, "success", d.rows, 0, None) for d in deliveries])
    return LoadResult(deliveries, kept)
