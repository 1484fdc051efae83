"""Append-only run audit log: one row per task outcome."""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockyard.storage.tables import path_exists

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

PIPELINE_NAME = "supply_chain_daily_refresh"


def utcnow() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass
class StepOutcome:
    """Counts a task reports back before its audit row is written."""

    processed: int = 0
    failed: int = 0


class AuditLog:
    """Audit rows appended to a Parquet table; existing rows are never rewritten."""

    def __init__(self, spark: SparkSession, path: str, pipeline_name: str = PIPELINE_NAME):
        self.spark = spark
        self.path = path
        self.pipeline_name = pipeline_name
        # Appends from concurrent tasks of one run go through one writer at a time.
        self._lock = threading.Lock()

    def append(
        self,
        run_id: str,
        task_id: str,
        start: dt.datetime,
        end: dt.datetime,
        status: str,
        processed: int = 0,
        failed: int = 0,
        error: str | None = None,
    ) -> None:
        self.append_all([(run_id, task_id, start, end, status, processed, failed, error)])

    def append_all(self, outcomes: Sequence[tuple]) -> None:
        """Append several outcomes, each with the values that ``append`` takes, in one write."""
        rows = [(self.pipeline_name, *o[:5], int(o[5]), int(o[6]), o[7]) for o in outcomes]
        if rows:
            with self._lock:
                self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    @contextmanager
    def step(self, run_id: str, task_id: str) -> Iterator[StepOutcome]:
        """Audit the enclosed task: success with its counts, or failure with the error, re-raised."""
        outcome = StepOutcome()
        start = utcnow()
        try:
            yield outcome
        except BaseException as exc:
            self.append(run_id, task_id, start, utcnow(), "failed", 0, 0, f"{type(exc).__name__}: {exc}")
            raise
        self.append(run_id, task_id, start, utcnow(), "success", outcome.processed, outcome.failed)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
