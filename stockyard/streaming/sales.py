"""Sales deliveries as a stream: continuous landing, upsert of the cleaned table, daily totals.

Deliveries arrive in a landing folder, each as one or more files. A file stream
with ``maxFilesPerTrigger`` turns them into micro-batches and ``foreachBatch``
applies the same idempotent steps the batch jobs use, so a micro-batch re-run
after a stop rewrites exactly what it wrote before. The checkpoint records
which files were processed, so a restart neither skips nor repeats a delivery.

The upsert keeps under its root:

* ``versions``: the typed rows that arrived, per micro-batch (epoch), in a table
  bucketed by line. All versions of a line lie in one bucket, so looking for the
  latest one reads the stored rows but never shuffles them;
* ``loads``: the logical dates and load times that arrived, per epoch;
* ``totals``: what each epoch adds to the lines and quantities of each day.

A version counts while its load is the last one of its logical date. ``compact``
folds the versions that count into one partition, from which later micro-batches
and readers start.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.operators import silver, staging
from stockyard.operators.landing import current_rows, feed_envelope, list_deliveries
from stockyard.session import configure
from stockyard.sources.feeds import SALES
from stockyard.storage.audit import AuditLog, utcnow
from stockyard.storage.tables import BRONZE_SCHEMA, MAX_RECORDS_PER_FILE, path_exists, replace_date_slices

DELIVERY = ("logical_date", "ingestion_timestamp")
_LOAD = "logical_date string, ingestion_timestamp timestamp_ntz"
_LINE = (
    f"{_LOAD}, sales_id string, product_id string, customer_id string, channel_id string, order_date date, qty int, "
    "unit_price decimal(18,3), discount_rate decimal(18,3), sale_currency string"
)
_TOTALS = "order_date date, n_lines bigint, total_qty bigint, n_qty bigint"


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Sales deliveries read as a stream with the fixed all-text feed schema."""
    return (
        spark.readStream.schema(SALES.schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def land_arrivals(
    batch: DataFrame, epoch: int, arrivals_path: str, bronze_path: str, audit: AuditLog | None = None
) -> None:
    """Land one micro-batch, which may hold only some files of a delivery.

    Arrived rows are kept per micro-batch. Each logical date that the batch
    touches gets the rows of its last-loaded delivery from all batches so far,
    so files of one delivery add up, and a batch run twice changes nothing.
    """
    spark, start = batch.sparkSession, utcnow()
    name = f"{epoch:012d}"
    feed_envelope(batch, SALES).write.mode("overwrite").partitionBy("partition_date").parquet(
        f"{arrivals_path}/epoch={name}"
    )
    schema = StructType([*BRONZE_SCHEMA.fields, StructField("epoch", StringType())])
    arrived = spark.read.schema(schema).parquet(arrivals_path).where(F.col("epoch") <= name)
    touched = arrived.where(F.col("epoch") == name).select("partition_date").distinct()
    current = current_rows(
        arrived.join(F.broadcast(touched), "partition_date", "left_semi"), "partition_date", "ingestion_timestamp"
    )
    replace_date_slices(current, bronze_path)
    if audit is not None:
        for d in list_deliveries(batch):
            audit.append(d.batch_id, f"load_{SALES.source_name}", start, utcnow(), "success", d.rows, 0)


def start_landing(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    audit_path: str | None = None,
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Land arriving files of sales deliveries into the raw sales table.

    The rows that arrived are kept beside the raw table, in ``<bronze_path>_arrivals``.
    Every micro-batch rewrites the slices it adds to, so ``files_per_trigger``
    should cover the files of a usual delivery.
    """
    configure(spark)
    audit = AuditLog(spark, audit_path) if audit_path else None

    def land(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            land_arrivals(batch, epoch_id, f"{bronze_path.rstrip('/')}_arrivals", bronze_path, audit)

    writer = delivery_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _epoch_name(epoch: int) -> str:
    return f"{epoch:012d}"


def _write_epoch(df: DataFrame, folder: str, name: str, by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.partitionBy(*by).parquet(f"{folder}/epoch={name}")


def _read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All epochs of a folder with their name as ``epoch``; empty if nothing was written yet."""
    schema = f"{schema}, epoch string"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def _latest_epoch(spark: SparkSession, folder: str, below: str | None = None) -> str | None:
    """The name of the newest epoch (before ``below``) under ``folder`` that was written to its end."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder}/epoch=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    names = [f.getPath().getParent().getName().removeprefix("epoch=") for f in found]
    return max((n for n in names if below is None or n < below), default=None)


def _versions_table(spark: SparkSession, root: str) -> tuple[str, int]:
    """The catalog's name for the stored versions, and their number of buckets, which the first start sets for good."""
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = f"{root}/buckets"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        spark.createDataFrame([(wanted,)], "buckets int").write.mode("overwrite").parquet(kept)
    buckets = spark.read.schema("buckets int").parquet(kept).first().buckets
    name = f"sales_versions_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    location = f"{root}/versions".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"create table if not exists {name} ({_LINE}, folded boolean, epoch string) using parquet "
        f"options (partitionOverwriteMode 'dynamic') partitioned by (folded, epoch) "
        f"clustered by (sales_id) into {buckets} buckets location '{location}'"
    )
    spark.catalog.refreshTable(name)
    return name, buckets


def _write_versions(lines: DataFrame, root: str, epoch: str, folded: bool) -> None:
    """Store lines as one partition of the versions, in place of what an earlier attempt left there."""
    name, buckets = _versions_table(lines.sparkSession, root)
    lines = lines.select(*DELIVERY, *silver.SALES_COLUMNS, F.lit(folded).alias("folded"), F.lit(epoch).alias("epoch"))
    lines.repartition(buckets, "sales_id").write.insertInto(name, overwrite=True)


def _versions(spark: SparkSession, root: str, epoch: str, fold: str | None) -> DataFrame:
    """The versions that arrived up to ``epoch``, those up to ``fold`` as folded."""
    rows = spark.table(_versions_table(spark, root)[0])
    arrived = ~F.col("folded") & (F.col("epoch") <= epoch)
    if fold is None:
        return rows.where(arrived)
    return rows.where((arrived & (F.col("epoch") > fold)) | (F.col("folded") & (F.col("epoch") == fold)))


def _last_loads(loads: DataFrame, flag: str) -> DataFrame:
    """The last load of each logical date, marked by ``flag``."""
    last = loads.groupBy("logical_date").agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    return last.withColumn(flag, F.lit(True))


def _latest(counts: str) -> Column:
    """The latest version of a line among those marked by ``counts``; ties go to the greater values."""
    version = F.struct("ingestion_timestamp", *silver.SALES_COLUMNS[1:])
    return F.max(F.when(F.col(counts), version))


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> None:
    """Add one micro-batch of deliveries to the stored versions and work out what it adds to the daily totals.

    A line's latest version before and after the micro-batch are compared. They
    also differ where a delivery replaces an earlier one of its logical date
    that had supplied the line.
    """
    name = _epoch_name(epoch)
    lines = staging.stage_sales(feed_envelope(batch, SALES, payload_as_json=False), with_logical_date=True)
    _write_versions(lines, root, name, folded=False)
    versions = _versions(spark, root, name, _latest_epoch(spark, f"{root}/folds", below=name))
    arrived = versions.where(F.col("epoch") == name)
    _write_epoch(arrived.select(*DELIVERY).distinct(), f"{root}/loads", name)

    loads = _read_epochs(spark, f"{root}/loads", _LOAD).where(F.col("epoch") <= name)
    # A row per logical date and load.
    for flag, known in (("was", loads.where(F.col("epoch") < name)), ("counts", loads)):
        versions = versions.join(F.broadcast(_last_loads(known, flag)), list(DELIVERY), "left")
    # Rows of this micro-batch may belong to a load that an earlier one began.
    versions = versions.withColumn("was", F.col("was") & (F.col("epoch") < name))
    both = versions.groupBy("sales_id").agg(_latest("was").alias("old"), _latest("counts").alias("new"))
    sides = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("line")) for sign, side in ((-1, "old"), (1, "new"))]
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(F.array(*sides)))
    counted = changed.select("sign", "line.*").where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    totals = counted.groupBy("order_date").agg(
        F.sum("sign").alias("n_lines"),
        F.coalesce(F.sum(F.col("sign").cast("bigint") * F.col("qty")), F.lit(0)).alias("total_qty"),
        F.coalesce(F.sum(F.when(F.col("qty").isNotNull(), F.col("sign"))), F.lit(0)).alias("n_qty"),
    )
    _write_epoch(totals, f"{root}/totals", name)


def _current_versions(spark: SparkSession, root: str, epoch: str, fold: str | None) -> DataFrame:
    """The stored versions whose load is the last one of its logical date."""
    loads = _read_epochs(spark, f"{root}/loads", _LOAD).where(F.col("epoch") <= epoch)
    return _versions(spark, root, epoch, fold).join(F.broadcast(_last_loads(loads, "counts")), list(DELIVERY))


def compact(spark: SparkSession, root: str) -> None:
    """Fold all versions that still count into one partition; run it while no upsert is writing.

    Folders that the fold makes redundant are left to the storage's retention rules.
    """
    name = _latest_epoch(spark, f"{root}/totals")
    if name is not None:
        before = _latest_epoch(spark, f"{root}/folds", below=name)
        _write_versions(_current_versions(spark, root, name, before), root, name, folded=True)
        # Written last, this marks the fold as complete.
        _write_epoch(spark.createDataFrame([(name,)], "folded string"), f"{root}/folds", name)


def start_upsert(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Upsert each arriving delivery into the cleaned sales lines and the daily totals.

    Every micro-batch reads the versions stored so far, so
    ``files_per_trigger`` should cover the files of a usual delivery.
    """
    configure(spark)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(batch.sparkSession, output_root, batch, epoch_id)

    writer = delivery_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_sales(spark: SparkSession, output_root: str) -> DataFrame:
    """The cleaned sales table after the micro-batches so far."""
    name = _latest_epoch(spark, f"{output_root}/totals")
    if name is None:
        return spark.createDataFrame([], _LINE).select(*silver.SALES_COLUMNS)
    current = _current_versions(spark, output_root, name, _latest_epoch(spark, f"{output_root}/folds"))
    latest = current.groupBy("sales_id").agg(_latest("counts").alias("new"))
    return latest.select("sales_id", "new.*").where(F.col("product_id").isNotNull()).select(*silver.SALES_COLUMNS)


def daily_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """Per-day line counts and quantities of the cleaned table, as maintained by the stream."""
    summed = _read_epochs(spark, f"{output_root}/totals", _TOTALS).groupBy("order_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "total_qty", "n_qty")]
    )
    quantity = F.when(F.col("n_qty") > 0, F.col("total_qty"))
    return summed.where("n_lines != 0").select("order_date", "n_lines", quantity.alias("total_qty"))
