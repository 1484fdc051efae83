"""Writing and reading warehouse tables.

Raw (bronze) tables are Parquet partitioned by ``partition_date``; a load
replaces exactly the dates it delivers and leaves every other date alone.
Cleaned and published tables are rebuilt in full on every refresh.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("record_timestamp", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_record_id", T.StringType()),
        T.StructField("partition_date", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)
# Bounds the size of any one output file, however large a slice or table grows.
MAX_RECORDS_PER_FILE = 5_000_000
# Payloads grow many times when they are parsed and sorted. A file of several row groups can be read by several tasks.
RAW_ROW_GROUP_BYTES = 16 * 1024 * 1024


def replace_date_slices(bronze: DataFrame, path: str) -> None:
    """Replace the ``partition_date`` slices present in ``bronze``.

    Dynamic partition overwrite stages the new files and swaps in only the
    slices that received rows, so other dates stay untouched and a rerun of the
    same load rewrites the same slices with the same rows.
    """
    (
        bronze.select(*BRONZE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("parquet.block.size", RAW_ROW_GROUP_BYTES)
        .partitionBy("partition_date")
        .parquet(path)
    )


def clear_date_slices(spark: SparkSession, path: str, dates: Iterable[str]) -> None:
    """Overwrite the given date slices with no rows (a load that delivered nothing)."""
    data_schema = T.StructType([f for f in BRONZE_SCHEMA.fields if f.name != "partition_date"])
    for date in sorted(set(dates)):
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/partition_date={date}")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A raw table with its fixed schema; ``partition_date`` stays text.

    A table that was never written reads as empty rather than failing, so a
    feed that has not delivered yet still yields its (empty) layers.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a table in full and return it read back from storage."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
