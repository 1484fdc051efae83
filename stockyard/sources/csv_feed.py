"""Header CSV deliveries read as text.

Every column is read with a fixed all-text schema (no type inference), doubled
quotes inside a quoted field are read as one quote, and cells that are empty
or exactly a missing-value token become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.nulls import missing_to_null
from stockyard.sources.feeds import DELIVERY_COLUMNS, FeedSpec


def _read_text(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, multi_line: bool) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        # Keep cells exactly as written; NULL comes only from the token rule.
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    multi_line: bool = False,
    with_source_file: bool = False,
) -> DataFrame:
    """Read header CSV files whose columns are ``columns``, all as text.

    ``with_source_file`` adds the path of the file each row came from, so a
    caller can attribute rows to the delivery that file carried.

    ``multi_line`` allows line breaks inside quoted fields; it stops Spark from
    splitting a file, so leave it off for large files without such fields.
    """
    df = _read_text(spark, paths, T.StructType([T.StructField(c, T.StringType()) for c in columns]), multi_line)
    cols = [missing_to_null(c).alias(c) for c in columns]
    if with_source_file:
        cols.append(F.col("_metadata.file_path").alias("source_file"))
    return df.select(*cols)


def read_deliveries(spark: SparkSession, path: str, spec: FeedSpec, multi_line: bool = True) -> DataFrame:
    """Every CSV delivery of a feed, with the delivery columns taken from the folder names.

    Quoted line breaks are allowed by default, so files are the unit of work:
    a large delivery should come as several files.
    """
    cells = [missing_to_null(c).alias(c) for c in spec.columns]
    return _read_text(spark, path, spec.schema, multi_line).select(*DELIVERY_COLUMNS, *cells)


def read_topic_file(spark: SparkSession, path: str) -> DataFrame:
    """The search topics of one header CSV file (topic_id, query, language), numbered in file order."""
    rows = csv_scan(spark, path, ("topic_id", "query", "language"), multi_line=True)
    # One file that is not split is one partition, whose ids count its rows.
    return rows.select(F.monotonically_increasing_id().alias("line_no"), "topic_id", "query", "language")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as header CSV files, quoting every field; NULL becomes an empty field."""
    (
        df.write.partitionBy(*partition_by)
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )
