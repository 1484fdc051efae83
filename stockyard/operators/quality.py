"""Declarative data-quality checks and the quality gate.

A check is a value (table, kind, column or rule) evaluated to one result row
``(table_name, check_name, failures, outcome)``; it passes when ``failures``
is 0. Kinds:

* ``not_null`` / ``missing_count``: rows whose column is NULL (empty text is
  not missing).
* ``unique`` / ``duplicate_count``: distinct non-NULL values that occur more
  than once (not the surplus rows).
* ``relationships``: child rows whose non-NULL key matches no parent value.
* ``failed_rows``: rows where a business rule is true (a NULL rule is not a
  failure).

Evaluation shares work: all row-count checks on one table are one aggregate
over one scan, a column checked for both uniqueness and duplicates is grouped
once, and relationship checks group the child keys before the anti join so
a hot key (one product holding a large share of the sales) is collapsed by
map-side partial aggregation instead of landing in one join task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

ROW_KINDS = ("not_null", "missing_count", "failed_rows")
VALUE_KINDS = ("unique", "duplicate_count")


@dataclass(frozen=True)
class Check:
    table: str
    kind: str
    column: str  # the checked column, or the rule text for failed_rows
    parent_table: str | None = None
    parent_column: str | None = None
    warn_above: int | None = None  # failures up to this count warn instead of fail

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"


def not_null(table: str, column: str) -> Check:
    return Check(table, "not_null", column)


def unique(table: str, column: str) -> Check:
    return Check(table, "unique", column)


def relationships(table: str, column: str, parent_table: str, parent_column: str) -> Check:
    return Check(table, "relationships", column, parent_table, parent_column)


def missing_count(table: str, column: str) -> Check:
    return Check(table, "missing_count", column)


def duplicate_count(table: str, column: str) -> Check:
    return Check(table, "duplicate_count", column)


def failed_rows(table: str, rule: str) -> Check:
    return Check(table, "failed_rows", rule)


RAW_TABLES = (
    "bronze_product",
    "bronze_purchasing",
    "bronze_sales",
    "bronze_daily_stock",
    "bronze_youtube_videos",
    "bronze_youtube_comments",
)

RAW_KEY_CHECKS = tuple(not_null(t, "source_record_id") for t in RAW_TABLES)

NOT_NULL_CHECKS = (
    not_null("dim_product", "product_id"),
    not_null("dim_date", "date_day"),
    not_null("fact_sales", "sales_id"),
    not_null("fact_sales", "product_id"),
    not_null("fact_purchasing", "po_line_id"),
    not_null("fact_purchasing", "product_id"),
    not_null("fact_daily_stock", "product_id"),
    not_null("fact_daily_stock", "date_day"),
    not_null("fact_youtube_videos", "video_id"),
    not_null("fact_youtube_comments", "comment_id"),
    not_null("fact_youtube_comments", "video_id"),
)

UNIQUE_CHECKS = (
    unique("dim_product", "product_id"),
    unique("dim_date", "date_day"),
    unique("fact_sales", "sales_id"),
    unique("fact_purchasing", "po_line_id"),
    unique("fact_youtube_videos", "video_id"),
    unique("fact_youtube_comments", "comment_id"),
)

RELATIONSHIP_CHECKS = (
    relationships("fact_sales", "product_id", "dim_product", "product_id"),
    relationships("fact_purchasing", "product_id", "dim_product", "product_id"),
    relationships("fact_daily_stock", "product_id", "dim_product", "product_id"),
    relationships("fact_youtube_comments", "video_id", "fact_youtube_videos", "video_id"),
)

MISSING_AND_DUPLICATE_CHECKS = (
    missing_count("fact_sales", "product_id"),
    duplicate_count("fact_sales", "sales_id"),
    missing_count("fact_purchasing", "product_id"),
    duplicate_count("fact_purchasing", "po_line_id"),
    missing_count("fact_daily_stock", "product_id"),
    missing_count("dim_product", "product_id"),
    duplicate_count("dim_product", "product_id"),
    duplicate_count("fact_youtube_videos", "video_id"),
    missing_count("fact_youtube_comments", "comment_text"),
    duplicate_count("fact_youtube_comments", "comment_id"),
)

# Business rules: a row fails when the rule is true.
BUSINESS_RULES = (
    ("fact_sales", "qty < 0"),
    ("fact_sales", "unit_price < 0"),
    ("fact_purchasing", "qty_received > qty_ordered"),
    ("fact_purchasing", "receipt_date < order_date"),
    ("fact_daily_stock", "on_hand_qty < 0"),
    ("fact_youtube_videos", "view_count < 0"),
)
BUSINESS_RULE_CHECKS = tuple(failed_rows(t, r) for t, r in BUSINESS_RULES)

ALL_CHECKS = (
    RAW_KEY_CHECKS
    + NOT_NULL_CHECKS
    + UNIQUE_CHECKS
    + RELATIONSHIP_CHECKS
    + MISSING_AND_DUPLICATE_CHECKS
    + BUSINESS_RULE_CHECKS
)


def _row_count_expr(check: Check):
    if check.kind == "failed_rows":
        return F.count_if(F.coalesce(F.expr(check.column), F.lit(False)))
    return F.count_if(F.col(check.column).isNull())


def _table_row_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """All row-count checks of one table in one aggregate, unpivoted to rows."""
    aggs = [_row_count_expr(c).cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)]
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{c.name.replace(chr(39), chr(39) * 2)}', c{i}" for i, c in enumerate(checks))
    return one.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stacked}) AS (check_name, failures)"),
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Count of distinct non-NULL values occurring more than once (one row)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (one row)."""
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).count()
    parents = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return keys.join(parents, "_k", "left_anti").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("failures")
    )


def evaluate(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` into one result row per check."""
    checks = list(checks)
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_KINDS:
            by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        parts.append(_table_row_checks(tables[table], table, cs))
    grouped: dict[tuple[str, str], DataFrame] = {}
    for c in checks:
        if c.kind in VALUE_KINDS:
            key = (c.table, c.column)
            if key not in grouped:
                grouped[key] = repeated_values(tables[c.table], c.column)
            parts.append(grouped[key].select(F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"), "failures"))
        elif c.kind == "relationships":
            orphans = orphan_rows(tables[c.table], c.column, tables[c.parent_table], c.parent_column)
            parts.append(orphans.select(F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"), "failures"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], RESULT_SCHEMA)
    results = reduce(DataFrame.unionByName, parts)
    warn = {(c.table, c.name): c.warn_above for c in checks if c.warn_above is not None}
    outcome = F.when(F.col("failures") == 0, "pass")
    for (t, n), limit in warn.items():
        outcome = outcome.when(
            (F.col("table_name") == t) & (F.col("check_name") == n) & (F.col("failures") <= limit), "warn"
        )
    return results.select(
        "table_name", "check_name", F.col("failures").cast("bigint"), outcome.otherwise("fail").alias("outcome")
    )


SEVERITY = {"pass": 0, "warn": 1, "fail": 2}


def with_severity(results: DataFrame) -> DataFrame:
    sev = F.when(F.col("outcome") == "pass", 0).when(F.col("outcome") == "warn", 1).otherwise(2)
    return results.withColumn("severity", sev.cast("int"))


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when any check fails."""

    def __init__(self, failed: list[tuple[str, str, int]], report: DataFrame | None = None):
        names = ", ".join(f"{t}.{c}={n}" for t, c, n in failed)
        super().__init__(f"{len(failed)} quality check(s) failed: {names}")
        self.failed = failed
        self.report = report


def quality_gate(
    tables: Mapping[str, DataFrame],
    checks: Iterable[Check] = ALL_CHECKS,
    report_path: str | None = None,
) -> DataFrame:
    """Evaluate every check, write the report, and raise when the worst severity is 2.

    Every check is evaluated even when an earlier one fails; pass (0) and warn
    (1) let the run continue. Only the small report reaches the Spark driver.
    """
    report = with_severity(evaluate(tables, checks))
    if report_path is not None:
        report.coalesce(1).write.mode("overwrite").parquet(report_path)
        report = report.sparkSession.read.schema(report.schema).parquet(report_path)
    rows = report.where(F.col("severity") >= 2).select("table_name", "check_name", "failures").collect()
    if rows:
        raise QualityGateFailed([(r.table_name, r.check_name, r.failures) for r in rows], report)
    return report


# Row-level views of the same rules.
def rule_row_keys() -> dict:
    """Row key of each table with row-level rules (stock: product|day, NULL day gives NULL)."""
    return {
        "fact_sales": F.col("sales_id"),
        "fact_purchasing": F.col("po_line_id"),
        "fact_daily_stock": F.concat(F.col("product_id"), F.lit("|"), F.date_format("date_day", "yyyy-MM-dd")),
    }


def rule_breaking_rows(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str]] = BUSINESS_RULES) -> DataFrame:
    """Every row that breaks a rule, tagged with table, rule, row key and product."""
    parts = []
    keys = rule_row_keys()
    for table, rule in rules:
        if table not in keys:
            continue
        df = tables[table]
        parts.append(
            df.where(F.coalesce(F.expr(rule), F.lit(False))).select(
                F.lit(table).alias("table_name"),
                F.lit(rule).alias("rule"),
                keys[table].alias("row_key"),
                F.col("product_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def grain_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring in more than one row (NULL counts as one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)
