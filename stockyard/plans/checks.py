"""Quality-check jobs over the written warehouse of a folder of delivered tables.

The checks read the landed raw tables and the published tables as written
(``stockyard.plans.published``), the way the daily gate sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import gold, quality
from stockyard.plans.publish import fresh_warehouse
from stockyard.plans.published import published_tables, raw_tables


def all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {**raw_tables(spark, tables_dir), **published_tables(spark, tables_dir)}


def raw_record_key_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records without a record key, per landed table."""
    return quality.evaluate(raw_tables(spark, tables_dir), quality.RAW_KEY_CHECKS)


def gold_not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.evaluate(published_tables(spark, tables_dir), quality.NOT_NULL_CHECKS)


def gold_unique_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.evaluate(published_tables(spark, tables_dir), quality.UNIQUE_CHECKS)


def gold_relationship_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.evaluate(published_tables(spark, tables_dir), quality.RELATIONSHIP_CHECKS)


def gold_missing_and_duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.evaluate(published_tables(spark, tables_dir), quality.MISSING_AND_DUPLICATE_CHECKS)


def business_rule_failed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.evaluate(published_tables(spark, tables_dir), quality.BUSINESS_RULE_CHECKS)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 43 checks with severities, written as a report and audited.

    The gate raises when a check fails; this job records that outcome in the
    audit log and returns the written report so it can be inspected.
    """
    wh = fresh_warehouse(spark, "quality_gate")
    report_path = f"{wh.root}/quality/gate_results"
    try:
        with wh.audit.step("quality_gate", "quality_gate"):
            return quality.quality_gate(all_tables(spark, tables_dir), quality.ALL_CHECKS, report_path)
    except quality.QualityGateFailed as failed:
        return failed.report


def quarantine_rule_breaking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-breaking sales, purchasing and stock rows, written to a quarantine table."""
    wh = fresh_warehouse(spark, "quarantine")
    rows = quality.rule_breaking_rows(published_tables(spark, tables_dir))
    path = f"{wh.root}/quality/quarantine"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stock_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-day pairs appearing more than once in the published stock fact."""
    stock = published_tables(spark, tables_dir)["fact_daily_stock"]
    return quality.grain_duplicates(stock, ["product_id", "date_day"]).select(
        "product_id", "date_day", F.col("n_rows").cast("bigint")
    )


def reconcile_measures(
    fact_sales: DataFrame, silver_sales: DataFrame, fact_purchasing: DataFrame, silver_purchasing: DataFrame
) -> DataFrame:
    """Published measures against a recomputation from the cleaned rows, per fact and currency."""
    sales = fact_sales.select("sales_id", "sale_currency", F.col("net_revenue").alias("published")).join(
        silver_sales.select("sales_id", gold.net_revenue().alias("recomputed")), "sales_id", "left"
    )
    purchasing = fact_purchasing.select("po_line_id", F.col("total_cost").alias("published")).join(
        silver_purchasing.select("po_line_id", "purch_currency", gold.total_cost().alias("recomputed")),
        "po_line_id",
        "left",
    )

    def summary(df: DataFrame, fact: str, currency: str) -> DataFrame:
        return df.groupBy(F.col(currency).alias("currency")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("published").cast("decimal(38,6)")).alias("published_sum"),
            F.sum(F.col("recomputed").cast("decimal(38,6)")).alias("recomputed_sum"),
            F.count_if(~F.col("published").eqNullSafe(F.col("recomputed"))).alias("mismatched"),
        ).select(F.lit(fact).alias("fact"), "currency", "n_rows", "published_sum", "recomputed_sum", "mismatched")

    out = summary(sales, "sales", "sale_currency").unionByName(summary(purchasing, "purchasing", "purch_currency"))
    return out.select(
        "fact",
        "currency",
        F.col("n_rows").cast("bigint"),
        F.col("published_sum").cast("decimal(38,6)"),
        F.col("recomputed_sum").cast("decimal(38,6)"),
        F.col("mismatched").cast("bigint"),
    )


def revenue_and_cost_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = published_tables(spark, tables_dir)
    return reconcile_measures(
        tables["fact_sales"], tables["silver_sales"], tables["fact_purchasing"], tables["silver_purchasing"]
    )
