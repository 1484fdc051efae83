"""The quality-check jobs restated as plain SQL (DuckDB dialect), for tests.

Built on the layer expressions of ``publish_sql``; one SELECT per check,
combined with UNION ALL.
"""

from __future__ import annotations

from stockyard.operators import quality
from stockyard.plans.publish_sql import with_layers


def _outcome(expr: str) -> str:
    return f"CASE WHEN {expr} = 0 THEN 'pass' ELSE 'fail' END"


def _check_sql(c: quality.Check) -> str:
    name = c.name.replace("'", "''")
    head = f"SELECT '{c.table}' AS table_name, '{name}' AS check_name"
    if c.kind in ("not_null", "missing_count"):
        n = f"count(*) FILTER (WHERE {c.column} IS NULL)"
        return f"{head}, CAST({n} AS BIGINT) AS failures, {_outcome(n)} AS outcome FROM {c.table}"
    if c.kind == "failed_rows":
        n = f"count(*) FILTER (WHERE {c.column})"
        return f"{head}, CAST({n} AS BIGINT) AS failures, {_outcome(n)} AS outcome FROM {c.table}"
    if c.kind in ("unique", "duplicate_count"):
        n = (
            f"(SELECT count(*) FROM (SELECT {c.column} FROM {c.table} WHERE {c.column} IS NOT NULL "
            f"GROUP BY {c.column} HAVING count(*) > 1))"
        )
        return f"{head}, CAST({n} AS BIGINT) AS failures, {_outcome(n)} AS outcome"
    if c.kind == "relationships":
        n = (
            f"(SELECT count(*) FROM {c.table} ch WHERE ch.{c.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {c.parent_table} p WHERE p.{c.parent_column} = ch.{c.column}))"
        )
        return f"{head}, CAST({n} AS BIGINT) AS failures, {_outcome(n)} AS outcome"
    raise ValueError(c.kind)


def checks_sql(checks) -> str:
    return with_layers("\nUNION ALL\n".join(_check_sql(c) for c in checks))


RAW_RECORD_KEY_NOT_NULL_SQL = checks_sql(quality.RAW_KEY_CHECKS)
GOLD_NOT_NULL_CHECKS_SQL = checks_sql(quality.NOT_NULL_CHECKS)
GOLD_UNIQUE_CHECKS_SQL = checks_sql(quality.UNIQUE_CHECKS)
GOLD_RELATIONSHIP_CHECKS_SQL = checks_sql(quality.RELATIONSHIP_CHECKS)
GOLD_MISSING_AND_DUPLICATE_COUNTS_SQL = checks_sql(quality.MISSING_AND_DUPLICATE_CHECKS)
BUSINESS_RULE_FAILED_ROWS_SQL = checks_sql(quality.BUSINESS_RULE_CHECKS)
QUALITY_GATE_SQL = (
    "SELECT *, CAST(CASE WHEN outcome = 'pass' THEN 0 WHEN outcome = 'warn' THEN 1 ELSE 2 END AS INTEGER) AS severity "
    f"FROM ({checks_sql(quality.ALL_CHECKS)})"
)

QUARANTINE_RULE_BREAKING_ROWS_SQL = with_layers(
    "\nUNION ALL\n".join(
        [
            "SELECT 'fact_sales' AS table_name, 'qty < 0' AS rule, sales_id AS row_key, product_id FROM fact_sales WHERE qty < 0",
            "SELECT 'fact_sales', 'unit_price < 0', sales_id, product_id FROM fact_sales WHERE unit_price < 0",
            "SELECT 'fact_purchasing', 'qty_received > qty_ordered', po_line_id, product_id FROM fact_purchasing "
            "WHERE qty_received > qty_ordered",
            "SELECT 'fact_purchasing', 'receipt_date < order_date', po_line_id, product_id FROM fact_purchasing "
            "WHERE receipt_date < order_date",
            "SELECT 'fact_daily_stock', 'on_hand_qty < 0', product_id || '|' || strftime(date_day, '%Y-%m-%d'), "
            "product_id FROM fact_daily_stock WHERE on_hand_qty < 0",
        ]
    )
)

STOCK_GRAIN_DUPLICATES_SQL = with_layers(
    "SELECT product_id, date_day, CAST(count(*) AS BIGINT) AS n_rows FROM fact_daily_stock "
    "GROUP BY product_id, date_day HAVING count(*) > 1"
)

REVENUE_AND_COST_RECONCILIATION_SQL = with_layers(
    """
SELECT 'sales' AS fact, f.sale_currency AS currency, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(f.net_revenue) AS DECIMAL(38,6)) AS published_sum,
       CAST(sum(CAST(CAST(CAST(s.qty AS DECIMAL(10,0)) * s.unit_price AS DECIMAL(28,3))
                * CAST(1 - coalesce(s.discount_rate, 0) AS DECIMAL(10,3)) AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS recomputed_sum,
       CAST(count(*) FILTER (WHERE f.net_revenue IS DISTINCT FROM
            CAST(CAST(CAST(s.qty AS DECIMAL(10,0)) * s.unit_price AS DECIMAL(28,3))
                 * CAST(1 - coalesce(s.discount_rate, 0) AS DECIMAL(10,3)) AS DECIMAL(38,6))) AS BIGINT) AS mismatched
FROM fact_sales f LEFT JOIN silver_sales s USING (sales_id)
GROUP BY f.sale_currency
UNION ALL
SELECT 'purchasing', s.purch_currency, CAST(count(*) AS BIGINT),
       CAST(sum(f.total_cost) AS DECIMAL(38,6)),
       CAST(sum(CAST(CAST(s.qty_ordered AS DECIMAL(10,0)) * s.unit_cost AS DECIMAL(29,3))) AS DECIMAL(38,6)),
       CAST(count(*) FILTER (WHERE f.total_cost IS DISTINCT FROM
            CAST(CAST(s.qty_ordered AS DECIMAL(10,0)) * s.unit_cost AS DECIMAL(29,3))) AS BIGINT)
FROM fact_purchasing f LEFT JOIN silver_purchasing s USING (po_line_id)
GROUP BY s.purch_currency
"""
)

CHECKS_SQL = {
    "raw_record_key_not_null": RAW_RECORD_KEY_NOT_NULL_SQL,
    "gold_not_null_checks": GOLD_NOT_NULL_CHECKS_SQL,
    "gold_unique_checks": GOLD_UNIQUE_CHECKS_SQL,
    "gold_relationship_checks": GOLD_RELATIONSHIP_CHECKS_SQL,
    "gold_missing_and_duplicate_counts": GOLD_MISSING_AND_DUPLICATE_COUNTS_SQL,
    "business_rule_failed_rows": BUSINESS_RULE_FAILED_ROWS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "quarantine_rule_breaking_rows": QUARANTINE_RULE_BREAKING_ROWS_SQL,
    "stock_grain_duplicates": STOCK_GRAIN_DUPLICATES_SQL,
    "revenue_and_cost_reconciliation": REVENUE_AND_COST_RECONCILIATION_SQL,
}
