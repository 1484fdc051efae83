"""Reports on rows worked out by hand: replaced deliveries, runs of two dates, products without a category."""

from __future__ import annotations

import datetime as dt

from stockyard.marts.history import delivery_change_summary
from stockyard.marts.inventory import stock_turnover_by_category
from stockyard.marts.payloads import delivered_types, payload_schema_drift
from stockyard.operators import staging
from stockyard.operators.landing import feed_envelope, land_feed
from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import SALES
from stockyard.storage.audit import AuditLog


def sales_rows(spark):
    """Date d1 is delivered by a, then again by b; c delivers another date."""

    def row(batch, date, hour, sale, qty):
        return (batch, date, dt.datetime(2026, 1, 1, hour), sale, "p", "C", "CH", "2025-05-01", qty, "2.5", None, "EUR")

    rows = [row("a", "d1", 1, "s1", "1"), row("a", "d1", 1, "s2", "1"), row("b", "d1", 2, "s1", "1")]
    rows += [row("b", "d1", 2, None, "1"), row("c", "d2", 3, "s1", "2"), row("c", "d2", 3, "s2", "1")]
    return spark.createDataFrame(rows, SALES.schema)


def test_keys_of_a_replaced_delivery_are_new_again(spark):
    configure(spark)
    staged = staging.stage_sales(feed_envelope(sales_rows(spark), SALES, payload_as_json=False), with_logical_date=True)
    found = {r.batch_id: (r.rows, r.n_new, r.n_changed, r.n_unchanged, r.null_keys) for r in delivery_change_summary(staged).collect()}
    assert found == {"a": (2, 2, 0, 0, 0), "b": (2, 0, 0, 1, 1), "c": (2, 1, 1, 0, 0)}


def test_every_delivery_of_a_load_is_audited_with_its_rows(spark):
    configure(spark)
    folder = new_work_dir(spark, "audit")
    audit = AuditLog(spark, f"{folder}/audit")
    land_feed(spark, sales_rows(spark), SALES, f"{folder}/sales", audit)
    found = {(r.run_id, r.status, r.records_processed, r.error_message) for r in audit.read().collect()}
    assert found == {("a", "success", 2, None), ("b", "success", 2, None), ("c", "success", 2, None)}


RUNS = "batch_id string, logical_date string"


def test_products_without_a_category_have_a_turnover(spark):
    day = dt.date(2025, 3, 4)
    stock = spark.createDataFrame([("p", day, 10)], "product_id string, date_day date, on_hand_qty int")
    sales = spark.createDataFrame([("p", day, 5)], "product_id string, order_date date, qty int")
    products = spark.createDataFrame([("p", None, None, 2)], "product_id string, category string, currency string, base_cost int")
    products = products.withColumn("base_cost", products.base_cost.cast("decimal(18,3)"))
    (row,) = stock_turnover_by_category(stock, sales, products).collect()
    assert (row.category, row.cogs, row.avg_inventory_value, row.stock_days, row.turnover) == (None, 10, 20.0, 1, 0.5)


def test_value_types_that_appear_and_vanish(spark):
    configure(spark)

    def row(batch, hour, qty, price):
        return (batch, "d", dt.datetime(2026, 1, 1, hour), "s", "p", "C", "CH", "2025-13-77", qty, price, None, "EUR")

    rows = [row("a", 1, "1", "2.5"), row("a", 1, "-1", "NA"), row("b", 2, "1.0", "2.5"), row("b", 2, "1 ", ".5"), row("b", 2, "7", "3.")]
    types = delivered_types(spark.createDataFrame(rows, SALES.schema), SALES)
    found = {tuple(r)[1:] for r in payload_schema_drift(types).collect() if r.key_name in ("qty", "unit_price", "order_date")}
    assert found == {
        ("a", "qty", "integer", 2, 0, "added"),
        ("b", "qty", "integer", 1, 2, None),
        ("b", "qty", "decimal", 1, 0, "added"),
        ("b", "qty", "text", 1, 0, "added"),
        ("a", "unit_price", "decimal", 1, 0, "added"),
        ("a", "unit_price", "missing", 1, 0, "added"),
        ("b", "unit_price", "decimal", 1, 1, None),
        ("b", "unit_price", "missing", 0, 1, "lost"),
        ("b", "unit_price", "text", 2, 0, "added"),
        ("a", "order_date", "date", 2, 0, "added"),
        ("b", "order_date", "date", 3, 2, None),
    }
