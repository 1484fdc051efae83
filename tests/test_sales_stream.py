"""The sales upsert, one micro-batch at a time, against hand-worked lines and totals."""

from __future__ import annotations

import datetime as dt

import pytest

from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import SALES
from stockyard.storage.tables import read_bronze
from stockyard.streaming.sales import cleaned_sales, compact, daily_totals, start_landing, upsert_batch


def delivery(spark, date, hour, lines):
    """Made-up lines (sales_id, product_id, order_date, qty) of one delivery."""
    loaded = dt.datetime(2026, 1, 5, hour)
    rows = [(f"run-{hour}", date, loaded, s, p, "C", "CH01", d, q, "2.0", None, "EUR") for s, p, d, q in lines]
    return spark.createDataFrame(rows, SALES.schema)


@pytest.mark.parametrize("compacted", [False, True])
def test_upsert_keeps_the_latest_version_of_each_line(spark, compacted):
    configure(spark)
    root = new_work_dir(spark, "upsert")
    first, second = "2025-03-01", "2025-03-02"
    steps = [
        # A first load, then a correction on a later date that moves A and removes B.
        ("2026-01-01", 1, [("A", "1", first, "5"), ("B", "1", first, "1"), ("C", "2", first, None)]),
        ("2026-01-02", 2, [("A", "1", second, "7"), ("B", None, first, "1"), (None, "3", second, "4")]),
        # The rerun of the second date lacks A and B, so their first versions count again.
        ("2026-01-02", 3, [("D", "2", second, "2")]),
        # An older delivery of the first date arrives late and changes nothing.
        ("2026-01-01", 0, [("A", "9", second, "9")]),
    ]
    lines = [
        {("A", first, 5), ("B", first, 1), ("C", first, None)},
        {("A", second, 7), ("C", first, None), (None, second, 4)},
        {("A", first, 5), ("B", first, 1), ("C", first, None), ("D", second, 2)},
    ]
    totals = [{(first, 3, 6)}, {(first, 1, None), (second, 2, 11)}, {(first, 3, 6), (second, 1, 2)}]
    for epoch, step in enumerate(steps):
        batch = delivery(spark, *step)
        for _ in range(2):  # a micro-batch that is run again changes nothing
            upsert_batch(spark, root, batch, epoch)
            if compacted:
                compact(spark, root)
        found = cleaned_sales(spark, root).selectExpr("sales_id", "string(order_date)", "qty").collect()
        assert len(found) == len(lines[min(epoch, 2)])
        assert {tuple(r) for r in found} == lines[min(epoch, 2)]
        per_day = daily_totals(spark, root).selectExpr("string(order_date)", "n_lines", "total_qty").collect()
        assert {tuple(r) for r in per_day} == totals[min(epoch, 2)]


def test_a_delivery_of_several_files_lands_in_one_micro_batch(spark):
    configure(spark)
    root = new_work_dir(spark, "landing")
    lines = [(f"S{i}", "1", "2025-03-01", "1") for i in range(40)]
    delivery(spark, "2026-01-01", 1, lines).repartition(4).write.parquet(f"{root}/arrivals/first")
    query = start_landing(spark, f"{root}/arrivals", f"{root}/raw", f"{root}/checkpoint", files_per_trigger=4)
    query.awaitTermination()
    assert query.lastProgress.batchId == 0
    assert {r.source_record_id for r in read_bronze(spark, f"{root}/raw").collect()} == {line[0] for line in lines}


def test_the_stored_lines_are_not_shuffled(spark):
    configure(spark)
    root = new_work_dir(spark, "upsert")
    upsert_batch(spark, root, delivery(spark, "2026-01-01", 1, [("A", "1", "2025-03-01", "5")]), 0)
    lines = cleaned_sales(spark, root)
    assert lines.count() == 1
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sales_id" not in plan
    assert "Bucketed: true" in lines._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
