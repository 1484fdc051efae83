"""Deliveries merged into stored tables against a rebuild from the deliveries that count."""

from __future__ import annotations

import re
import uuid

import pytest

from compare import rows_of_spark
from stockyard.plans import publish
from stockyard.plans.incremental import PLANS, StoredTable, merge_deliveries
from stockyard.session import configure, new_work_dir
from stockyard.sources.feeds import read_feed


@pytest.mark.parametrize("name", sorted(PLANS))
def test_merging_deliveries_equals_a_rebuild(spark, tables_root, name):
    configure(spark)
    folder, plan = f"{tables_root}/odd", PLANS[name]
    table = StoredTable(spark, plan, f"merged_{uuid.uuid4().hex[:8]}", f"{new_work_dir(spark, 'test')}/{name}", 4)
    feed = read_feed(spark, folder, plan.spec)
    report, current = merge_deliveries(table, feed)
    cleaned = rows_of_spark(table.rows(current))
    assert cleaned == rows_of_spark(getattr(publish, name)(spark, folder))
    total = 0
    for *_, inserted, _updated, deleted, n_rows in report:
        total += inserted - deleted
        assert n_rows == total
    assert total == len(cleaned)


def test_stored_rows_are_never_shuffled(spark, tables_root):
    configure(spark)
    plan = PLANS["silver_sales"]
    table = StoredTable(spark, plan, f"merged_{uuid.uuid4().hex[:8]}", f"{new_work_dir(spark, 'test')}/sales", 4)
    merge_deliveries(table, read_feed(spark, f"{tables_root}/sf0.001", plan.spec))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (table.versions_of_touched({0, 1}, {1, 2}), table.rows({1, 2})):
            plan_text = df._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in plan_text
            assert not re.search("Exchange", plan_text), plan_text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
