"""The command line publishes the same tables as the lazy layers and gates a refresh."""

from __future__ import annotations

from stockyard.__main__ import main
from stockyard.plans.layers import Layers
from stockyard.session import new_work_dir


def test_publish_writes_the_published_tables(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    root = new_work_dir(spark, "cli_publish")
    assert main(["publish", "--tables", tables, "--warehouse", root]) == 0
    written = spark.read.parquet(f"{root}/gold/fact_sales")
    expected = Layers(spark, tables).fact_sales
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0


def test_refresh_exits_non_zero_when_the_gate_fails(spark, tables_root):
    root = new_work_dir(spark, "cli_refresh")
    code = main(["refresh", "--tables", f"{tables_root}/sf0.001", "--warehouse", root, "--date", "2026-01-01"])
    assert code == 2
