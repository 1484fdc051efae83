"""Small rules on cells, with expected results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.functions.casts import is_blank, to_date
from stockyard.marts.inventory import holding_cost_by_category_month
from stockyard.session import configure
from stockyard.sources.csv_feed import csv_scan, write_csv


def test_only_space_separators_are_blank(spark):
    rows = [("", True), ("   ", True), ("\n", False), ("  \n", False), ("\t", False), ("a", False)]
    df = spark.createDataFrame(rows, "t string, blank boolean")
    assert df.where(is_blank("t") != F.col("blank")).count() == 0


def test_a_bare_year_is_no_date(spark):
    configure(spark)
    df = spark.createDataFrame([("2025-03-04",), (None,)], "t string")
    assert [r[0] for r in df.select(to_date("t")).collect()] == [dt.date(2025, 3, 4), None]
    with pytest.raises(Exception, match="2025"):
        spark.createDataFrame([("2025",)], "t string").select(to_date("t")).collect()


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [("  lead", " NA"), ("trail  ", 'say "x"')]
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "d"))
    found = csv_scan(spark, str(tmp_path / "d"), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in found) == sorted(rows)


def test_unreported_stock_has_no_holding_cost(spark):
    day = dt.date(2025, 1, 1)
    stock = spark.createDataFrame([(1, day, None), (2, day, -5)], "product_id int, date_day date, on_hand_qty int")
    products = spark.createDataFrame(
        [(1, "A", "EUR", 10.0, 0.1), (2, "B", "EUR", 10.0, 0.1)],
        "product_id int, category string, currency string, base_price double, holding_cost_rate double",
    )
    found = holding_cost_by_category_month(stock, products).collect()
    assert {r.category: r.holding_cost for r in found} == {"A": None, "B": 0.0}
