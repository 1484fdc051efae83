"""Edge cases of the operators on small rows built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stockyard.functions.casts import is_blank
from stockyard.functions.records import record_key
from stockyard.operators import gold, market, quality, silver, staging
from stockyard.operators.landing import current_rows, feed_envelope, land_feed
from stockyard.session import new_work_dir
from stockyard.sources.csv_feed import csv_scan
from stockyard.sources.feeds import DAILY_STOCK, PRODUCT, SALES
from stockyard.sources.responses import COMMENT_SCHEMA, SEARCH_SCHEMA, TOPIC_SCHEMA, VIDEO_SCHEMA
from stockyard.storage.audit import AuditLog
from stockyard.storage import tables
from stockyard.storage.tables import read_bronze

T1 = dt.datetime(2026, 1, 2, 1, 0, 0)
T2 = dt.datetime(2026, 1, 3, 1, 0, 0)
T3 = dt.datetime(2026, 1, 4, 1, 0, 0)


def sales_feed(spark, rows):
    """rows: (batch, logical_date, ingested_at, sales_id, product_id, order_date, qty, price, discount)."""
    full = [
        (b, ld, t, sid, pid, "CUST-1", "CH01", od, q, p, d, "EUR")
        for (b, ld, t, sid, pid, od, q, p, d) in rows
    ]
    return spark.createDataFrame(full, SALES.schema)


def staged_sales(spark, rows):
    return staging.stage_sales(feed_envelope(sales_feed(spark, rows), SALES))


# sources and landing
def test_csv_scan_tokens_and_quotes(spark):
    path = new_work_dir(spark, "csv_case") + "/d.csv"
    # Made-up delivery text with a token, an empty cell, a leading zero and doubled quotes.
    text = 'a,b,c,d\nNA,,007,"x ""q"" y"\n'
    spark.sparkContext.parallelize([text], 1).saveAsTextFile(path)
    row = csv_scan(spark, path, ["a", "b", "c", "d"]).collect()[0]
    assert (row.a, row.b, row.c, row.d) == (None, None, "007", 'x "q" y')


def test_record_key_joins_with_pipe_and_null_propagates(spark):
    df = spark.createDataFrame([("7", "2025-03-01"), ("7", None)], "product_id string, date string")
    keys = [r.k for r in df.select(record_key(["product_id", "date"]).alias("k")).collect()]
    assert keys == ["7|2025-03-01", None]


def test_product_record_time_is_load_time(spark):
    feed = spark.createDataFrame(
        [("b1", "2026-01-01", T1, "1", "PRD-0000001", "Gula", "CAT_01", "EA", "True", "EUR", "1", "1", "0.2")],
        PRODUCT.schema,
    )
    row = feed_envelope(feed, PRODUCT).collect()[0]
    assert row.record_timestamp == row.ingestion_timestamp == T1


def test_date_slice_replace_rerun_and_empty_reload(spark):
    path = new_work_dir(spark, "slices") + "/bronze_sales"
    a1 = sales_feed(spark, [("a1", "2026-01-01", T1, "S1", "7", "2025-01-01", "1", "1", "0")])
    b1 = sales_feed(spark, [("b1", "2026-01-02", T2, "S2", "7", "2025-01-02", "1", "1", "0")])
    a2 = sales_feed(spark, [("a2", "2026-01-01", T3, "S3", "7", "2025-01-03", "1", "1", "0")])
    land_feed(spark, a1, SALES, path)
    land_feed(spark, b1, SALES, path)
    land_feed(spark, a2, SALES, path)
    land_feed(spark, a2, SALES, path)  # a rerun adds nothing
    got = sorted((r.partition_date, r.source_record_id) for r in read_bronze(spark, path).collect())
    assert got == [("2026-01-01", "S3"), ("2026-01-02", "S2")]


def test_rows_of_one_delivery_stay_spread_over_tasks(spark):
    lines = [("a1", "2026-01-01", T1, f"S{i}", "7", "2025-01-01", "1", "1", "0") for i in range(40)]
    feed = sales_feed(spark, lines)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the feed were large
    try:
        per_task = current_rows(feed).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(per_task) > 1
    assert sum(r["count"] for r in per_task) == 40


def test_one_raw_file_is_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "RAW_ROW_GROUP_BYTES", 64 * 1024)  # as if the file were large
    path = new_work_dir(spark, "row_groups") + "/bronze_sales"
    lines = [("a1", "2026-01-01", T1, f"S{i * 7919 % 100_003}", "7", "2025-01-01", str(i), "1", "0") for i in range(20_000)]
    land_feed(spark, sales_feed(spark, lines).coalesce(1), SALES, path)
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    kept = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "65536")
        raw = read_bronze(spark, path)
        assert len(raw.inputFiles()) == 1
        per_task = raw.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len(per_task) > 1
    assert sum(r["count"] for r in per_task) == 20_000


def test_latest_delivery_of_a_date_wins_in_one_load(spark):
    path = new_work_dir(spark, "slices") + "/bronze_sales"
    feed = sales_feed(
        spark,
        [
            ("a1", "2026-01-01", T1, "S1", "7", "2025-01-01", "1", "1", "0"),
            ("a2", "2026-01-01", T2, "S1", "8", "2025-01-01", "1", "1", "0"),
        ],
    )
    land_feed(spark, feed, SALES, path)
    assert [r.batch_id for r in read_bronze(spark, path).collect()] == ["a2"]


def test_bad_business_date_fails_the_load(spark):
    feed = sales_feed(spark, [("a1", "2026-01-01", T1, "S1", "7", "2025-13-45", "1", "1", "0")])
    with pytest.raises(Exception):
        feed_envelope(feed, SALES).collect()


# market
def _topics(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_cap_and_first_topic_wins(spark):
    topics = _topics(spark, [(1, "t1", "q1", "id"), (2, "t2", "q2", "id")])
    hits_t1 = [("v0",)]
    hits_t2 = [("v0",)] + [(f"v{i}",) for i in range(1, 12)]  # 12 hits, the first claimed by t1
    search = spark.createDataFrame(
        [
            ("r1", "2026-01-01", T1, "t1", [((h,),) for (h,) in hits_t1]),
            ("r1", "2026-01-01", T1, "t2", [((h,),) for (h,) in hits_t2]),
        ],
        SEARCH_SCHEMA,
    )
    winners = market.first_topic_wins(market.topic_search_hits(topics, search))
    per_topic = {r.topic_id: r.n for r in winners.groupBy("topic_id").agg(F.count("*").alias("n")).collect()}
    assert per_topic == {"t1": 1, "t2": 9}


def test_video_without_statistics_and_hit_without_details(spark):
    topics = _topics(spark, [(1, "t1", "q1", "id")])
    search = spark.createDataFrame([("r1", "2026-01-01", T1, "t1", [(("v1",),), (("v2",),)])], SEARCH_SCHEMA)
    videos = spark.createDataFrame(
        [("r1", "2026-01-01", T1, "t1", [("v1", ("ch", "title", "2025-01-01T00:00:00Z"), None)])], VIDEO_SCHEMA
    )
    details = market.flatten_video_details(
        market.first_topic_wins(market.topic_search_hits(topics, search)), videos, topics
    ).collect()
    assert len(details) == 1
    d = details[0]
    assert (d.video_id, d.view_count, d.like_count, d.comment_count) == ("v1", None, None, None)


def test_comment_cap_and_error_response(spark):
    details = spark.createDataFrame(
        [("r1", "2026-01-01", "v1", "t1"), ("r1", "2026-01-01", "v2", "t1")],
        "batch_id string, logical_date string, video_id string, topic_id string",
    )
    threads = [(((f"c{i}", (f"text {i}", i, "2025-01-01T00:00:00Z")),),) for i in range(25)]
    comments = spark.createDataFrame(
        [
            ("r1", "2026-01-01", T1, "v1", None, threads),
            ("r1", "2026-01-01", T1, "v2", "quotaExceeded", None),
        ],
        COMMENT_SCHEMA,
    )
    rows = market.flatten_comment_threads(details, comments).collect()
    assert sorted(r.thread_pos for r in rows) == list(range(1, 21))
    assert {r.video_id for r in rows} == {"v1"}
    assert market.error_responses(details, comments).count() == 1


# staging
def test_sales_casts_round_half_away_from_zero(spark):
    rows = staged_sales(
        spark,
        [
            ("b", "2026-01-01", T1, "S1", "7", "2025-01-01", "12.0", "1.2345", None),
            ("b", "2026-01-01", T1, "S2", "7", "2025-01-01", "12.5", "-1.0005", "NA"),
        ],
    ).orderBy("sales_id").collect()
    assert [r.qty for r in rows] == [12, 13]
    assert [r.unit_price for r in rows] == [decimal.Decimal("1.235"), decimal.Decimal("-1.001")]
    assert rows[1].discount_rate is None


def test_unconvertible_quantity_fails(spark):
    with pytest.raises(Exception):
        staged_sales(spark, [("b", "2026-01-01", T1, "S1", "7", "2025-01-01", "abc", "1", "0")]).collect()


def test_payload_extra_key_ignored_and_missing_key_null(spark):
    bronze = spark.createDataFrame(
        [("sales", T1, None, "b", "S1", "2026-01-01", '{"sales_id":"S1","product_id":"7","qty":"2","extra":"x"}')],
        "source_name string, ingestion_timestamp timestamp_ntz, record_timestamp timestamp_ntz, batch_id string, "
        "source_record_id string, partition_date string, payload string",
    )
    row = staging.stage_sales(bronze).collect()[0]
    assert (row.product_id, row.qty, row.discount_rate) == ("7", 2, None)


def test_lenient_view_count(spark):
    bronze = spark.createDataFrame(
        [("youtube_videos", T1, None, "b", "v1", "2026-01-01",
          '{"video_id":"v1","view_count":"hidden","like_count":"12.5","published_at":"2025-01-01T10:00:00Z"}')],
        "source_name string, ingestion_timestamp timestamp_ntz, record_timestamp timestamp_ntz, batch_id string, "
        "source_record_id string, partition_date string, payload string",
    )
    row = staging.stage_youtube_videos(bronze).collect()[0]
    assert (row.view_count, row.like_count) == (None, 13)
    assert row.published_at == dt.datetime(2025, 1, 1, 10, 0, 0)


# cleaning
def test_backfill_loaded_later_wins_and_absent_key_stays(spark):
    staged = staged_sales(
        spark,
        [
            ("new", "2026-01-02", T1, "S1", "7", "2025-01-01", "1", "1", "0"),
            ("new", "2026-01-02", T1, "S2", "7", "2025-01-01", "5", "1", "0"),
            ("backfill", "2025-12-31", T2, "S1", "7", "2025-01-01", "2", "1", "0"),
        ],
    )
    got = {r.sales_id: r.qty for r in silver.silver_sales(staged).collect()}
    assert got == {"S1": 2, "S2": 5}


def test_newest_version_without_product_drops_the_key(spark):
    staged = staged_sales(
        spark,
        [
            ("a", "2026-01-01", T1, "S1", "7", "2025-01-01", "1", "1", "0"),
            ("b", "2026-01-02", T2, "S1", None, "2025-01-01", "1", "1", "0"),
        ],
    )
    assert silver.silver_sales(staged).count() == 0


def test_tie_on_load_time_is_order_independent(spark):
    rows = [
        ("a", "2026-01-01", T1, "S1", "7", "2025-01-01", "1", "1", "0"),
        ("a", "2026-01-01", T1, "S1", "8", "2025-01-01", "1", "1", None),
    ]
    one = silver.silver_sales(staged_sales(spark, rows)).collect()
    two = silver.silver_sales(staged_sales(spark, list(reversed(rows))).repartition(3)).collect()
    assert one == two and one[0].product_id == "8"


def test_stock_null_date_survives(spark):
    feed = spark.createDataFrame(
        [("a", "2026-01-01", T1, "7", None, "1", "0", "0"), ("a", "2026-01-01", T1, None, "2025-01-01", "1", "0", "0")],
        DAILY_STOCK.schema,
    )
    cleaned = silver.silver_daily_stock(staging.stage_daily_stock(feed_envelope(feed, DAILY_STOCK)))
    assert [(r.product_id, r.stock_date) for r in cleaned.collect()] == [("7", None)]
    report = quality.evaluate({"fact_daily_stock": gold.fact_daily_stock(cleaned)},
                              [quality.not_null("fact_daily_stock", "date_day")]).collect()
    assert report[0].failures == 1


def test_blank_comments(spark):
    texts = [None, "", "   ", " ", "\t", " ok "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = [r.b for r in df.select(is_blank("t").alias("b")).collect()]
    assert flags == [None, True, True, True, False, False]


# publishing
def test_calendar(spark):
    cal = {r.date_day: r for r in gold.dim_date(spark).collect()}
    assert len(cal) == 1095
    assert (cal[dt.date(2025, 12, 29)].day_of_week, cal[dt.date(2025, 12, 29)].iso_week) == (1, 1)
    assert (cal[dt.date(2027, 1, 1)].year, cal[dt.date(2027, 1, 1)].day_of_week, cal[dt.date(2027, 1, 1)].iso_week) == (
        2027,
        5,
        53,
    )


def test_net_revenue_and_total_cost(spark):
    df = spark.createDataFrame(
        [(3, decimal.Decimal("19.990"), decimal.Decimal("0.100")), (3, decimal.Decimal("19.990"), None)],
        "qty int, unit_price decimal(18,3), discount_rate decimal(18,3)",
    )
    got = [r.n for r in df.select(gold.net_revenue().alias("n")).collect()]
    assert got == [decimal.Decimal("53.973000"), decimal.Decimal("59.970000")]
    cost = spark.createDataFrame([(10, 8, decimal.Decimal("2.500"))], "qty_ordered int, qty_received int, unit_cost decimal(18,3)")
    assert cost.select(gold.total_cost().alias("c")).first().c == decimal.Decimal("25.000")


# checks
def test_repeated_values_count_distinct_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert quality.repeated_values(df, "k").first().failures == 1


def test_orphans_count_rows(spark):
    child = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("y",)], "k string")
    assert quality.orphan_rows(child, "k", parent, "k").first().failures == 2


def test_failed_rows_ignore_null(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,)], "qty int")
    report = quality.evaluate({"t": df}, [quality.failed_rows("t", "qty < 0")]).first()
    assert (report.failures, report.outcome) == (1, "fail")


def test_gate_continues_on_warn_and_raises_on_fail(spark):
    df = spark.createDataFrame([(-1,), (1,)], "qty int")
    warn = quality.Check("t", "failed_rows", "qty < 0", warn_above=5)
    ok = quality.Check("t", "not_null", "qty")
    report = quality.quality_gate({"t": df}, [warn, ok])
    assert sorted(r.severity for r in report.collect()) == [0, 1]
    with pytest.raises(quality.QualityGateFailed):
        quality.quality_gate({"t": df}, [quality.failed_rows("t", "qty < 0"), ok])


def test_audit_records_failure_and_reraises(spark):
    log = AuditLog(spark, new_work_dir(spark, "audit") + "/runs")
    with pytest.raises(ValueError):
        with log.step("run-1", "load_sales"):
            raise ValueError("boom")
    row = log.read().first()
    assert (row.status, row.task_id) == ("failed", "load_sales") and "boom" in row.error_message
