"""Properties of the pipeline on the delivered test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators import market, silver, staging
from stockyard.operators.landing import feed_envelope, land_feed, landed_feed
from stockyard.plans.layers import Layers
from stockyard.session import new_work_dir
from stockyard.sources import responses
from stockyard.sources.feeds import DAILY_STOCK, FEEDS, SALES, read_feed
from stockyard.storage.tables import read_bronze

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reloading_changes_nothing(spark, tables_root, folder):
    feed = read_feed(spark, f"{tables_root}/{folder}", SALES)
    path = new_work_dir(spark, "rerun") + "/bronze_sales"
    land_feed(spark, feed, SALES, path)
    first = rows(read_bronze(spark, path))
    land_feed(spark, feed, SALES, path)
    assert rows(read_bronze(spark, path)) == first


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_order_and_partitioning_do_not_change_cleaning(spark, tables_root, folder):
    feed = read_feed(spark, f"{tables_root}/{folder}", SALES)
    shuffled = feed.repartition(7).orderBy(F.rand(3))
    a = silver.silver_sales(staging.stage_sales(landed_feed(feed, SALES)))
    b = silver.silver_sales(staging.stage_sales(landed_feed(shuffled.coalesce(2), SALES)))
    assert rows(a) == rows(b)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaned_keys_are_unique(spark, tables_root, folder):
    lay = Layers(spark, f"{tables_root}/{folder}")
    for df, keys in [
        (lay.silver_sales, ["sales_id"]),
        (lay.silver_product, ["product_id"]),
        (lay.silver_purchasing, ["po_line_id"]),
        (lay.silver_daily_stock, ["product_id", "stock_date"]),
        (lay.silver_youtube_videos, ["video_id"]),
        (lay.silver_youtube_comments, ["comment_id"]),
    ]:
        assert df.groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_and_struct_payloads_stage_alike(spark, tables_root, folder):
    feed = read_feed(spark, f"{tables_root}/{folder}", DAILY_STOCK)
    as_json = staging.stage_daily_stock(feed_envelope(feed, DAILY_STOCK, payload_as_json=True))
    as_struct = staging.stage_daily_stock(feed_envelope(feed, DAILY_STOCK, payload_as_json=False))
    assert rows(as_json) == rows(as_struct)


def test_every_feed_spec_matches_its_table(spark, tables_root):
    for spec in FEEDS.values():
        stored = spark.read.parquet(f"{tables_root}/sf0.001/{spec.table}.parquet").columns
        assert stored == [f.name for f in spec.schema.fields]


def test_responses_round_trip_through_json_lines(spark, tables_root):
    d = f"{tables_root}/odd"
    work = new_work_dir(spark, "json_responses")
    topics = responses.read_topics(spark, d)
    search, videos, comments = responses.read_search(spark, d), responses.read_videos(spark, d), responses.read_comments(spark, d)
    search.write.json(f"{work}/search")
    videos.write.json(f"{work}/videos")
    comments.write.json(f"{work}/comments")
    j_search = responses.read_search_json(spark, f"{work}/search")
    j_videos = responses.read_videos_json(spark, f"{work}/videos")
    j_comments = responses.read_comments_json(spark, f"{work}/comments")

    def threads(s, v, c):
        details = market.flatten_video_details(market.first_topic_wins(market.topic_search_hits(topics, s)), v, topics)
        return market.flatten_comment_threads(details, c)

    assert rows(threads(j_search, j_videos, j_comments)) == rows(threads(search, videos, comments))
