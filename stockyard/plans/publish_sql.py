"""The raw, staged, cleaned and published tables restated as plain SQL (DuckDB dialect).

Each ``*_SQL`` constant computes one job's result straight from the delivered
tables, registered as views under their own names. Tests run them in DuckDB
and compare with the Spark jobs; they are an independent statement of the
same rules and are not used by the jobs themselves. ``LAYERS`` holds the
shared common table expressions the statements are built from.
"""

from __future__ import annotations

from stockyard.functions.nulls import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def null_tokens(col: str) -> str:
    """NULL for the feeds' missing-value tokens."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_nz = null_tokens


def _kept(table: str, cols: list[str]) -> str:
    sel = ", ".join(f"{_nz(c)} AS {c}" for c in cols)
    return (
        f"SELECT batch_id, logical_date, ingested_at, {sel} FROM {table} f "
        f"WHERE ingested_at = (SELECT max(g.ingested_at) FROM {table} g WHERE g.logical_date = f.logical_date)"
    )


def _all(table: str, cols: list[str]) -> str:
    sel = ", ".join(f"{_nz(c)} AS {c}" for c in cols)
    return f"SELECT batch_id, logical_date, ingested_at, {sel} FROM {table}"


def _int(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(38,0)) AS INTEGER)"


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,3))"


def _lenient(c: str) -> str:
    return f"TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT)"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _json(cols: list[str]) -> str:
    return "to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in cols) + "))"


def _latest(source: str, keys: str, tie: list[str], cols: list[str]) -> str:
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY ingestion_timestamp DESC, {_desc(tie)}) AS _rn FROM {source}) WHERE _rn = 1"
    )


PRODUCT_COLS = ["product_id", "product_code", "product_name", "category", "uom", "is_active", "pro_currency",
                "base_price", "base_cost", "holding_cost_rate"]
PURCHASING_COLS = ["po_line_id", "product_id", "supplier_id", "route_id", "order_date", "receipt_date",
                   "qty_ordered", "qty_received", "unit_cost", "purch_currency"]
SALES_COLS = ["sales_id", "product_id", "customer_id", "channel_id", "order_date", "qty", "unit_price",
              "discount_rate", "sale_currency"]
STOCK_COLS = ["product_id", "date", "on_hand_qty", "in_transit_qty", "reserved_qty"]

SILVER_PRODUCT_COLS = ["product_id", "product_code", "product_name", "category", "uom", "is_active", "currency",
                       "base_price", "base_cost", "holding_cost_rate"]
SILVER_STOCK_COLS = ["product_id", "stock_date", "on_hand_qty", "in_transit_qty", "reserved_qty"]
VIDEO_COLS = ["video_id", "topic_id", "search_query", "channel_title", "video_title", "published_at", "view_count",
              "like_count", "comment_count"]
COMMENT_COLS = ["comment_id", "video_id", "topic_id", "comment_text", "like_count", "published_at"]
ENVELOPE = "source_name, ingestion_timestamp, record_timestamp, batch_id, source_record_id, partition_date, payload"

LAYERS: dict[str, str] = {}

# raw (landed) tables
LAYERS["kept_product"] = _kept("product_feed", PRODUCT_COLS)
LAYERS["kept_purchasing"] = _kept("purchasing_feed", PURCHASING_COLS)
LAYERS["kept_sales"] = _kept("sales_feed", SALES_COLS)
LAYERS["kept_stock"] = _kept("stock_feed", STOCK_COLS)
LAYERS["bronze_product"] = (
    "SELECT 'product' AS source_name, ingested_at AS ingestion_timestamp, ingested_at AS record_timestamp, "
    f"batch_id, product_id AS source_record_id, logical_date AS partition_date, {_json(PRODUCT_COLS)} AS payload "
    "FROM kept_product"
)
LAYERS["bronze_purchasing"] = (
    "SELECT 'purchasing' AS source_name, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS record_timestamp, batch_id, po_line_id AS source_record_id, "
    f"logical_date AS partition_date, {_json(PURCHASING_COLS)} AS payload FROM kept_purchasing"
)
LAYERS["bronze_sales"] = (
    "SELECT 'sales' AS source_name, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS record_timestamp, batch_id, sales_id AS source_record_id, "
    f"logical_date AS partition_date, {_json(SALES_COLS)} AS payload FROM kept_sales"
)
LAYERS["bronze_daily_stock"] = (
    "SELECT 'daily_stock' AS source_name, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(date AS DATE) AS TIMESTAMP) AS record_timestamp, batch_id, product_id || '|' || date AS source_record_id, "
    f"logical_date AS partition_date, {_json(STOCK_COLS)} AS payload FROM kept_stock"
)

# staged tables
LAYERS["stage_product"] = (
    "SELECT product_id, batch_id, ingested_at AS ingestion_timestamp, ingested_at AS record_timestamp, "
    "product_code, product_name, category, uom, CAST(is_active AS BOOLEAN) AS is_active, pro_currency AS currency, "
    f"{_dec('base_price')} AS base_price, {_dec('base_cost')} AS base_cost, "
    f"{_dec('holding_cost_rate')} AS holding_cost_rate FROM kept_product"
)
LAYERS["stage_purchasing"] = (
    "SELECT po_line_id, batch_id, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS record_timestamp, product_id, supplier_id, route_id, "
    "CAST(order_date AS DATE) AS order_date, CAST(receipt_date AS DATE) AS receipt_date, "
    f"{_int('qty_ordered')} AS qty_ordered, {_int('qty_received')} AS qty_received, "
    f"{_dec('unit_cost')} AS unit_cost, purch_currency FROM kept_purchasing"
)
LAYERS["stage_sales"] = (
    "SELECT sales_id, batch_id, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS record_timestamp, product_id, customer_id, channel_id, "
    f"CAST(order_date AS DATE) AS order_date, {_int('qty')} AS qty, {_dec('unit_price')} AS unit_price, "
    f"{_dec('discount_rate')} AS discount_rate, sale_currency FROM kept_sales"
)
LAYERS["stage_daily_stock"] = (
    "SELECT product_id || '|' || date AS source_record_id, batch_id, ingested_at AS ingestion_timestamp, "
    "CAST(CAST(date AS DATE) AS TIMESTAMP) AS record_timestamp, product_id, CAST(date AS DATE) AS stock_date, "
    f"{_int('on_hand_qty')} AS on_hand_qty, {_int('in_transit_qty')} AS in_transit_qty, "
    f"{_int('reserved_qty')} AS reserved_qty FROM kept_stock"
)

# cleaned tables
LAYERS["silver_product"] = _latest(
    "(SELECT * FROM stage_product WHERE product_id IS NOT NULL)", "product_id", SILVER_PRODUCT_COLS[1:],
    SILVER_PRODUCT_COLS,
)
LAYERS["silver_purchasing"] = (
    f"SELECT * FROM ({_latest('stage_purchasing', 'po_line_id', PURCHASING_COLS[1:], PURCHASING_COLS)}) "
    "WHERE product_id IS NOT NULL"
)
LAYERS["silver_sales"] = (
    f"SELECT * FROM ({_latest('stage_sales', 'sales_id', SALES_COLS[1:], SALES_COLS)}) WHERE product_id IS NOT NULL"
)
LAYERS["silver_daily_stock"] = _latest(
    "(SELECT * FROM stage_daily_stock WHERE product_id IS NOT NULL)", "product_id, stock_date",
    SILVER_STOCK_COLS[2:], SILVER_STOCK_COLS,
)

# published tables
LAYERS["dim_product"] = "SELECT * FROM silver_product"
LAYERS["fact_sales"] = (
    "SELECT *, CAST(CAST(CAST(qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(28,3)) "
    "* CAST(1 - coalesce(discount_rate, 0) AS DECIMAL(10,3)) AS DECIMAL(38,6)) AS net_revenue FROM silver_sales"
)
LAYERS["fact_purchasing"] = (
    "SELECT po_line_id, product_id, supplier_id, route_id, order_date, receipt_date, qty_ordered, qty_received, "
    "unit_cost, CAST(CAST(qty_ordered AS DECIMAL(10,0)) * unit_cost AS DECIMAL(29,3)) AS total_cost "
    "FROM silver_purchasing"
)
LAYERS["fact_daily_stock"] = (
    "SELECT product_id, stock_date AS date_day, on_hand_qty, in_transit_qty, reserved_qty FROM silver_daily_stock"
)
LAYERS["dim_date"] = (
    "SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, "
    "CAST(day(d) AS BIGINT) AS day, CAST(dayofweek(d) AS BIGINT) AS day_of_week, CAST(week(d) AS BIGINT) AS iso_week "
    "FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS d)"
)

# market side feed
LAYERS["topics"] = (
    "SELECT topic_id, min(line_no) AS topic_pos, arg_min(query, line_no) AS query FROM topic_list "
    "WHERE topic_id IS NOT NULL GROUP BY topic_id"
)
LAYERS["raw_hits"] = (
    "SELECT DISTINCT batch_id, logical_date, topic_id, CAST(pos AS INTEGER) AS hit_pos, it.id.videoId AS video_id "
    "FROM (SELECT batch_id, logical_date, topic_id, unnest(list_slice(items, 1, 10)) AS it, "
    "generate_subscripts(list_slice(items, 1, 10), 1) AS pos FROM search_responses)"
)
LAYERS["search_hits"] = (
    "SELECT h.batch_id, h.logical_date, h.topic_id, t.topic_pos, t.query, h.hit_pos, h.video_id "
    "FROM raw_hits h LEFT JOIN topics t USING (topic_id)"
)
LAYERS["attributed"] = (
    "SELECT batch_id, logical_date, video_id, topic_id, topic_pos, hit_pos FROM ("
    "SELECT *, row_number() OVER (PARTITION BY batch_id, video_id ORDER BY topic_pos ASC NULLS LAST, hit_pos, "
    "topic_id ASC NULLS LAST, logical_date ASC NULLS LAST) AS _rn FROM search_hits WHERE video_id IS NOT NULL) WHERE _rn = 1"
)
LAYERS["video_items"] = (
    "SELECT DISTINCT batch_id, topic_id, it.id AS video_id, it.snippet.channelTitle AS channel_title, "
    "it.snippet.title AS title, it.snippet.publishedAt AS published_at, it.statistics.viewCount AS view_count, "
    "it.statistics.likeCount AS like_count, it.statistics.commentCount AS comment_count "
    "FROM (SELECT batch_id, topic_id, unnest(items) AS it FROM video_responses)"
)
LAYERS["video_details"] = (
    "SELECT a.batch_id, a.logical_date, a.video_id, a.topic_id, t.query, i.channel_title, i.title, i.published_at, "
    "i.view_count, i.like_count, i.comment_count FROM attributed a JOIN video_items i USING (batch_id, topic_id, video_id) "
    "LEFT JOIN topics t ON t.topic_id = a.topic_id"
)
LAYERS["thread_items"] = (
    "SELECT DISTINCT batch_id, video_id, CAST(pos AS INTEGER) AS thread_pos, it.snippet.topLevelComment.id AS comment_id, "
    "it.snippet.topLevelComment.snippet.textDisplay AS text, it.snippet.topLevelComment.snippet.likeCount AS like_count, "
    "it.snippet.topLevelComment.snippet.publishedAt AS published_at FROM (SELECT batch_id, video_id, "
    "unnest(list_slice(items, 1, 20)) AS it, generate_subscripts(list_slice(items, 1, 20), 1) AS pos "
    "FROM comment_responses WHERE error IS NULL)"
)
LAYERS["comment_threads"] = (
    "SELECT t.batch_id, o.logical_date, t.video_id, t.thread_pos, t.comment_id, o.topic_id, t.text, t.like_count, "
    "t.published_at FROM thread_items t JOIN (SELECT DISTINCT batch_id, logical_date, video_id, topic_id "
    "FROM video_details) o USING (batch_id, video_id)"
)
LAYERS["runs"] = (
    "SELECT DISTINCT s.batch_id, s.logical_date, t.run_time FROM search_responses s JOIN "
    "(SELECT batch_id, min(ingested_at) AS run_time FROM search_responses GROUP BY batch_id) t USING (batch_id)"
)
LAYERS["kept_runs"] = (
    "SELECT * FROM runs r WHERE run_time = (SELECT max(run_time) FROM runs r2 WHERE r2.logical_date = r.logical_date)"
)
_VIDEO_PAYLOAD = ["video_id", "topic_id", "query", "channel_title", "title", "published_at", "view_count",
                  "like_count", "comment_count"]
LAYERS["bronze_youtube_videos"] = (
    "SELECT 'youtube_videos' AS source_name, k.run_time AS ingestion_timestamp, "
    "CAST(d.published_at AS TIMESTAMP) AS record_timestamp, d.batch_id, d.video_id AS source_record_id, "
    "d.logical_date AS partition_date, to_json(struct_pack("
    + ", ".join(f"{c} := d.{c}" for c in _VIDEO_PAYLOAD)
    + ")) AS payload FROM video_details d JOIN kept_runs k USING (batch_id, logical_date)"
)
_COMMENT_PAYLOAD = ["comment_id", "video_id", "topic_id", "text", "like_count", "published_at"]
LAYERS["bronze_youtube_comments"] = (
    "SELECT 'youtube_comments' AS source_name, k.run_time AS ingestion_timestamp, "
    "CAST(c.published_at AS TIMESTAMP) AS record_timestamp, c.batch_id, c.comment_id AS source_record_id, "
    "c.logical_date AS partition_date, to_json(struct_pack("
    + ", ".join(f"{c} := c.{c}" for c in _COMMENT_PAYLOAD)
    + ")) AS payload FROM comment_threads c JOIN kept_runs k USING (batch_id, logical_date)"
)
LAYERS["stage_youtube_videos"] = (
    "SELECT d.video_id, d.batch_id, k.run_time AS ingestion_timestamp, CAST(d.published_at AS TIMESTAMP) AS record_timestamp, "
    "d.topic_id, d.query AS search_query, d.channel_title, d.title AS video_title, "
    "CAST(d.published_at AS TIMESTAMP) AS published_at, "
    f"{_lenient('d.view_count')} AS view_count, {_lenient('d.like_count')} AS like_count, "
    f"{_lenient('d.comment_count')} AS comment_count FROM video_details d JOIN kept_runs k USING (batch_id, logical_date)"
)
LAYERS["stage_youtube_comments"] = (
    "SELECT c.comment_id, c.batch_id, k.run_time AS ingestion_timestamp, CAST(c.published_at AS TIMESTAMP) AS record_timestamp, "
    "c.video_id, c.topic_id, c.text AS comment_text, CAST(c.like_count AS BIGINT) AS like_count, "
    "CAST(c.published_at AS TIMESTAMP) AS published_at FROM comment_threads c JOIN kept_runs k USING (batch_id, logical_date)"
)
LAYERS["silver_youtube_videos"] = _latest(
    "(SELECT * FROM stage_youtube_videos WHERE video_id IS NOT NULL)", "video_id", VIDEO_COLS[1:], VIDEO_COLS
)
LAYERS["silver_youtube_comments"] = (
    "SELECT * FROM ("
    + _latest("(SELECT * FROM stage_youtube_comments WHERE comment_id IS NOT NULL)", "comment_id", COMMENT_COLS[1:],
              COMMENT_COLS)
    + ") WHERE comment_text IS NOT NULL AND NOT regexp_matches(comment_text, '^\\p{Zs}*$')"
)
LAYERS["fact_youtube_videos"] = "SELECT * FROM silver_youtube_videos"
LAYERS["fact_youtube_comments"] = "SELECT * FROM silver_youtube_comments"


def with_layers(body: str) -> str:
    """``body`` preceded by every layer as a common table expression (DuckDB inlines unused ones)."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in LAYERS.items())
    return f"WITH {ctes}\n{body}"


LAND_SALES_FEED_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_sales")
LAND_PRODUCT_FEED_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_product")
LAND_PURCHASING_FEED_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_purchasing")
LAND_STOCK_FEED_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_daily_stock")
LAND_MARKET_VIDEOS_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_youtube_videos")
LAND_MARKET_COMMENTS_SQL = with_layers(f"SELECT {ENVELOPE} FROM bronze_youtube_comments")

STAGE_SALES_SQL = with_layers("SELECT * FROM stage_sales")
STAGE_PRODUCT_SQL = with_layers("SELECT * FROM stage_product")
STAGE_PURCHASING_SQL = with_layers("SELECT * FROM stage_purchasing")
STAGE_DAILY_STOCK_SQL = with_layers("SELECT * FROM stage_daily_stock")
STAGE_YOUTUBE_VIDEOS_SQL = with_layers("SELECT * FROM stage_youtube_videos")
STAGE_YOUTUBE_COMMENTS_SQL = with_layers("SELECT * FROM stage_youtube_comments")

SILVER_SALES_SQL = with_layers("SELECT * FROM silver_sales")
SILVER_PRODUCT_SQL = with_layers("SELECT * FROM silver_product")
SILVER_PURCHASING_SQL = with_layers("SELECT * FROM silver_purchasing")
SILVER_DAILY_STOCK_SQL = with_layers("SELECT * FROM silver_daily_stock")
SILVER_YOUTUBE_VIDEOS_SQL = with_layers("SELECT * FROM silver_youtube_videos")
SILVER_YOUTUBE_COMMENTS_SQL = with_layers("SELECT * FROM silver_youtube_comments")

DIM_PRODUCT_SQL = with_layers("SELECT * FROM dim_product")
FACT_SALES_SQL = with_layers("SELECT * FROM fact_sales")
FACT_PURCHASING_SQL = with_layers("SELECT * FROM fact_purchasing")
FACT_DAILY_STOCK_SQL = with_layers("SELECT * FROM fact_daily_stock")
FACT_YOUTUBE_VIDEOS_SQL = with_layers("SELECT * FROM fact_youtube_videos")
FACT_YOUTUBE_COMMENTS_SQL = with_layers("SELECT * FROM fact_youtube_comments")

TOPIC_SEARCH_HITS_SQL = with_layers("SELECT * FROM search_hits")
FIRST_TOPIC_WINS_SQL = with_layers("SELECT * FROM attributed")
FLATTEN_VIDEO_DETAILS_SQL = with_layers("SELECT * EXCLUDE (logical_date) FROM video_details")
FLATTEN_COMMENT_THREADS_SQL = with_layers("SELECT * EXCLUDE (logical_date) FROM comment_threads")
BACKFILL_LOGICAL_DATE_SQL = FACT_SALES_SQL

PUBLISH_SQL = {
    "land_sales_feed": LAND_SALES_FEED_SQL,
    "land_product_feed": LAND_PRODUCT_FEED_SQL,
    "land_purchasing_feed": LAND_PURCHASING_FEED_SQL,
    "land_stock_feed": LAND_STOCK_FEED_SQL,
    "land_market_videos": LAND_MARKET_VIDEOS_SQL,
    "land_market_comments": LAND_MARKET_COMMENTS_SQL,
    "stage_sales": STAGE_SALES_SQL,
    "stage_product": STAGE_PRODUCT_SQL,
    "stage_purchasing": STAGE_PURCHASING_SQL,
    "stage_daily_stock": STAGE_DAILY_STOCK_SQL,
    "stage_youtube_videos": STAGE_YOUTUBE_VIDEOS_SQL,
    "stage_youtube_comments": STAGE_YOUTUBE_COMMENTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_product": SILVER_PRODUCT_SQL,
    "silver_purchasing": SILVER_PURCHASING_SQL,
    "silver_daily_stock": SILVER_DAILY_STOCK_SQL,
    "silver_youtube_videos": SILVER_YOUTUBE_VIDEOS_SQL,
    "silver_youtube_comments": SILVER_YOUTUBE_COMMENTS_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_purchasing": FACT_PURCHASING_SQL,
    "fact_daily_stock": FACT_DAILY_STOCK_SQL,
    "fact_youtube_videos": FACT_YOUTUBE_VIDEOS_SQL,
    "fact_youtube_comments": FACT_YOUTUBE_COMMENTS_SQL,
    "topic_search_hits": TOPIC_SEARCH_HITS_SQL,
    "first_topic_wins": FIRST_TOPIC_WINS_SQL,
    "flatten_video_details": FLATTEN_VIDEO_DETAILS_SQL,
    "flatten_comment_threads": FLATTEN_COMMENT_THREADS_SQL,
    "backfill_logical_date": BACKFILL_LOGICAL_DATE_SQL,
}
