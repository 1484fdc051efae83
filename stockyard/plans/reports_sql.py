"""The report jobs restated as plain SQL (DuckDB dialect), for tests.

Built on the layer expressions of ``publish_sql``. Reports whose answer is an
estimate, a learned model or a random sample have no statement here.
"""

from __future__ import annotations

from stockyard.plans.publish_sql import SALES_COLS, null_tokens, with_layers
from stockyard.sources.feeds import CHARGE, FEEDS, RATE, SUPPLIER

NEGATIVE_STOCK_SPELLS_SQL = with_layers(
    """
SELECT product_id, min(date_day) AS start_day, max(date_day) AS end_day,
       CAST(max(date_day) - min(date_day) + 1 AS INTEGER) AS n_days, CAST(min(on_hand_qty) AS INTEGER) AS min_on_hand
FROM (SELECT *, date_day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY date_day) AS INTEGER) AS grp
      FROM fact_daily_stock WHERE date_day IS NOT NULL AND on_hand_qty < 0)
GROUP BY product_id, grp
"""
)

STOCK_SERIES_GAP_FILL_SQL = with_layers(
    """
, rep AS (SELECT * FROM fact_daily_stock WHERE date_day IS NOT NULL),
spans AS (SELECT product_id, min(date_day) AS lo, max(date_day) AS hi FROM rep GROUP BY product_id),
days AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM spans),
marked AS (SELECT d.product_id, d.date_day, r.date_day AS rep_day FROM days d LEFT JOIN rep r USING (product_id, date_day)),
carried AS (SELECT product_id, date_day, rep_day IS NULL AS filled,
                   max(rep_day) OVER (PARTITION BY product_id ORDER BY date_day ROWS UNBOUNDED PRECEDING) AS src
            FROM marked)
SELECT c.product_id, c.date_day, r.on_hand_qty, r.in_transit_qty, r.reserved_qty, c.filled
FROM carried c JOIN rep r ON r.product_id = c.product_id AND r.date_day = c.src
"""
)

DAYS_OF_SUPPLY_SQL = with_layers(
    """
SELECT product_id, date_day, on_hand_qty, avg_daily_qty,
       CASE WHEN avg_daily_qty > 0 AND on_hand_qty IS NOT NULL THEN on_hand_qty / avg_daily_qty END AS days_of_supply
FROM (SELECT s.product_id, s.date_day, s.on_hand_qty,
             coalesce((SELECT sum(f.qty) FROM fact_sales f WHERE f.product_id = s.product_id AND f.qty IS NOT NULL
                       AND f.order_date BETWEEN s.date_day - INTERVAL 27 DAY AND s.date_day), 0) / 28.0 AS avg_daily_qty
      FROM fact_daily_stock s WHERE s.date_day IS NOT NULL)
"""
)

HOLDING_COST_BY_CATEGORY_MONTH_SQL = with_layers(
    """
SELECT p.category, CAST(date_trunc('month', s.date_day) AS DATE) AS month, p.currency,
       CAST(count(*) AS BIGINT) AS stock_days,
       sum(CAST(CASE WHEN s.on_hand_qty < 0 THEN 0 ELSE s.on_hand_qty END AS DOUBLE) * CAST(p.base_price AS DOUBLE)
           * CAST(p.holding_cost_rate AS DOUBLE) / 365.0) AS holding_cost
FROM fact_daily_stock s JOIN dim_product p USING (product_id)
WHERE s.date_day IS NOT NULL
GROUP BY ALL
"""
)

INBOUND_OUTBOUND_BALANCE_SQL = with_layers(
    """
SELECT product_id, month, CAST(coalesce(qty_in, 0) AS BIGINT) AS qty_in, CAST(coalesce(qty_out, 0) AS BIGINT) AS qty_out,
       CAST(coalesce(qty_in, 0) - coalesce(qty_out, 0) AS BIGINT) AS net_flow
FROM (SELECT product_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month, sum(qty_received) AS qty_in
      FROM fact_purchasing WHERE receipt_date IS NOT NULL AND qty_received IS NOT NULL GROUP BY ALL) i
FULL OUTER JOIN
     (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(qty) AS qty_out
      FROM fact_sales WHERE order_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL) o
USING (product_id, month)
"""
)

SAFETY_STOCK_REORDER_POINT_SQL = with_layers(
    """
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
prods AS (SELECT DISTINCT product_id FROM fact_sales),
daily AS (SELECT product_id, order_date AS d, sum(qty) AS q FROM fact_sales
          WHERE order_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL),
series AS (SELECT p.product_id, coalesce(daily.q, 0) AS q FROM prods p CROSS JOIN days
           LEFT JOIN daily ON daily.product_id = p.product_id AND daily.d = days.d),
demand AS (SELECT product_id, avg(q) AS mean_daily, stddev_pop(q) AS sd_daily FROM series GROUP BY product_id),
lead AS (SELECT product_id, avg(CAST(receipt_date - order_date AS DOUBLE)) AS lead_days FROM fact_purchasing
         WHERE receipt_date IS NOT NULL AND order_date IS NOT NULL GROUP BY product_id)
SELECT product_id, mean_daily, sd_daily, lead_days,
       1.65 * sd_daily * sqrt(greatest(lead_days, 0)) AS safety_stock,
       mean_daily * greatest(lead_days, 0) + 1.65 * sd_daily * sqrt(greatest(lead_days, 0)) AS reorder_point
FROM demand JOIN lead USING (product_id)
"""
)

MONTHLY_REVENUE_BY_PRODUCT_SQL = with_layers(
    """
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sale_currency,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(net_revenue) AS DECIMAL(38,6)) AS net_revenue
FROM fact_sales GROUP BY ALL
"""
)

CATEGORY_REVENUE_BY_CURRENCY_SQL = with_layers(
    """
SELECT p.category, f.sale_currency, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT f.product_id) AS BIGINT) AS n_products, CAST(sum(f.qty) AS BIGINT) AS total_qty,
       CAST(sum(f.net_revenue) AS DECIMAL(38,6)) AS net_revenue
FROM fact_sales f LEFT JOIN dim_product p USING (product_id)
GROUP BY ALL
"""
)

CHANNEL_MIX_MONTHLY_SQL = with_layers(
    """
SELECT order_month, channel_id, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY order_month) AS line_share, total_qty
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel_id,
             CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(qty) AS BIGINT) AS total_qty
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL)
"""
)

CUSTOMER_PURCHASE_SUMMARY_SQL = with_layers(
    """
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(DATE '2025-12-31' - max(order_date) AS INTEGER) AS recency_days, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(count(*) FILTER (WHERE qty < 0) AS BIGINT) AS n_returns
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_layers(
    """
SELECT category, rank, product_id, total_qty FROM (
  SELECT p.category, f.product_id, CAST(sum(f.qty) AS BIGINT) AS total_qty,
         CAST(row_number() OVER (PARTITION BY p.category ORDER BY sum(f.qty) DESC, f.product_id) AS INTEGER) AS rank
  FROM fact_sales f JOIN dim_product p USING (product_id)
  GROUP BY p.category, f.product_id HAVING sum(f.qty) IS NOT NULL)
WHERE rank <= 5
"""
)

SUPPLIER_LEAD_TIME_SQL = with_layers(
    """
SELECT supplier_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE receipt_date IS NOT NULL AND order_date IS NOT NULL) AS BIGINT) AS n_received,
       avg(CAST(receipt_date - order_date AS DOUBLE)) AS avg_lead_days,
       CAST(min(receipt_date - order_date) AS INTEGER) AS min_lead_days,
       CAST(max(receipt_date - order_date) AS INTEGER) AS max_lead_days,
       CAST(count(*) FILTER (WHERE receipt_date < order_date) AS BIGINT) AS n_early
FROM fact_purchasing GROUP BY supplier_id
"""
)

SUPPLIER_FILL_RATE_SQL = with_layers(
    """
SELECT supplier_id, route_id, CAST(sum(qty_ordered) AS BIGINT) AS qty_ordered,
       CAST(sum(qty_received) AS BIGINT) AS qty_received,
       CASE WHEN sum(qty_ordered) <> 0 THEN CAST(sum(qty_received) AS DOUBLE) / sum(qty_ordered) END AS fill_rate,
       CAST(count(*) FILTER (WHERE qty_received < qty_ordered) AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE qty_received > qty_ordered) AS BIGINT) AS n_over,
       CAST(sum(total_cost) AS DECIMAL(38,3)) AS total_cost
FROM fact_purchasing WHERE qty_ordered IS NOT NULL AND qty_received IS NOT NULL
GROUP BY supplier_id, route_id
"""
)

ROLLING_7DAY_SALES_SQL = with_layers(
    """
SELECT product_id, order_date, day_qty,
       CAST(sum(day_qty) OVER w AS BIGINT) AS qty_7d, CAST(sum(day_lines) OVER w AS BIGINT) AS lines_7d
FROM (SELECT product_id, order_date, CAST(sum(qty) AS BIGINT) AS day_qty, count(*) AS day_lines
      FROM fact_sales WHERE order_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY product_id ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
)

GROSS_MARGIN_BY_PRODUCT_SQL = with_layers(
    """
SELECT f.product_id, p.currency,
       CAST(count(*) FILTER (WHERE own) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE NOT coalesce(f.sale_currency = p.currency, false)) AS BIGINT) AS n_other_currency,
       CAST(sum(f.net_revenue) FILTER (WHERE own) AS DECIMAL(38,6)) AS net_revenue,
       CAST(sum(CAST(f.qty AS DECIMAL(20,0)) * p.base_cost) FILTER (WHERE own) AS DECIMAL(38,6)) AS cost,
       CAST(sum(f.net_revenue) FILTER (WHERE own) - sum(CAST(f.qty AS DECIMAL(20,0)) * p.base_cost) FILTER (WHERE own)
            AS DECIMAL(38,6)) AS margin
FROM (SELECT f.*, p.currency AS pcur, coalesce(f.sale_currency = p.currency, false) AND f.qty IS NOT NULL
             AND f.net_revenue IS NOT NULL AND p.base_cost IS NOT NULL AS own
      FROM fact_sales f JOIN dim_product p USING (product_id)) f
JOIN dim_product p USING (product_id)
GROUP BY f.product_id, p.currency
HAVING count(*) FILTER (WHERE own) > 0
"""
)

ABC_CLASSIFICATION_SQL = with_layers(
    """
SELECT sale_currency, product_id, revenue, rank, cum_share,
       CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT sale_currency, product_id, revenue,
             CAST(row_number() OVER (PARTITION BY sale_currency ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
             CAST(sum(revenue) OVER (PARTITION BY sale_currency ORDER BY revenue DESC, product_id
                                     ROWS UNBOUNDED PRECEDING) AS DOUBLE)
             / CAST(sum(revenue) OVER (PARTITION BY sale_currency) AS DOUBLE) AS cum_share
      FROM (SELECT sale_currency, product_id, CAST(sum(net_revenue) AS DECIMAL(38,6)) AS revenue
            FROM fact_sales WHERE sale_currency IS NOT NULL GROUP BY ALL HAVING sum(net_revenue) > 0))
"""
)

DAILY_REVENUE_ANOMALIES_SQL = with_layers(
    """
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
series AS (SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM days LEFT JOIN
           (SELECT order_date AS day, count(*) AS n FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) c USING (day)),
stats AS (SELECT day, n, count(*) OVER w AS k, avg(CAST(n AS DOUBLE)) OVER w AS mean,
                 stddev_pop(CAST(n AS DOUBLE)) OVER w AS sd
          FROM series WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, n, mean, sd, CASE WHEN sd <> 0 THEN (n - mean) / sd END AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (n - mean) / sd END) > 3, false) AS is_anomaly
FROM stats WHERE k >= 28
"""
)

TOPIC_ENGAGEMENT_SUMMARY_SQL = with_layers(
    """
SELECT t.topic_id, t.topic_pos AS line_no, t.query,
       CAST(coalesce(v.n_videos, 0) AS BIGINT) AS n_videos, CAST(coalesce(v.total_views, 0) AS BIGINT) AS total_views,
       CAST(coalesce(v.total_likes, 0) AS BIGINT) AS total_likes, CAST(coalesce(v.n_no_stats, 0) AS BIGINT) AS n_no_stats,
       CAST(coalesce(c.n_comments, 0) AS BIGINT) AS n_comments
FROM topics t
LEFT JOIN (SELECT topic_id, count(*) AS n_videos, sum(view_count) AS total_views, sum(like_count) AS total_likes,
                  count(*) FILTER (WHERE view_count IS NULL) AS n_no_stats FROM fact_youtube_videos GROUP BY 1) v USING (topic_id)
LEFT JOIN (SELECT topic_id, count(*) AS n_comments FROM fact_youtube_comments GROUP BY 1) c USING (topic_id)
"""
)

VIDEO_STATS_HISTORY_SQL = with_layers(
    """
SELECT s.video_id, s.batch_id, k.logical_date, s.ingestion_timestamp, s.view_count, s.like_count,
       CAST(s.view_count - lag(s.view_count) OVER (PARTITION BY s.video_id ORDER BY s.ingestion_timestamp, s.batch_id)
            AS BIGINT) AS views_delta
FROM (SELECT * FROM stage_youtube_videos WHERE video_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY video_id, batch_id
        ORDER BY ingestion_timestamp DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST) = 1) s
JOIN (SELECT batch_id, min(logical_date) AS logical_date FROM kept_runs GROUP BY batch_id) k USING (batch_id)
"""
)

COMMENT_LIKE_GROWTH_SQL = with_layers(
    """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingestion_timestamp DESC, video_id DESC NULLS LAST,
              topic_id DESC NULLS LAST, comment_text DESC NULLS LAST, like_count DESC NULLS LAST,
              published_at DESC NULLS LAST) AS r_last,
            row_number() OVER (PARTITION BY comment_id ORDER BY ingestion_timestamp ASC, video_id DESC NULLS LAST,
              topic_id DESC NULLS LAST, comment_text DESC NULLS LAST, like_count DESC NULLS LAST,
              published_at DESC NULLS LAST) AS r_first
  FROM stage_youtube_comments WHERE comment_id IS NOT NULL)
SELECT comment_id, max(video_id) FILTER (WHERE r_last = 1) AS video_id, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_runs,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
       max(like_count) FILTER (WHERE r_first = 1) AS first_likes, max(like_count) FILTER (WHERE r_last = 1) AS last_likes,
       max(like_count) FILTER (WHERE r_last = 1) - max(like_count) FILTER (WHERE r_first = 1) AS like_growth
FROM ranked GROUP BY comment_id
"""
)

TOP_VIDEOS_PER_TOPIC_SQL = with_layers(
    """
SELECT topic_id, rank, video_id, video_title, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic_id ORDER BY view_count DESC, video_id) AS INTEGER) AS rank
  FROM fact_youtube_videos WHERE view_count IS NOT NULL) WHERE rank <= 3
"""
)

CHANNEL_LEADERBOARD_SQL = with_layers(
    """
SELECT channel_title, n_videos, n_topics, total_views,
       CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT channel_title, CAST(count(*) AS BIGINT) AS n_videos, CAST(count(DISTINCT topic_id) AS BIGINT) AS n_topics,
             CAST(sum(view_count) AS BIGINT) AS total_views FROM fact_youtube_videos GROUP BY channel_title)
"""
)

TOPIC_OVERLAP_PAIRS_SQL = with_layers(
    """
, found AS (SELECT DISTINCT batch_id, video_id, topic_id, topic_pos FROM search_hits
            WHERE video_id IS NOT NULL AND topic_id IS NOT NULL)
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, CAST(count(DISTINCT a.video_id) AS BIGINT) AS shared_videos,
       CAST(count(DISTINCT a.batch_id) AS BIGINT) AS runs
FROM found a JOIN found b ON a.batch_id = b.batch_id AND a.video_id = b.video_id AND a.topic_pos < b.topic_pos
GROUP BY 1, 2
"""
)

DUPLICATE_COMMENT_TEXTS_SQL = with_layers(
    """
SELECT normal_text, CAST(count(DISTINCT comment_id) AS BIGINT) AS n_comments,
       CAST(count(DISTINCT video_id) AS BIGINT) AS n_videos, min(published_at) AS first_published
FROM (SELECT lower(regexp_replace(regexp_replace(comment_text, '^\\p{Zs}+|\\p{Zs}+$', '', 'g'), '\\p{Zs}+', ' ', 'g'))
             AS normal_text, comment_id, video_id, published_at FROM fact_youtube_comments)
GROUP BY normal_text HAVING count(DISTINCT comment_id) >= 2
"""
)

COMMENT_ACTIVITY_DAILY_SQL = with_layers(
    """
SELECT video_id, publish_day, n_comments, total_likes,
       CAST(sum(n_comments) OVER (PARTITION BY video_id ORDER BY publish_day ASC NULLS LAST ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS cum_comments
FROM (SELECT video_id, CAST(published_at AS DATE) AS publish_day, CAST(count(*) AS BIGINT) AS n_comments,
             CAST(sum(like_count) AS BIGINT) AS total_likes FROM fact_youtube_comments GROUP BY ALL)
"""
)

SEARCH_RANK_STABILITY_SQL = with_layers(
    """
, calls AS (SELECT DISTINCT s.batch_id, s.topic_id, k.logical_date FROM search_responses s
            JOIN (SELECT batch_id, min(logical_date) AS logical_date FROM kept_runs GROUP BY batch_id) k USING (batch_id)),
sets AS (SELECT batch_id, topic_id, list_distinct(list(video_id)) AS ids FROM search_hits
         WHERE video_id IS NOT NULL GROUP BY ALL),
per_run AS (SELECT c.topic_id, c.batch_id, c.logical_date, coalesce(s.ids, []) AS ids
            FROM calls c LEFT JOIN sets s USING (batch_id, topic_id)),
seq AS (SELECT topic_id, batch_id, ids, lag(batch_id) OVER w AS prev_batch_id, lag(ids) OVER w AS prev_ids
        FROM per_run WINDOW w AS (PARTITION BY topic_id ORDER BY logical_date, batch_id))
SELECT topic_id, batch_id, prev_batch_id,
       CASE WHEN len(list_distinct(list_concat(ids, prev_ids))) = 0 THEN 1.0
            ELSE len(list_intersect(ids, prev_ids)) / len(list_distinct(list_concat(ids, prev_ids))) END AS jaccard
FROM seq WHERE prev_batch_id IS NOT NULL
"""
)

PRODUCT_VERSION_HISTORY_SQL = with_layers(
    """
, winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, ingestion_timestamp ORDER BY
      product_code DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, uom DESC NULLS LAST,
      is_active DESC NULLS LAST, currency DESC NULLS LAST, base_price DESC NULLS LAST, base_cost DESC NULLS LAST,
      holding_cost_rate DESC NULLS LAST) AS _r FROM stage_product WHERE product_id IS NOT NULL) WHERE _r = 1),
flagged AS (
  SELECT *, lag(ROW(product_code, product_name, category, uom, is_active, currency, base_price, base_cost,
                    holding_cost_rate)) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) AS prev,
            row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) AS n
  FROM winners),
emitted AS (
  SELECT * FROM flagged WHERE n = 1 OR prev IS DISTINCT FROM ROW(product_code, product_name, category, uom, is_active,
                                                                  currency, base_price, base_cost, holding_cost_rate))
SELECT product_id, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) AS valid_to,
       lead(ingestion_timestamp) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) IS NULL AS is_current,
       product_name, category, is_active, currency, base_price, base_cost, holding_cost_rate
FROM emitted
"""
)

WEEKLY_DEMAND_SMOOTHING_SQL = with_layers(
    """
, weekly AS (SELECT product_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(qty) AS demand
             FROM fact_sales WHERE order_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL),
spans AS (SELECT product_id, min(week_start) AS lo FROM weekly GROUP BY 1),
weeks AS (SELECT product_id, CAST(unnest(generate_series(lo, DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM spans),
series AS (SELECT w.product_id, w.week_start, CAST(coalesce(x.demand, 0) AS BIGINT) AS demand,
                  row_number() OVER (PARTITION BY w.product_id ORDER BY w.week_start) AS t
           FROM weeks w LEFT JOIN weekly x USING (product_id, week_start)),
smooth AS (SELECT product_id, week_start, demand, t, CAST(demand AS DOUBLE) AS level FROM series WHERE t = 1
           UNION ALL
           SELECT s.product_id, s.week_start, s.demand, s.t, 0.3 * s.demand + 0.7 * p.level
           FROM series s JOIN smooth p ON s.product_id = p.product_id AND s.t = p.t + 1)
SELECT product_id, week_start, demand, level FROM smooth
"""
).replace("WITH ", "WITH RECURSIVE ", 1)

APPROX_LEAD_TIME_PERCENTILES_SQL = with_layers(
    """
, leads AS (SELECT route_id, receipt_date - order_date AS lead FROM fact_purchasing
            WHERE receipt_date IS NOT NULL AND order_date IS NOT NULL),
counted AS (SELECT route_id, lead, count(*) AS c FROM leads GROUP BY ALL),
cum AS (SELECT route_id, lead, sum(c) OVER (PARTITION BY route_id ORDER BY lead ROWS UNBOUNDED PRECEDING) AS cum,
               sum(c) OVER (PARTITION BY route_id) AS n FROM counted)
SELECT route_id, CAST(max(n) AS BIGINT) AS n_received,
       CAST(min(lead) FILTER (WHERE cum >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(lead) FILTER (WHERE cum >= ceil(0.95 * n)) AS INTEGER) AS p95
FROM cum GROUP BY route_id
"""
)

APPROX_PRICE_QUANTILES_SQL = with_layers(
    """
, counted AS (SELECT p.category, f.sale_currency, f.unit_price, count(*) AS c
              FROM fact_sales f JOIN dim_product p USING (product_id) WHERE f.unit_price IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY category, sale_currency ORDER BY unit_price ROWS UNBOUNDED PRECEDING) AS cum,
               sum(c) OVER (PARTITION BY category, sale_currency) AS n FROM counted)
SELECT category, sale_currency, CAST(max(n) AS BIGINT) AS n_lines,
       CAST(min(unit_price) FILTER (WHERE cum >= ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(min(unit_price) FILTER (WHERE cum >= ceil(0.9 * n)) AS DOUBLE) AS p90,
       CAST(min(unit_price) FILTER (WHERE cum >= ceil(0.99 * n)) AS DOUBLE) AS p99
FROM cum GROUP BY category, sale_currency
"""
)

HEAVY_HITTER_PRODUCTS_SQL = with_layers(
    """
SELECT product_id, CAST(count(*) AS BIGINT) AS approx_lines, count(*) / (SELECT count(*) FROM fact_sales) AS share
FROM fact_sales GROUP BY product_id HAVING count(*) > 0.01 * (SELECT count(*) FROM fact_sales)
"""
)

DELIVERY_CHANGE_SUMMARY_SQL = with_layers(
    """
, every AS (
  SELECT batch_id, logical_date, ingested_at, sales_id, product_id, customer_id, channel_id,
         CAST(order_date AS DATE) AS order_date, CAST(CAST(qty AS DECIMAL(38,0)) AS INTEGER) AS qty,
         CAST(unit_price AS DECIMAL(18,3)) AS unit_price, CAST(discount_rate AS DECIMAL(18,3)) AS discount_rate,
         sale_currency
  FROM (SELECT batch_id, logical_date, ingested_at, """
    + ", ".join(f"{null_tokens(c)} AS {c}" for c in SALES_COLS)
    + """ FROM sales_feed)),
own AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id, batch_id, logical_date, ingested_at ORDER BY
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST, channel_id DESC NULLS LAST, order_date DESC NULLS LAST,
      qty DESC NULLS LAST, unit_price DESC NULLS LAST, discount_rate DESC NULLS LAST, sale_currency DESC NULLS LAST) AS _r
    FROM every WHERE sales_id IS NOT NULL) WHERE _r = 1),
gone AS (SELECT logical_date, ingested_at, lead(ingested_at) OVER (PARTITION BY logical_date ORDER BY ingested_at) AS gone_at
         FROM (SELECT DISTINCT logical_date, ingested_at FROM sales_feed)),
lives AS (SELECT own.*, gone_at, ROW(own.product_id, own.customer_id, own.channel_id, own.order_date, own.qty, own.unit_price, own.discount_rate, own.sale_currency) AS vals FROM own JOIN gone USING (logical_date, ingested_at)),
status AS (
  SELECT o.batch_id, o.logical_date, o.ingested_at,
         CASE WHEN count(b.ingested_at) = 0 THEN 'new'
              WHEN max_by(b.vals, b.ingested_at) IS NOT DISTINCT FROM any_value(o.vals) THEN 'unchanged'
              ELSE 'changed' END AS st
  FROM lives o LEFT JOIN lives b ON b.sales_id = o.sales_id AND b.ingested_at < o.ingested_at
    AND (b.gone_at IS NULL OR b.gone_at >= o.ingested_at)
  GROUP BY o.batch_id, o.logical_date, o.ingested_at, o.sales_id),
per_key AS (SELECT batch_id, logical_date, ingested_at, count(*) AS distinct_keys,
                   count(*) FILTER (WHERE st = 'new') AS n_new, count(*) FILTER (WHERE st = 'changed') AS n_changed,
                   count(*) FILTER (WHERE st = 'unchanged') AS n_unchanged FROM status GROUP BY ALL),
per_delivery AS (SELECT batch_id, logical_date, ingested_at, count(*) AS rows,
                        count(*) FILTER (WHERE sales_id IS NULL) AS null_keys FROM every GROUP BY ALL)
SELECT d.batch_id, d.logical_date, d.ingested_at, CAST(d.rows AS BIGINT) AS rows,
       CAST(coalesce(k.distinct_keys, 0) AS BIGINT) AS distinct_keys, CAST(coalesce(k.n_new, 0) AS BIGINT) AS n_new,
       CAST(coalesce(k.n_changed, 0) AS BIGINT) AS n_changed, CAST(coalesce(k.n_unchanged, 0) AS BIGINT) AS n_unchanged,
       CAST(d.null_keys AS BIGINT) AS null_keys
FROM per_delivery d LEFT JOIN per_key k USING (batch_id, logical_date, ingested_at)
"""
)

STOCKOUT_DAYS_SQL = with_layers(
    """
SELECT product_id, date_day, on_hand_qty, qty_recent, sale_days_recent FROM (
  SELECT s.product_id, s.date_day, s.on_hand_qty,
         (SELECT CAST(sum(d.q) AS BIGINT) FROM (SELECT order_date, sum(qty) AS q FROM fact_sales f
              WHERE f.product_id = s.product_id AND f.order_date IS NOT NULL AND f.qty IS NOT NULL GROUP BY order_date) d
          WHERE d.order_date BETWEEN s.date_day - INTERVAL 6 DAY AND s.date_day) AS qty_recent,
         (SELECT CAST(count(DISTINCT f.order_date) AS BIGINT) FROM fact_sales f
          WHERE f.product_id = s.product_id AND f.qty IS NOT NULL
            AND f.order_date BETWEEN s.date_day - INTERVAL 6 DAY AND s.date_day) AS sale_days_recent
  FROM fact_daily_stock s WHERE s.date_day IS NOT NULL AND s.on_hand_qty <= 0)
WHERE qty_recent > 0
"""
)

STOCK_TURNOVER_BY_CATEGORY_SQL = with_layers(
    """
, cost AS (SELECT product_id, category, currency, base_cost FROM dim_product WHERE base_cost IS NOT NULL),
sold AS (SELECT c.category, c.currency, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
                CAST(sum(CAST(f.qty AS DECIMAL(20,0)) * c.base_cost) AS DECIMAL(38,3)) AS cogs
         FROM fact_sales f JOIN cost c USING (product_id)
         WHERE f.order_date IS NOT NULL AND f.qty IS NOT NULL GROUP BY ALL),
daily AS (SELECT c.category, c.currency, CAST(date_trunc('month', s.date_day) AS DATE) AS month, s.date_day,
                 sum(CAST(greatest(s.on_hand_qty, 0) AS DECIMAL(20,0)) * c.base_cost) AS value
          FROM fact_daily_stock s JOIN cost c USING (product_id)
          WHERE s.date_day IS NOT NULL AND s.on_hand_qty IS NOT NULL GROUP BY ALL),
held AS (SELECT category, currency, month, avg(CAST(value AS DOUBLE)) AS avg_inventory_value, count(*) AS stock_days
         FROM daily GROUP BY ALL)
SELECT category, currency, month, CAST(coalesce(max(cogs), 0) AS DECIMAL(38,3)) AS cogs,
       max(avg_inventory_value) AS avg_inventory_value, CAST(coalesce(max(stock_days), 0) AS BIGINT) AS stock_days,
       CASE WHEN max(avg_inventory_value) > 0 THEN CAST(max(cogs) AS DOUBLE) / max(avg_inventory_value) END AS turnover
FROM (SELECT * FROM held UNION ALL BY NAME SELECT * FROM sold) GROUP BY category, currency, month
"""
)

_DELIVERED_VALUES = " UNION ALL ".join(
    f"SELECT '{spec.table}' AS feed, batch_id, ingested_at, '{c}' AS key_name, {null_tokens(c)} AS v FROM {spec.table}"
    for spec in (*FEEDS.values(), SUPPLIER, CHARGE, RATE)
    for c in spec.columns
)
PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH typed AS (SELECT feed, batch_id, key_name, CASE WHEN v IS NULL THEN 'missing'
    WHEN regexp_full_match(v, '-?[0-9]+') THEN 'integer' WHEN regexp_full_match(v, '-?[0-9]+[.][0-9]+') THEN 'decimal'
    WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'date' ELSE 'text' END AS value_type
  FROM ({_DELIVERED_VALUES})),
n AS (SELECT *, count(*) AS n FROM typed GROUP BY ALL),
d AS (SELECT feed, batch_id, lag(batch_id) OVER (PARTITION BY feed ORDER BY loaded_at) AS previous
  FROM (SELECT feed, batch_id, min(ingested_at) AS loaded_at FROM ({_DELIVERED_VALUES}) GROUP BY ALL)),
both_sides AS (SELECT feed, batch_id, key_name, value_type, n AS own, 0 AS old FROM n
  UNION ALL SELECT d.feed, d.batch_id, key_name, value_type, 0, n FROM d JOIN n ON n.feed = d.feed AND n.batch_id = d.previous)
SELECT feed, batch_id, key_name, value_type, CAST(sum(own) AS BIGINT) AS n_values, CAST(sum(old) AS BIGINT) AS n_previous,
  CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(own) = 0 THEN 'lost' END AS change
FROM both_sides GROUP BY feed, batch_id, key_name, value_type
"""

SUPPLIER_PRICE_VARIANCE_SQL = with_layers(
    """
, lines AS (SELECT * FROM fact_purchasing WHERE unit_cost IS NOT NULL),
counted AS (SELECT product_id, supplier_id, unit_cost, count(*) AS c FROM lines GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY product_id, supplier_id ORDER BY unit_cost ROWS UNBOUNDED PRECEDING) AS cum,
               sum(c) OVER (PARTITION BY product_id, supplier_id) AS n FROM counted),
med AS (SELECT product_id, supplier_id, min(unit_cost) FILTER (WHERE cum >= ceil(0.5 * n)) AS median_cost
        FROM cum GROUP BY ALL),
firsts AS (SELECT product_id, supplier_id,
                  arg_min(unit_cost, ROW(order_date, po_line_id)) FILTER (WHERE order_date IS NOT NULL) AS first_cost,
                  arg_max(unit_cost, ROW(order_date, po_line_id)) FILTER (WHERE order_date IS NOT NULL) AS last_cost,
                  CAST(count(*) AS BIGINT) AS n_lines, min(unit_cost) AS min_cost, max(unit_cost) AS max_cost
           FROM lines GROUP BY ALL),
outl AS (SELECT c.product_id, c.supplier_id,
                CAST(sum(CASE WHEN abs(c.unit_cost - m.median_cost) > 0.25 * abs(m.median_cost) THEN c.c ELSE 0 END)
                     AS BIGINT) AS n_outliers
         FROM counted c JOIN med m ON c.product_id IS NOT DISTINCT FROM m.product_id
                                  AND c.supplier_id IS NOT DISTINCT FROM m.supplier_id
         GROUP BY ALL)
SELECT f.product_id, f.supplier_id, f.n_lines, f.min_cost, m.median_cost, f.max_cost, f.first_cost, f.last_cost,
       CASE WHEN f.first_cost <> 0 THEN CAST(f.last_cost - f.first_cost AS DOUBLE) / CAST(f.first_cost AS DOUBLE) END
           AS drift,
       o.n_outliers
FROM firsts f
JOIN med m ON f.product_id IS NOT DISTINCT FROM m.product_id AND f.supplier_id IS NOT DISTINCT FROM m.supplier_id
JOIN outl o ON f.product_id IS NOT DISTINCT FROM o.product_id AND f.supplier_id IS NOT DISTINCT FROM o.supplier_id
"""
)

REORDER_ALERTS_SQL = with_layers(
    """
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
prods AS (SELECT DISTINCT product_id FROM fact_sales),
daily AS (SELECT product_id, order_date AS d, sum(qty) AS q FROM fact_sales
          WHERE order_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL),
series AS (SELECT p.product_id, coalesce(daily.q, 0) AS q FROM prods p CROSS JOIN days
           LEFT JOIN daily ON daily.product_id = p.product_id AND daily.d = days.d),
demand AS (SELECT product_id, avg(q) AS mean_daily, stddev_pop(q) AS sd_daily FROM series GROUP BY product_id),
lead AS (SELECT product_id, avg(CAST(receipt_date - order_date AS DOUBLE)) AS lead_days FROM fact_purchasing
         WHERE receipt_date IS NOT NULL AND order_date IS NOT NULL GROUP BY product_id),
policy AS (SELECT product_id, mean_daily, 1.65 * sd_daily * sqrt(greatest(lead_days, 0)) AS safety_stock,
                  mean_daily * greatest(lead_days, 0) + 1.65 * sd_daily * sqrt(greatest(lead_days, 0)) AS reorder_point
           FROM demand JOIN lead USING (product_id)),
latest AS (SELECT product_id, arg_max(date_day, date_day) AS last_day, arg_max(on_hand_qty, ROW(date_day, on_hand_qty))
                  AS on_hand_qty
           FROM fact_daily_stock WHERE date_day IS NOT NULL AND on_hand_qty IS NOT NULL GROUP BY product_id)
SELECT l.product_id, l.last_day, l.on_hand_qty, p.safety_stock, p.reorder_point,
       p.reorder_point - l.on_hand_qty AS shortfall,
       CASE WHEN p.mean_daily > 0 THEN l.on_hand_qty / p.mean_daily END AS days_of_supply
FROM latest l JOIN policy p USING (product_id)
WHERE l.on_hand_qty < p.reorder_point
"""
)

OPEN_PURCHASE_ORDERS_SQL = with_layers(
    """
SELECT supplier_id, product_id, CAST(count(*) AS BIGINT) AS n_open, CAST(sum(qty_ordered) AS BIGINT) AS qty_on_order,
       CAST(sum(total_cost) AS DECIMAL(38,3)) AS value_on_order, min(order_date) AS oldest_order,
       CAST(DATE '2025-12-31' - min(order_date) AS INTEGER) AS max_age_days
FROM fact_purchasing WHERE receipt_date IS NULL GROUP BY supplier_id, product_id
"""
)

REPORTS_SQL = {
    "open_purchase_orders": OPEN_PURCHASE_ORDERS_SQL,
    "reorder_alerts": REORDER_ALERTS_SQL,
    "supplier_price_variance": SUPPLIER_PRICE_VARIANCE_SQL,
    "stockout_days": STOCKOUT_DAYS_SQL,
    "stock_turnover_by_category": STOCK_TURNOVER_BY_CATEGORY_SQL,
    "payload_schema_drift": PAYLOAD_SCHEMA_DRIFT_SQL,
    "negative_stock_spells": NEGATIVE_STOCK_SPELLS_SQL,
    "stock_series_gap_fill": STOCK_SERIES_GAP_FILL_SQL,
    "days_of_supply": DAYS_OF_SUPPLY_SQL,
    "holding_cost_by_category_month": HOLDING_COST_BY_CATEGORY_MONTH_SQL,
    "inbound_outbound_balance": INBOUND_OUTBOUND_BALANCE_SQL,
    "safety_stock_reorder_point": SAFETY_STOCK_REORDER_POINT_SQL,
    "monthly_revenue_by_product": MONTHLY_REVENUE_BY_PRODUCT_SQL,
    "category_revenue_by_currency": CATEGORY_REVENUE_BY_CURRENCY_SQL,
    "channel_mix_monthly": CHANNEL_MIX_MONTHLY_SQL,
    "customer_purchase_summary": CUSTOMER_PURCHASE_SUMMARY_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "supplier_lead_time": SUPPLIER_LEAD_TIME_SQL,
    "supplier_fill_rate": SUPPLIER_FILL_RATE_SQL,
    "rolling_7day_sales": ROLLING_7DAY_SALES_SQL,
    "gross_margin_by_product": GROSS_MARGIN_BY_PRODUCT_SQL,
    "abc_classification": ABC_CLASSIFICATION_SQL,
    "daily_revenue_anomalies": DAILY_REVENUE_ANOMALIES_SQL,
    "topic_engagement_summary": TOPIC_ENGAGEMENT_SUMMARY_SQL,
    "video_stats_history": VIDEO_STATS_HISTORY_SQL,
    "comment_like_growth": COMMENT_LIKE_GROWTH_SQL,
    "top_videos_per_topic": TOP_VIDEOS_PER_TOPIC_SQL,
    "channel_leaderboard": CHANNEL_LEADERBOARD_SQL,
    "topic_overlap_pairs": TOPIC_OVERLAP_PAIRS_SQL,
    "duplicate_comment_texts": DUPLICATE_COMMENT_TEXTS_SQL,
    "comment_activity_daily": COMMENT_ACTIVITY_DAILY_SQL,
    "search_rank_stability": SEARCH_RANK_STABILITY_SQL,
    "product_version_history": PRODUCT_VERSION_HISTORY_SQL,
    "weekly_demand_smoothing": WEEKLY_DEMAND_SMOOTHING_SQL,
    "approx_lead_time_percentiles": APPROX_LEAD_TIME_PERCENTILES_SQL,
    "approx_price_quantiles": APPROX_PRICE_QUANTILES_SQL,
    "heavy_hitter_products": HEAVY_HITTER_PRODUCTS_SQL,
    "delivery_change_summary": DELIVERY_CHANGE_SUMMARY_SQL,
}
