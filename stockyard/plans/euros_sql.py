"""Supplier terms, charges, rates and the reports built on them restated as plain SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from stockyard.plans.publish_sql import null_tokens, with_layers
from stockyard.plans.reports_sql import SAFETY_STOCK_REORDER_POINT_SQL


def _newest(table: str, columns: dict[str, str], key: str, ties: str) -> str:
    """The newest version per key over the last-loaded delivery of each date."""
    chosen = ", ".join(f"{expression} AS {name}" for name, expression in columns.items())
    return f"""
SELECT * EXCLUDE (n, ingested_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ingested_at DESC, {ties}) AS n
  FROM (SELECT ingested_at, {chosen} FROM {table} f
        WHERE ingested_at = (SELECT max(ingested_at) FROM {table} g WHERE g.logical_date = f.logical_date))
) WHERE n = 1"""


_SUPPLIERS = _newest(
    "supplier_feed",
    {
        "supplier_id": null_tokens("supplier_id"),
        "supplier_name": null_tokens("supplier_name"),
        "region": null_tokens("region"),
        "agreed_lead_days": f"CAST(CAST({null_tokens('agreed_lead_days')} AS DECIMAL(38,0)) AS INTEGER)",
    },
    "supplier_id",
    "supplier_name DESC NULLS LAST, region DESC NULLS LAST, agreed_lead_days DESC NULLS LAST",
)
_RATES = _newest(
    "rate_feed",
    {
        "currency": f"upper(trim({null_tokens('currency')}))",
        "valid_from": f"CAST({null_tokens('rate_date')} AS DATE)",
        "rate": f"CAST({null_tokens('rate')} AS DECIMAL(18,4))",
    },
    "currency, valid_from",
    "rate DESC NULLS LAST",
)
_CHARGES = _newest(
    "charge_feed",
    {
        "charge_id": null_tokens("charge_id"),
        "po_line_id": null_tokens("po_line_id"),
        "charge_type": f"lower(trim({null_tokens('charge_type')}))",
        "charge_date": f"CAST({null_tokens('charge_date')} AS DATE)",
        "amount": f"CAST({null_tokens('amount')} AS DECIMAL(18,3))",
        "charge_currency": null_tokens("charge_currency"),
    },
    "charge_id",
    "po_line_id DESC NULLS LAST, charge_type DESC NULLS LAST, charge_date DESC NULLS LAST, "
    "amount DESC NULLS LAST, charge_currency DESC NULLS LAST",
)


def _euros(amount: str, currency: str, day: str) -> str:
    return f"""CASE WHEN {day} IS NULL THEN NULL WHEN upper(trim({currency})) = 'EUR' THEN CAST({amount} AS DOUBLE)
ELSE CAST({amount} AS DOUBLE) / (SELECT CAST(max_by(r.rate, r.valid_from) AS DOUBLE) FROM rates r
      WHERE r.currency = upper(trim({currency})) AND r.valid_from <= {day}) END"""


_TERMS = f"""
, suppliers AS (SELECT * FROM ({_SUPPLIERS}) WHERE supplier_id IS NOT NULL),
rates AS (SELECT * FROM ({_RATES}) WHERE currency IS NOT NULL AND valid_from IS NOT NULL AND rate > 0),
charges AS (SELECT *, {_euros('amount', 'charge_currency', 'charge_date')} AS amount_eur
            FROM ({_CHARGES}) c WHERE charge_id IS NOT NULL AND po_line_id IS NOT NULL),
bought AS (SELECT *, {_euros('qty_ordered * unit_cost', 'purch_currency', 'order_date')} AS spend_eur,
                  {_euros('unit_cost', 'purch_currency', 'receipt_date')} AS unit_eur FROM silver_purchasing)
"""

DIM_SUPPLIER_SQL = with_layers(_TERMS + "SELECT * FROM suppliers")

DIM_EXCHANGE_RATE_SQL = with_layers(
    _TERMS
    + """SELECT currency, valid_from, (SELECT min(n.valid_from) FROM rates n
  WHERE n.currency = r.currency AND n.valid_from > r.valid_from) AS valid_to, rate FROM rates r"""
)

FACT_PURCHASE_CHARGES_SQL = with_layers(_TERMS + "SELECT * FROM charges")

LANDED_COST_BY_ROUTE_SQL = with_layers(
    _TERMS
    + """, lines AS (SELECT b.*,
  (SELECT sum(amount_eur) FROM charges c WHERE c.po_line_id = b.po_line_id AND charge_type = 'freight') AS freight,
  (SELECT sum(amount_eur) FROM charges c WHERE c.po_line_id = b.po_line_id AND charge_type = 'duty') AS duty,
  (SELECT sum(amount_eur) FROM charges c WHERE c.po_line_id = b.po_line_id) AS charged FROM bought b)
SELECT route_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_lines,
  coalesce(sum(spend_eur), 0) AS purchase_eur, coalesce(sum(freight), 0) AS freight_eur,
  coalesce(sum(duty), 0) AS duty_eur, coalesce(sum(spend_eur), 0) + coalesce(sum(charged), 0) AS landed_eur,
  count(*) - count(spend_eur) AS n_unpriced, avg(receipt_date - order_date) AS avg_receipt_days,
  count(*) - count(receipt_date) AS n_unreceived
FROM lines GROUP BY ALL"""
)

MONTHLY_PROFIT_IN_EUROS_SQL = with_layers(
    _TERMS
    + f""", valued AS (SELECT s.order_date, upper(trim(p.category)) AS category,
  {_euros('s.net_revenue', 's.sale_currency', 's.order_date')} AS revenue,
  {_euros('s.qty * p.base_cost', 'p.currency', 's.order_date')} AS cost
  FROM fact_sales s LEFT JOIN dim_product p USING (product_id)),
sums AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
  count(revenue + cost) AS n_lines, count(*) - count(revenue + cost) AS n_left_out,
  coalesce(sum(revenue) FILTER (cost IS NOT NULL), 0) AS revenue_eur,
  coalesce(sum(cost) FILTER (revenue IS NOT NULL), 0) AS cost_eur FROM valued GROUP BY ALL)
SELECT *, revenue_eur - cost_eur AS margin_eur,
  CASE WHEN revenue_eur <> 0 THEN (revenue_eur - cost_eur) / revenue_eur END AS margin_rate FROM sums"""
)

SUPPLIER_SCORECARD_SQL = with_layers(
    _TERMS
    + """, ids AS (SELECT supplier_id FROM suppliers UNION
             SELECT supplier_id FROM silver_purchasing WHERE supplier_id IS NOT NULL),
lines AS (SELECT i.supplier_id, s.supplier_name, s.region, s.agreed_lead_days, b.supplier_id AS bought_from,
    greatest(b.receipt_date - b.order_date - s.agreed_lead_days, 0) AS late, b.qty_received - b.qty_ordered AS over,
    b.receipt_date - b.order_date + s.agreed_lead_days + b.qty_received + b.qty_ordered IS NOT NULL AS judged,
    b.spend_eur
  FROM ids i LEFT JOIN suppliers s USING (supplier_id) LEFT JOIN bought b ON b.supplier_id = i.supplier_id),
scores AS (SELECT supplier_id, supplier_name, region, agreed_lead_days, count(bought_from) AS n_lines,
    count(*) FILTER (judged) AS n_judged,
    avg(CASE WHEN late = 0 AND over >= 0 THEN 1.0 ELSE 0.0 END) FILTER (judged) AS otif_rate,
    avg(late) FILTER (judged) AS avg_days_late, coalesce(sum(spend_eur), 0) AS spend_eur
  FROM lines GROUP BY ALL)
SELECT *, CASE WHEN region IS NOT NULL AND otif_rate IS NOT NULL THEN CAST(1 + (
    SELECT count(*) FROM scores o WHERE upper(trim(o.region)) = upper(trim(s.region)) AND o.otif_rate > s.otif_rate + 1e-12
  ) AS INTEGER) END AS region_rank FROM scores s"""
)

# Every unit is a row here: the k-th sold meets the k-th received.
FIFO_COST_OF_GOODS_SOLD_SQL = with_layers(
    _TERMS
    + """, received AS (SELECT product_id, unit_eur, row_number() OVER (
    PARTITION BY product_id ORDER BY receipt_date, po_line_id NULLS FIRST) AS k
  FROM (SELECT *, unnest(range(qty_received)) FROM bought WHERE qty_received > 0 AND receipt_date IS NOT NULL)),
sold AS (SELECT product_id, order_date, row_number() OVER (PARTITION BY product_id ORDER BY order_date) AS k
  FROM (SELECT *, unnest(range(qty)) FROM fact_sales WHERE qty > 0 AND order_date IS NOT NULL))
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS qty_sold,
  count(unit_eur) AS qty_costed, sum(unit_eur) AS cost_eur
FROM sold LEFT JOIN received USING (product_id, k) GROUP BY ALL"""
)

DEMAND_UPLIFT_AFTER_VIDEO_SQL = with_layers(
    """
, v AS (SELECT video_id, topic_id, CAST(published_at AS DATE) AS publish_date FROM fact_youtube_videos),
q AS (SELECT v.*,
  (SELECT coalesce(sum(qty), 0) FROM fact_sales WHERE order_date BETWEEN publish_date - 28 AND publish_date - 1) AS qb,
  (SELECT coalesce(sum(qty), 0) FROM fact_sales WHERE order_date BETWEEN publish_date + 1 AND publish_date + 28) AS qa
  FROM v WHERE publish_date - 28 >= (SELECT min(order_date) FROM fact_sales)
           AND publish_date + 28 <= (SELECT max(order_date) FROM fact_sales))
SELECT video_id, topic_id, publish_date, CAST(qb AS BIGINT) AS qty_before, CAST(qa AS BIGINT) AS qty_after,
  CASE WHEN qb > 0 THEN qa / qb - 1 END AS uplift FROM q"""
)

COST_AT_SALE_SQL = with_layers(
    _TERMS
    + f""", priced AS (SELECT s.*, (SELECT max_by(struct_pack(id := p.po_line_id, day := p.order_date, cost := p.unit_cost,
        currency := p.purch_currency), (p.order_date, coalesce('1' || p.po_line_id, '0')))
    FROM silver_purchasing p WHERE p.product_id = s.product_id AND p.order_date <= s.order_date
      AND p.unit_cost IS NOT NULL) AS l FROM fact_sales s),
lines AS (SELECT *, l.id AS po_line_id, l.day AS cost_date, l.cost AS unit_cost, l.currency AS purch_currency FROM priced)
SELECT sales_id, product_id, order_date, po_line_id, cost_date, unit_cost, purch_currency,
  {_euros('net_revenue', 'sale_currency', 'order_date')} AS revenue_eur,
  {_euros('qty * unit_cost', 'purch_currency', 'cost_date')} AS cost_eur FROM lines"""
)

RECEIPT_TIME_SURVIVAL_SQL = with_layers(
    """
, t AS (SELECT route_id, receipt_date IS NOT NULL AS received, coalesce(receipt_date,
    (SELECT max(greatest(order_date, receipt_date)) FROM silver_purchasing)) - order_date AS days
  FROM silver_purchasing WHERE order_date IS NOT NULL),
n AS (SELECT route_id, days, count(*) AS n_received, (SELECT count(*) FROM t o
    WHERE o.route_id IS NOT DISTINCT FROM t.route_id AND o.days >= t.days) AS n_at_risk
  FROM t WHERE received GROUP BY route_id, days)
SELECT route_id, CAST(days AS INTEGER) AS days, n_received, n_at_risk,
  product(1 - n_received / n_at_risk) OVER (PARTITION BY route_id ORDER BY days) AS share_open FROM n"""
)

REPLENISHMENT_PLAN_SQL = with_layers(
    _TERMS
    + f""", prices AS (SELECT product_id, supplier_id, sum(spend_eur) / sum(qty_ordered) AS price FROM bought
  WHERE supplier_id IS NOT NULL AND qty_ordered > 0 AND spend_eur IS NOT NULL GROUP BY ALL),
cheapest AS (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price, supplier_id) = 1),
latest AS (SELECT product_id, on_hand_qty + coalesce(in_transit_qty, 0) - coalesce(reserved_qty, 0) AS position
  FROM fact_daily_stock WHERE date_day IS NOT NULL AND on_hand_qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date_day DESC) = 1),
orders AS (SELECT *, greatest(1, ceil(reorder_point + 28 * mean_daily - position)) AS order_qty
  FROM latest JOIN ({SAFETY_STOCK_REORDER_POINT_SQL}) USING (product_id) WHERE position < reorder_point)
SELECT product_id, CAST(position AS BIGINT) AS position, reorder_point, CAST(order_qty AS BIGINT) AS order_qty,
  supplier_id, price AS unit_cost_eur, order_qty * price AS order_value_eur
FROM orders LEFT JOIN cheapest USING (product_id)"""
)

STOCK_RECONCILIATION_SQL = with_layers(
    """
, reports AS (SELECT product_id, date_day, lag(date_day) OVER w AS previous_day, on_hand_qty, lag(on_hand_qty) OVER w AS had
  FROM fact_daily_stock WHERE date_day IS NOT NULL AND on_hand_qty IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY date_day)),
moved AS (SELECT *,
  (SELECT coalesce(sum(qty_received), 0) FROM silver_purchasing p WHERE p.product_id = r.product_id
     AND p.receipt_date > r.previous_day AND p.receipt_date <= r.date_day) AS received,
  (SELECT coalesce(sum(qty), 0) FROM fact_sales s WHERE s.product_id = r.product_id
     AND s.order_date > r.previous_day AND s.order_date <= r.date_day) AS sold
  FROM reports r WHERE previous_day IS NOT NULL)
SELECT product_id, date_day, previous_day, on_hand_qty, CAST(received AS BIGINT) AS received_qty,
  CAST(sold AS BIGINT) AS sold_qty, CAST(on_hand_qty - had - received + sold AS BIGINT) AS unexplained_qty FROM moved"""
)

SALES_DASHBOARD_CUBE_SQL = with_layers(
    _TERMS
    + f""", lines AS (SELECT f.*, upper(trim(p.category)) AS category, CAST(date_trunc('month', order_date) AS DATE) AS month,
    {_euros('net_revenue', 'sale_currency', 'order_date')} AS eur
  FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories, grouping(channel_id) = 1 AS all_channels,
  month, category, channel_id, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
  CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_qty, coalesce(sum(eur), 0) AS revenue_eur
FROM lines GROUP BY CUBE (month, category, channel_id)"""
)

EUROS_SQL = {
    "replenishment_plan": REPLENISHMENT_PLAN_SQL,
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "sales_dashboard_cube": SALES_DASHBOARD_CUBE_SQL,
    "cost_at_sale": COST_AT_SALE_SQL,
    "receipt_time_survival": RECEIPT_TIME_SURVIVAL_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_exchange_rate": DIM_EXCHANGE_RATE_SQL,
    "fact_purchase_charges": FACT_PURCHASE_CHARGES_SQL,
    "landed_cost_by_route": LANDED_COST_BY_ROUTE_SQL,
    "monthly_profit_in_euros": MONTHLY_PROFIT_IN_EUROS_SQL,
    "supplier_scorecard": SUPPLIER_SCORECARD_SQL,
    "fifo_cost_of_goods_sold": FIFO_COST_OF_GOODS_SOLD_SQL,
    "demand_uplift_after_video": DEMAND_UPLIFT_AFTER_VIDEO_SQL,
}
