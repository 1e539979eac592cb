"""DuckDB reference SQL stating what each job returns, over tables registered under their names.

The statements are written from the job definitions, independently of the Spark
code, and tests compare the two at every data scale.  Shared steps (cleaning, the
order payment summary, the order sequence) are CTE constants reused below.
"""

from __future__ import annotations

# Constants the Spark jobs use by default, repeated here as SQL literals.
AS_OF = "DATE '2025-01-01'"
LOADED_AT = "TIMESTAMP '2025-01-01 00:00:00'"
RUN_START = "TIMESTAMP '2025-01-01 00:00:00'"
CHECK_TIME = "TIMESTAMP '2025-05-01 00:00:00'"
DEFAULT_SINCE = "TIMESTAMP '2023-01-01 00:00:00'"

ISO_TS = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?"
WORDS = r"([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+)"


def _iso(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{ISO_TS}') "
        f"THEN try_cast(replace(regexp_replace({x}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END)"
    )


def _date(x: str, pattern: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END)"


def _ymd(x: str) -> str:
    return _date(x, r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d")


def _order_date(x: str) -> str:
    return "coalesce(" + ", ".join([
        _date(x, r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        _date(x, r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
        _date(x, r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        _date(x, r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    ]) + ")"


def _title(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({x}, '{WORDS}', 1), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '') END)"
    )


def _money(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


def _flag(x: str) -> str:
    return f"coalesce(lower(trim({x})) = 'true', false)"


def _rdiv(n: str, d: str, s: int, out: str) -> str:
    """round(n / d, s) half away from zero for exact integers n, d; NULL when d is 0."""
    nn, dd = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    q = f"((2 * abs({nn}) * {10**s} + abs({dd})) // (2 * abs({dd})))"
    unit = "1" if s == 0 else "0." + "0" * (s - 1) + "1"
    return (
        f"(CASE WHEN {dd} <> 0 THEN CAST(CAST(sign({nn}) * sign({dd}) * {q} AS DECIMAL(38,0)) "
        f"* CAST({unit} AS DECIMAL(38,{s})) AS {out}) END)"
    )


def _cents(x: str) -> str:
    return f"CAST({x} * 100 AS HUGEINT)"


CLEAN_CUSTOMERS = f"""
SELECT id AS customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       lower(trim(email)) AS email, trim(phone) AS phone, upper(trim(country_code)) AS country_code,
       {_title('trim(city)')} AS city, {_ymd('signup_date')} AS signup_date,
       lower(trim(account_status)) AS account_status, nullif(trim(referral_code), '') AS referral_code,
       coalesce(lower(trim(account_status)) = 'active', false) AS is_active, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_customers
"""

CLEAN_ORDERS = f"""
SELECT id AS order_id, customer_id, {_order_date('order_date')} AS order_date,
       {_iso('created_at')} AS created_at, {_iso('updated_at')} AS updated_at,
       lower(trim(status)) AS order_status, shipping_address, billing_address,
       nullif(trim(coupon_code), '') AS coupon_code,
       {_money('subtotal_cents')} AS subtotal, {_money('discount_cents')} AS discount_amount,
       {_money('tax_cents')} AS tax_amount, {_money('total_cents')} AS order_total,
       coalesce(lower(trim(status)) IN ('cancelled', 'returned'), false) AS is_voided,
       coalesce(lower(trim(status)) = 'returned', false) AS is_returned, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_orders
"""

CLEAN_ORDER_ITEMS = f"""
SELECT id AS order_item_id, order_id, product_id, quantity,
       {_money('unit_price_cents')} AS unit_price, {_money('discount_cents')} AS item_discount,
       {_money('unit_price_cents * quantity - discount_cents')} AS line_total, timezone('UTC', _loaded_at) AS _loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, product_id DESC NULLS FIRST,
         quantity DESC NULLS FIRST, unit_price_cents DESC NULLS FIRST, discount_cents DESC NULLS FIRST,
         order_id DESC NULLS FIRST) AS rn
  FROM shop_order_items
) WHERE rn = 1
"""

CLEAN_PAYMENTS = f"""
SELECT id AS payment_id, order_id, lower(trim(payment_method)) AS payment_method,
       lower(trim(status)) AS payment_status, upper(trim(currency)) AS currency,
       {_money('amount_cents')} AS payment_amount, {_iso('processed_at')} AS processed_at,
       nullif(trim(gateway_ref), '') AS gateway_ref,
       coalesce(lower(trim(status)) = 'success', false) AS is_successful,
       coalesce(lower(trim(status)) = 'refunded', false) AS is_refunded, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_payments
"""

CLEAN_PRODUCTS = f"""
SELECT id AS product_id, trim(name) AS product_name, {_title('trim(category)')} AS category,
       {_title('trim(subcategory)')} AS subcategory, upper(trim(sku)) AS sku,
       {_money('cost_cents')} AS cost_price, {_money('price_cents')} AS retail_price,
       {_rdiv('(price_cents - cost_cents) * 100', 'price_cents', 2, 'DECIMAL(18,2)')} AS gross_margin_pct,
       {_flag('is_active')} AS is_active, {_ymd('created_at')} AS created_at, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_products
"""

CLEAN_REVIEWS = f"""
SELECT id AS review_id, product_id, customer_id, order_id, rating, nullif(trim(review_text), '') AS review_text,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END AS sentiment,
       {_ymd('submitted_at')} AS submitted_at, {_flag('is_verified')} AS is_verified, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_reviews
"""

CLEAN_SESSIONS = f"""
SELECT id AS session_id, anonymous_id, customer_id,
       {_iso('session_start')} AS session_started_at, {_iso('session_end')} AS session_ended_at,
       CAST(floor(epoch({_iso('session_end')})) AS BIGINT) - CAST(floor(epoch({_iso('session_start')})) AS BIGINT)
         AS session_duration_seconds,
       lower(trim(channel)) AS channel, lower(trim(device_type)) AS device_type,
       nullif(trim(utm_source), '') AS utm_source, nullif(trim(utm_medium), '') AS utm_medium,
       nullif(trim(utm_campaign), '') AS utm_campaign, nullif(trim(landing_page), '') AS landing_page,
       upper(trim(country_code)) AS country_code, {_flag('converted')} AS did_convert, order_id, timezone('UTC', _loaded_at) AS _loaded_at
FROM shop_sessions
"""

EVENT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "_fetched_at", "_batch_id", "_source_cursor", "occurred_at", "event_type", "properties", "customer_id",
        "anonymous_id", "session_id", "page_url", "product_id", "campaign_id", "email_subject", "revenue_cents",
    )
)

CLEAN_MARKETING_EVENTS = f"""
SELECT event_id, lower(trim(event_type)) AS event_type, customer_id, anonymous_id, session_id,
       {_iso('occurred_at')} AS occurred_at, date_trunc('month', {_iso('occurred_at')}) AS event_month,
       CASE WHEN customer_id IS NOT NULL THEN 'known' ELSE 'anonymous' END AS customer_type,
       nullif(trim(page_url), '') AS page_url, nullif(trim(campaign_id), '') AS campaign_id,
       nullif(trim(email_subject), '') AS email_subject, product_id,
       coalesce({_money('revenue_cents')}, CAST(0 AS DECIMAL(18,2))) AS revenue, properties,
       CASE event_type WHEN 'page_view' THEN 'awareness' WHEN 'search' THEN 'awareness'
            WHEN 'add_to_cart' THEN 'consideration' WHEN 'wishlist_add' THEN 'consideration'
            WHEN 'checkout_started' THEN 'intent' WHEN 'purchase' THEN 'conversion'
            WHEN 'email_open' THEN 'retention' WHEN 'email_click' THEN 'retention' ELSE 'other' END
         AS event_category,
       timezone('UTC', _fetched_at) AS _fetched_at, _batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_ORDER}) AS rn FROM marketing_events)
WHERE rn = 1
"""

# Cleaned tables as CTEs, for the statements below.
CLEANED_CTES = f"""
clean_customers AS ({CLEAN_CUSTOMERS}),
clean_orders AS ({CLEAN_ORDERS}),
clean_order_items AS ({CLEAN_ORDER_ITEMS}),
clean_payments AS ({CLEAN_PAYMENTS}),
clean_products AS ({CLEAN_PRODUCTS}),
clean_reviews AS ({CLEAN_REVIEWS}),
clean_sessions AS ({CLEAN_SESSIONS}),
clean_marketing_events AS ({CLEAN_MARKETING_EVENTS})
"""

PAYMENT_CTES = """
pay AS (
  SELECT order_id, count(*) AS attempts,
         sum(CASE WHEN payment_status = 'success' THEN payment_amount END) AS collected,
         sum(CASE WHEN payment_status = 'refunded' THEN payment_amount END) AS refunded,
         max(CASE WHEN payment_status = 'success' THEN 1 ELSE 0 END) AS has_s,
         max(CASE WHEN payment_status = 'refunded' THEN 1 ELSE 0 END) AS has_r,
         min(CASE WHEN payment_status = 'success' THEN payment_method END) AS method
  FROM clean_payments GROUP BY order_id
),
ops AS (
  SELECT o.*, CAST(coalesce(p.attempts, 0) AS BIGINT) AS payment_attempt_count,
         CAST(coalesce(p.collected, 0) AS DECIMAL(18,2)) AS total_collected,
         CAST(coalesce(p.refunded, 0) AS DECIMAL(18,2)) AS total_refunded,
         CAST(coalesce(p.collected, 0) - coalesce(p.refunded, 0) AS DECIMAL(18,2)) AS net_revenue,
         CAST(coalesce(p.has_s, 0) AS INTEGER) AS has_successfull_payment,
         CAST(coalesce(p.has_r, 0) AS INTEGER) AS has_refund,
         p.method AS successfull_payment_method,
         coalesce(o.order_status = 'delivered', false) AND coalesce(p.has_s, 0) = 1 AND coalesce(p.has_r, 0) = 0
           AS is_completed_order
  FROM clean_orders o LEFT JOIN pay p ON o.order_id = p.order_id
),
seq AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS customer_order_number,
         lag(order_date) OVER w AS previous_order_date,
         CAST(sum(net_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS running_lifetime_value,
         CAST(sum(CASE WHEN is_completed_order THEN 1 ELSE 0 END)
              OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_completed_order_count
  FROM ops WHERE NOT is_voided
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id ASC,
               _loaded_at ASC NULLS FIRST, order_status ASC NULLS FIRST, order_total ASC NULLS FIRST,
               subtotal ASC NULLS FIRST, discount_amount ASC NULLS FIRST, tax_amount ASC NULLS FIRST,
               coupon_code ASC NULLS FIRST)
),
primary_pay AS (
  SELECT order_id, payment_id, payment_method, payment_status, payment_amount, processed_at, is_successful,
         is_refunded FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             CASE payment_status WHEN 'success' THEN 1 WHEN 'refunded' THEN 2 WHEN 'pending' THEN 3
                                 WHEN 'failed' THEN 4 ELSE 5 END,
             processed_at ASC NULLS LAST, payment_id ASC) AS rn
    FROM clean_payments WHERE order_id IS NOT NULL) WHERE rn = 1
),
pay_stats AS (
  SELECT order_id, count(*) AS total_payment_attempts,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_attempt_count,
         min(processed_at) AS first_attempt_at,
         max(processed_at) FILTER (WHERE payment_status = 'success') AS last_success_at,
         coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'success'), 0) AS total_amount_collected,
         coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'refunded'), 0) AS total_amount_refunded,
         max(processed_at) AS last_attempt_at
  FROM clean_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
"""

BASE = f"WITH {CLEANED_CTES}, {PAYMENT_CTES}"


def _select_seq(cols: str) -> str:
    return f"{BASE} SELECT {cols} FROM seq"


ORDER_PAYMENT_SUMMARY = f"""{BASE}
SELECT order_id, customer_id, order_date, order_status, order_total, payment_attempt_count, total_collected,
       total_refunded, net_revenue, has_successfull_payment, has_refund, successfull_payment_method, is_completed_order
FROM ops
"""

PRIMARY_PAYMENT = f"""{BASE}
SELECT s.order_id, p.payment_id AS primary_payment_id, p.payment_method AS primary_payment_method,
       p.payment_status AS primary_payment_status, CAST(s.total_payment_attempts AS BIGINT) AS total_payment_attempts,
       CAST(s.failed_attempt_count AS BIGINT) AS failed_attempt_count, s.first_attempt_at,
       CAST((epoch(date_trunc('minute', s.last_success_at)) - epoch(date_trunc('minute', s.first_attempt_at))) / 60
            AS BIGINT) AS minutes_to_payment_success,
       s.total_payment_attempts > 1 AS had_payment_retry
FROM pay_stats s JOIN primary_pay p ON s.order_id = p.order_id
"""

ORDER_SEQUENCE = _select_seq(
    "order_id, customer_id, order_date, order_status, customer_order_number, customer_order_number = 1 AS "
    "is_first_order, previous_order_date, CAST(date_diff('day', previous_order_date, order_date) AS INTEGER) AS "
    "days_since_previous_order, running_lifetime_value, running_completed_order_count"
)

_LTV = """
summ AS (SELECT customer_id, count(*) AS total_orders, sum(net_revenue) AS ltv, max(order_date) AS last_date,
                min(order_date) AS first_date
         FROM seq GROUP BY customer_id),
quart AS (SELECT customer_id, ltv, CAST(ntile(4) OVER (ORDER BY ltv ASC, customer_id ASC NULLS FIRST) AS INTEGER)
                 AS ltv_quartile FROM summ)
"""

LTV_QUARTILES = f"""{BASE}, {_LTV}
SELECT customer_id, CAST(ltv AS DECIMAL(28,2)) AS lifetime_value, ltv_quartile FROM quart
"""

CUSTOMER_VALUE_TIERS = f"""{BASE}, {_LTV}
SELECT c.customer_id, CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.ltv, 0) AS DECIMAL(28,2)) AS lifetime_value,
       CAST(date_diff('day', s.last_date, {AS_OF}) AS INTEGER) AS days_since_last_order, q.ltv_quartile,
       CASE q.ltv_quartile WHEN 4 THEN 'vip' WHEN 3 THEN 'loyal' WHEN 2 THEN 'potential' ELSE 'new' END
         AS customer_segment,
       CASE WHEN coalesce(s.ltv, 0) >= 400 THEN 'gold' WHEN coalesce(s.ltv, 0) >= 200 THEN 'silver'
            WHEN coalesce(s.ltv, 0) >= 50 THEN 'bronze' WHEN coalesce(s.ltv, 0) > 0 THEN 'starter'
            ELSE 'no_purchase' END AS customer_tier,
       CASE WHEN s.last_date IS NULL THEN 'never_ordered'
            WHEN date_diff('day', s.last_date, {AS_OF}) >= 90 THEN 'churned'
            WHEN date_diff('day', s.last_date, {AS_OF}) >= 60 THEN 'at_risk'
            WHEN date_diff('day', s.last_date, {AS_OF}) >= 30 THEN 'active' ELSE 'highly_active' END AS churn_status
FROM clean_customers c LEFT JOIN summ s ON c.customer_id = s.customer_id
LEFT JOIN quart q ON c.customer_id = q.customer_id
"""

_PRODUCT_SALES = """
sales AS (SELECT product_id, count(DISTINCT order_id) AS times_ordered, sum(quantity) AS units,
                 sum(line_total) AS revenue FROM clean_order_items GROUP BY product_id),
pss AS (
  SELECT p.product_id, CAST(coalesce(s.times_ordered, 0) AS BIGINT) AS times_ordered,
         CAST(coalesce(s.units, 0) AS BIGINT) AS total_units_sold,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
         CAST(coalesce(s.revenue, 0) - p.cost_price * coalesce(s.units, 0) AS DECIMAL(28,2)) AS total_gross_profit,
         CASE WHEN coalesce(s.revenue, 0) >= 1000 THEN 'hero' WHEN coalesce(s.revenue, 0) >= 500 THEN 'strong'
              WHEN coalesce(s.revenue, 0) >= 100 THEN 'average' WHEN coalesce(s.revenue, 0) > 0 THEN 'weak'
              ELSE 'no_sales' END AS performance_tier,
         CASE WHEN p.retail_price >= 100 THEN 'premium' WHEN p.retail_price >= 50 THEN 'mid_range'
              WHEN p.retail_price >= 20 THEN 'value' ELSE 'budget' END AS price_tier
  FROM clean_products p LEFT JOIN sales s ON p.product_id = s.product_id
)
"""

PRODUCT_SALES_SUMMARY = f"{BASE}, {_PRODUCT_SALES} SELECT * FROM pss"

TOP_PRODUCTS = f"""{BASE}, {_PRODUCT_SALES}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank,
         product_id, total_revenue, total_units_sold FROM pss
) WHERE rank <= 10
"""

DAILY_REVENUE_KPIS = f"""{BASE},
daily AS (
  SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         sum(order_total) AS gross, sum(net_revenue) AS net, count(order_total) AS n_totals
  FROM seq WHERE is_completed_order AND order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, CAST(total_orders AS BIGINT) AS total_orders, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(gross AS DECIMAL(28,2)) AS gross_revenue, CAST(net AS DECIMAL(28,2)) AS net_revenue,
       {_rdiv(_cents('gross'), 'n_totals * 100', 2, 'DECIMAL(18,2)')} AS avg_order_value,
       CAST(sum(net) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue_mtd,
       {_rdiv(f"sum({_cents('net')}) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)",
              "count(*) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100", 2,
              'DECIMAL(18,2)')} AS revenue_7day_avg
FROM daily
"""

COHORT_RETENTION = f"""{BASE},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
        FROM seq WHERE is_completed_order AND customer_id IS NOT NULL AND order_date IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id),
cnt AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS k, count(*) AS retained
        FROM act a JOIN coh c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.k AS months_since_first_order,
       CAST(c.cohort_month + to_months(c.k) AS DATE) AS activity_month,
       CAST(c.retained AS BIGINT) AS retained_customers, CAST(s.retained AS BIGINT) AS cohort_size,
       {_rdiv('c.retained * 100', 's.retained', 1, 'DECIMAL(5,1)')} AS retention_rate_pct
FROM cnt c JOIN cnt s ON s.cohort_month = c.cohort_month AND s.k = 0
"""

_FUNNEL = """
funnel AS (
  SELECT campaign_id, event_month, CAST(count(*) AS BIGINT) AS total_events,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
         CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
         CAST(count(*) FILTER (WHERE event_type = 'checkout_started') AS BIGINT) AS checkouts_started,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS api_revenue
  FROM clean_marketing_events WHERE campaign_id IS NOT NULL GROUP BY campaign_id, event_month
)
"""

CAMPAIGN_FUNNEL = f"""{BASE}, {_FUNNEL}
SELECT *, {_rdiv('add_to_carts * 100', 'page_views', 1, 'DECIMAL(10,1)')} AS add_to_cart_rate,
       {_rdiv('purchases * 100', 'checkouts_started', 1, 'DECIMAL(10,1)')} AS checkout_conversion_rate
FROM funnel
"""

STREAM_CAMPAIGN_FUNNEL = f"{BASE}, {_FUNNEL} SELECT * FROM funnel"

CHANNEL_CONVERSION = f"""{BASE},
j AS (SELECT s.*, d.net_revenue AS o_net FROM clean_sessions s
      LEFT JOIN (SELECT order_id, net_revenue FROM seq WHERE is_completed_order) d ON s.order_id = d.order_id),
g AS (SELECT channel, count(*) AS total, count(*) FILTER (WHERE did_convert) AS conv, sum(o_net) AS rev,
             count(*) FILTER (WHERE device_type = 'mobile') AS mobile,
             sum(session_duration_seconds) AS secs, count(session_duration_seconds) AS timed
      FROM j GROUP BY channel)
SELECT channel, CAST(total AS BIGINT) AS total_sessions, CAST(conv AS BIGINT) AS converted_sessions,
       {_rdiv('conv * 100', 'total', 1, 'DECIMAL(5,1)')} AS conversion_rate_pct,
       CAST(coalesce(rev, 0) AS DECIMAL(28,2)) AS total_revenue, CAST(mobile AS BIGINT) AS mobile_sessions,
       {_rdiv('secs', 'timed', 0, 'DECIMAL(18,0)')} AS avg_session_duration_secs
FROM g
"""

UTM_CAMPAIGN_CONVERSION = f"""{BASE},
g AS (SELECT utm_source, utm_medium, utm_campaign, count(*) AS n, count(*) FILTER (WHERE did_convert) AS conv,
             sum(session_duration_seconds) AS secs, count(session_duration_seconds) AS timed
      FROM clean_sessions GROUP BY ALL)
SELECT utm_source, utm_medium, utm_campaign, CAST(n AS BIGINT) AS sessions, CAST(conv AS BIGINT) AS converted,
       {_rdiv('conv * 100', 'n', 1, 'DECIMAL(5,1)')} AS conversion_rate_pct,
       {_rdiv('secs', 'timed', 0, 'DECIMAL(18,0)')} AS avg_duration_seconds
FROM g
"""

REVENUE_BY_REGION_MONTH = f"""{BASE},
cur AS (SELECT customer_id, country_code FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC NULLS LAST,
                 account_status DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                 full_name DESC NULLS LAST, phone DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
          FROM clean_customers) WHERE rn = 1)
SELECT coalesce(cc.region, 'unknown') AS region, CAST(date_trunc('month', s.order_date) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS completed_orders, CAST(sum(s.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customers
FROM seq s LEFT JOIN cur ON s.customer_id = cur.customer_id
LEFT JOIN country_codes cc ON cur.country_code = cc.country_code
WHERE s.is_completed_order AND s.order_date IS NOT NULL
GROUP BY 1, 2
"""

_CLEAN_BY_NAME = {
    "customers": "clean_customers", "orders": "clean_orders", "order_items": "clean_order_items",
    "products": "clean_products", "payments": "clean_payments", "sessions": "clean_sessions",
    "reviews": "clean_reviews", "marketing_events": "clean_marketing_events",
}

_UNIQUE = [
    ("customers", "customer_id"), ("customers", "email"), ("orders", "order_id"), ("order_items", "order_item_id"),
    ("products", "product_id"), ("products", "sku"), ("payments", "payment_id"), ("sessions", "session_id"),
    ("reviews", "review_id"), ("marketing_events", "event_id"),
]

CHECK_UNIQUE = f"{BASE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {_CLEAN_BY_NAME[t]} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE
)

_REQUIRED = {
    "customers": ["customer_id", "email", "account_status", "signup_date", "country_code"],
    "orders": ["order_id", "customer_id", "order_status", "order_total", "order_date"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "products": ["product_id", "sku", "retail_price", "category", "is_active"],
    "payments": ["payment_id", "order_id", "payment_method", "payment_status", "payment_amount"],
    "sessions": ["session_id", "channel", "device_type", "did_convert"],
    "reviews": ["review_id", "product_id", "customer_id", "rating", "sentiment"],
    "marketing_events": ["event_id", "event_type", "occurred_at", "event_category"],
}

CHECK_NOT_NULL = f"{BASE} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS failures FROM {_CLEAN_BY_NAME[t]}"
    for t, cols in _REQUIRED.items() for c in cols
) + ") WHERE failures > 0"

_ACCEPTED = [
    ("customers", "account_status", "'active', 'churned', 'suspended'"),
    ("orders", "order_status", "'pending', 'placed', 'shipped', 'delivered', 'returned', 'cancelled'"),
    ("payments", "payment_method", "'credit_card', 'paypal', 'upi', 'bank_transfer'"),
    ("payments", "payment_status", "'pending', 'success', 'failed', 'refunded'"),
    ("sessions", "channel", "'organic', 'paid_search', 'email', 'social', 'direct'"),
    ("reviews", "rating", "1, 2, 3, 4, 5"),
    ("reviews", "sentiment", "'positive', 'neutral', 'negative'"),
    ("marketing_events", "event_type", "'page_view', 'add_to_cart', 'checkout_started', 'purchase', 'email_open', "
                                       "'email_click', 'wishlist_add', 'search'"),
    ("marketing_events", "event_category", "'awareness', 'consideration', 'intent', 'conversion', 'retention', "
                                           "'other'"),
]

CHECK_ACCEPTED_VALUES = f"{BASE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {_CLEAN_BY_NAME[t]} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}"
    for t, c, vals in _ACCEPTED
)

_RELATIONSHIPS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
]

CHECK_RELATIONSHIP = f"{BASE} " + " UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, CAST(c.{cc} AS BIGINT) AS value, "
    f"CAST(count(*) AS BIGINT) AS child_rows FROM {_CLEAN_BY_NAME[ct]} c "
    f"WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_CLEAN_BY_NAME[pt]} p WHERE p.{pc} = c.{cc}) "
    f"GROUP BY c.{cc}"
    for ct, cc, pt, pc in _RELATIONSHIPS
)

CHECK_CUSTOMER_LIFESPAN = f"""{BASE}, {_LTV}
SELECT c.customer_id, CAST(date_diff('day', s.first_date, s.last_date) AS INTEGER) AS customer_lifespan_days
FROM clean_customers c JOIN summ s ON c.customer_id = s.customer_id
WHERE date_diff('day', s.first_date, s.last_date) < 0
"""

CHECK_DELIVERED_PAID = f"""{BASE}
SELECT s.order_id, s.customer_id, s.order_date, p.payment_status
FROM seq s LEFT JOIN primary_pay p ON s.order_id = p.order_id
WHERE s.order_status = 'delivered' AND p.payment_status IS DISTINCT FROM 'success'
"""

CHECK_ONE_FIRST_ORDER = f"""{BASE}
SELECT customer_id, CAST(count(*) AS BIGINT) AS first_order_count FROM seq
WHERE customer_order_number = 1 GROUP BY customer_id HAVING count(*) > 1
"""

CHECK_ORDER_TOTAL = _select_seq("order_id, customer_id, order_total") + " WHERE order_total < 0"

CHECK_OVERPAYMENT = f"""{BASE}
SELECT s.order_id, s.order_total, CAST(t.total_amount_collected AS DECIMAL(28,2)) AS total_amount_collected,
       CAST(t.total_amount_collected - s.order_total AS DECIMAL(28,2)) AS overage
FROM seq s JOIN primary_pay p ON s.order_id = p.order_id JOIN pay_stats t ON s.order_id = t.order_id
WHERE p.payment_status = 'success' AND t.total_amount_collected > s.order_total + 1.00
"""

CHECK_NET_REVENUE = _select_seq("order_id, customer_id, net_revenue") + " WHERE is_completed_order AND net_revenue < 0"

CHECK_RATINGS = f"""{BASE}
SELECT review_id, product_id, customer_id, rating FROM clean_reviews WHERE rating IS NULL OR rating < 1 OR rating > 5
"""

_RAW_SHOP = [
    "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments", "shop_sessions",
    "shop_reviews", "marketing_events",
]


def _freshness(table: str) -> str:
    stamp = "_fetched_at" if table == "marketing_events" else "_loaded_at"
    warn, error = (6, 24) if table == "marketing_events" else (24, 48)
    age = f"(epoch_us({CHECK_TIME}) - epoch_us(timezone('UTC', max({stamp}))))"
    return (
        f"SELECT '{table}' AS table_name, timezone('UTC', max({stamp})) AS max_loaded_at, CAST(floor({age} / 3600000000) AS BIGINT) "
        f"AS age_hours, CASE WHEN {age} IS NULL THEN 'error' WHEN {age} > {error} * 3600000000 THEN 'error' "
        f"WHEN {age} > {warn} * 3600000000 THEN 'warn' ELSE 'pass' END AS status FROM {table}"
    )


CHECK_SOURCE_FRESHNESS = " UNION ALL ".join(_freshness(t) for t in _RAW_SHOP)

EXPLODE_EVENT_PAGES = """
SELECT run_id, landed_at, e.event_id, e.event_type, e.customer_id, e.anonymous_id, e.session_id, e.occurred_at,
       e.properties, coalesce(CAST(page AS VARCHAR), '0') AS _source_cursor
FROM (SELECT run_id, timezone('UTC', landed_at) AS landed_at, meta.page AS page, unnest(data) AS e FROM feed_pages)
"""


def _flatten(source: str, batch: str, fetched: str) -> str:
    obj = "(json_valid(properties) AND json_type(properties) = 'OBJECT')"

    def s(key: str) -> str:
        return f"CASE WHEN {obj} THEN json_extract_string(properties, '$.{key}') END"

    def i(key: str) -> str:
        return f"CASE WHEN {obj} THEN try_cast(json_extract(properties, '$.{key}') AS BIGINT) END"

    return f"""
SELECT run_id, landed_at, event_id, event_type, customer_id, anonymous_id, session_id, occurred_at,
       CASE WHEN properties IS NULL OR (json_valid(properties) AND json_type(properties) = 'NULL') THEN '{{}}'
            ELSE properties END AS properties,
       _source_cursor, {s('page_url')} AS page_url, {i('product_id')} AS product_id,
       {s('campaign_id')} AS campaign_id, {s('email_subject')} AS email_subject,
       {i('revenue_cents')} AS revenue_cents, {batch} AS _batch_id, {fetched} AS _fetched_at
FROM ({source})
"""


RAW_EVENT_COLUMNS = (
    "event_id, event_type, customer_id, anonymous_id, session_id, occurred_at, properties, page_url, product_id, "
    "campaign_id, email_subject, revenue_cents, _batch_id, _source_cursor, _fetched_at"
)

FLATTEN_EVENTS = _flatten(EXPLODE_EVENT_PAGES, "'batch-flatten'", RUN_START)

STREAM_EVENT_PAGES = f"SELECT {RAW_EVENT_COLUMNS} FROM ({_flatten(EXPLODE_EVENT_PAGES, 'run_id', 'landed_at')})"

_FIRST_RUN = "(SELECT run_id FROM feed_pages GROUP BY run_id ORDER BY min(landed_at), run_id LIMIT 1)"

APPEND_EVENTS = f"""
SELECT {RAW_EVENT_COLUMNS} FROM (SELECT * REPLACE (timezone('UTC', _fetched_at) AS _fetched_at) FROM marketing_events)
UNION ALL
SELECT {RAW_EVENT_COLUMNS} FROM ({_flatten(EXPLODE_EVENT_PAGES, 'run_id', 'landed_at')})
WHERE run_id = {_FIRST_RUN}
"""

_SINCE = (
    f"(SELECT coalesce(timezone('UTC', max(last_fetched_at)), {DEFAULT_SINCE}) FROM api_watermarks "
    "WHERE source_name = 'marketing_events')"
)

EVENTS_SINCE_WATERMARK = f"""
SELECT * REPLACE (timezone('UTC', _fetched_at) AS _fetched_at) FROM marketing_events
WHERE {_iso('occurred_at')} >= {_SINCE} AND {_iso('occurred_at')} < {RUN_START}
"""

ADVANCE_WATERMARK = f"""
SELECT source_name, timezone('UTC', last_fetched_at) AS last_fetched_at, last_cursor, records_fetched,
       timezone('UTC', updated_at) AS updated_at
FROM api_watermarks WHERE source_name <> 'marketing_events'
UNION ALL
SELECT 'marketing_events', {RUN_START}, CAST(NULL AS VARCHAR),
       CAST((SELECT coalesce(sum(records_fetched), 0) FROM api_watermarks WHERE source_name = 'marketing_events')
            + (SELECT count(*) FROM ({EVENTS_SINCE_WATERMARK})) AS BIGINT),
       {RUN_START}
"""

_LATEST_RUN = "(SELECT run_id FROM feed_pages GROUP BY run_id ORDER BY max(landed_at) DESC, run_id DESC LIMIT 1)"
_LATEST_RUN_END = f"(SELECT timezone('UTC', max(landed_at)) FROM feed_pages WHERE run_id = {_LATEST_RUN})"

INGEST_EVENT_PAGES = f"""
SELECT {RAW_EVENT_COLUMNS} FROM ({_flatten(EXPLODE_EVENT_PAGES, "'batch-' || run_id", _LATEST_RUN_END)})
WHERE run_id = {_LATEST_RUN}
  AND {_iso('occurred_at')} >= {_SINCE} AND {_iso('occurred_at')} < {_LATEST_RUN_END}
"""

PAGE_DUPLICATES = """
SELECT run_id, meta.page AS page, CAST(coalesce(len(data), 0) AS BIGINT) AS events,
       CAST(coalesce(len(data), 0)
            - coalesce(len(list_distinct(list_filter([x.event_id FOR x IN data], lambda y: y IS NOT NULL))), 0)
            AS BIGINT) AS duplicates
FROM feed_pages
"""

DEDUPE_EVENT_BATCHES = f"""
SELECT event_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT _batch_id) AS BIGINT) AS batches,
       timezone('UTC', min(_fetched_at)) AS first_fetched_at, timezone('UTC', max(_fetched_at)) AS last_fetched_at,
       max(CASE WHEN rn = 1 THEN _batch_id END) AS kept_batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_ORDER}) AS rn FROM marketing_events)
GROUP BY event_id HAVING count(*) > 1
"""

STREAM_CLEAN_MARKETING_EVENTS = f"""{BASE}
SELECT event_id, event_type, customer_id, occurred_at, event_month, campaign_id, revenue, event_category,
       _fetched_at, _batch_id FROM clean_marketing_events
"""

STREAM_HOURLY_EVENT_COUNTS = f"""{BASE}
SELECT date_trunc('hour', occurred_at) AS hour, event_category, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE customer_type = 'known') AS BIGINT) AS known_customer_events,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM clean_marketing_events WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""

_CUSTOMER_ORDER = (
    "_loaded_at DESC NULLS LAST, account_status DESC NULLS LAST, city DESC NULLS LAST, email DESC NULLS LAST, "
    "full_name DESC NULLS LAST, country_code DESC NULLS LAST"
)
_HISTORY_VALUES = "customer_id, full_name, email, country_code, city, account_status, is_active, signup_date"


def _scd(run_at: str) -> str:
    return f"md5(CAST(customer_id AS VARCHAR) || '-' || strftime({run_at}, '%Y-%m-%d %H:%M:%S'))"


REPLAY_CUSTOMER_HISTORY = f"""{BASE},
daily AS (SELECT * FROM (
            SELECT *, CAST(_loaded_at AS DATE) AS d,
                   row_number() OVER (PARTITION BY customer_id, CAST(_loaded_at AS DATE)
                                      ORDER BY {_CUSTOMER_ORDER}) AS rn
            FROM clean_customers) WHERE rn = 1),
marked AS (SELECT *, CAST(d + 1 AS TIMESTAMP) AS run_at,
                  row_number() OVER w = 1
                  OR account_status IS DISTINCT FROM lag(account_status) OVER w
                  OR city IS DISTINCT FROM lag(city) OVER w
                  OR email IS DISTINCT FROM lag(email) OVER w AS opens
           FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY d))
SELECT {_scd('run_at')} AS scd_id, {_HISTORY_VALUES}, _loaded_at AS source_loaded_at, run_at AS updated_at,
       run_at AS valid_from, lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM marked WHERE opens
"""

SNAPSHOT_CUSTOMER_STATUS = f"""{BASE},
r AS (SELECT CAST(CAST(max(_loaded_at) AS DATE) + 1 AS TIMESTAMP) AS run_at FROM clean_customers),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}) AS rn
                       FROM clean_customers) WHERE rn = 1)
SELECT {_scd('r.run_at')} AS scd_id, {_HISTORY_VALUES}, _loaded_at AS source_loaded_at, r.run_at AS updated_at,
       r.run_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM cur, r
"""

LOAD_FACT_ORDERS_INCREMENTAL = _select_seq(
    f"order_id, customer_id, order_date, order_status, net_revenue, {LOADED_AT} AS loaded_at"
)

REPLAY_INCREMENTAL_FACT_LOADS = f"""{BASE},
rows AS (SELECT *, CAST(_loaded_at AS DATE) AS d FROM clean_orders WHERE NOT is_voided),
days AS (SELECT d, max(order_date) AS day_max FROM rows GROUP BY d),
marks AS (SELECT d, max(day_max) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
                 row_number() OVER (ORDER BY d) = 1 AS first_day FROM days),
loaded AS (SELECT r.* FROM rows r JOIN marks m ON r.d = m.d WHERE m.first_day OR r.order_date > m.prev_max),
kept AS (SELECT * FROM (SELECT *, max(d) OVER (PARTITION BY order_id) AS last_d FROM loaded) WHERE d = last_d),
money AS (SELECT k.order_id,
                 sum(CASE WHEN p.payment_status = 'success' THEN p.payment_amount END) AS inflow,
                 sum(CASE WHEN p.payment_status = 'refunded' THEN p.payment_amount END) AS outflow
          FROM (SELECT DISTINCT order_id, d FROM kept) k
          JOIN clean_payments p ON p.order_id = k.order_id AND CAST(p._loaded_at AS DATE) <= k.d
          GROUP BY k.order_id)
SELECT k.order_id, k.customer_id, k.order_date, k.order_status,
       CAST(coalesce(m.inflow, 0) - coalesce(m.outflow, 0) AS DECIMAL(18,2)) AS net_revenue,
       CAST(k.d + 1 AS TIMESTAMP) AS loaded_at
FROM kept k LEFT JOIN money m ON k.order_id = m.order_id
"""

_COMPARED = "order_id, customer_id, order_date, order_status, net_revenue"

REPAIR_ORDER_FACT = f"""
WITH s AS (SELECT {_COMPARED}, count(*) AS n FROM ({REPLAY_INCREMENTAL_FACT_LOADS}) GROUP BY ALL),
c AS (SELECT {_COMPARED}, count(*) AS n FROM ({_select_seq(_COMPARED)}) GROUP BY ALL),
wrong AS (SELECT DISTINCT order_id FROM ((FROM s EXCEPT FROM c) UNION ALL (FROM c EXCEPT FROM s))),
a AS (SELECT order_id, sum(n) AS n, sum(n * net_revenue) AS revenue FROM s GROUP BY 1),
b AS (SELECT order_id, sum(n) AS n, sum(n * net_revenue) AS revenue FROM c GROUP BY 1)
SELECT w.order_id, CASE WHEN a.n IS NULL THEN 'missing' WHEN b.n IS NULL THEN 'surplus' ELSE 'outdated' END AS finding,
       CAST(coalesce(a.n, 0) AS BIGINT) AS stored_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS correct_rows,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS stored_revenue,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(28,2)) AS correct_revenue
FROM wrong w LEFT JOIN a ON a.order_id IS NOT DISTINCT FROM w.order_id
LEFT JOIN b ON b.order_id IS NOT DISTINCT FROM w.order_id
"""

PAYMENT_RETRY_OUTCOMES = f"""{BASE},
att AS (SELECT s.*, p.payment_method AS primary_payment_method, p.payment_status AS primary_payment_status,
               CAST((epoch(date_trunc('minute', s.last_success_at)) - epoch(date_trunc('minute', s.first_attempt_at)))
                    / 60 AS BIGINT) AS minutes
        FROM pay_stats s JOIN primary_pay p ON s.order_id = p.order_id),
g AS (SELECT CAST(date_trunc('month', first_attempt_at) AS DATE) AS attempt_month,
             primary_payment_method AS payment_method, count(*) AS orders,
             count(*) FILTER (WHERE total_payment_attempts > 1) AS retried, sum(failed_attempt_count) AS failed,
             count(*) FILTER (WHERE primary_payment_status = 'success') AS paid,
             sum(minutes) AS minutes, count(minutes) AS timed
      FROM att GROUP BY 1, 2)
SELECT attempt_month, payment_method, CAST(orders AS BIGINT) AS orders, CAST(retried AS BIGINT) AS retried_orders,
       CAST(failed AS BIGINT) AS failed_attempts, CAST(paid AS BIGINT) AS paid_orders,
       {_rdiv('retried * 100', 'orders', 1, 'DECIMAL(5,1)')} AS retry_rate_pct,
       {_rdiv('paid * 100', 'orders', 1, 'DECIMAL(5,1)')} AS paid_rate_pct,
       {_rdiv('minutes', 'timed', 1, 'DECIMAL(18,1)')} AS avg_minutes_to_success
FROM g
"""

REVIEW_SENTIMENT_BY_CATEGORY = f"""{BASE},
cats AS (SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id),
g AS (SELECT coalesce(c.category, 'Unknown') AS category, CAST(date_trunc('month', r.submitted_at) AS DATE)
             AS review_month, count(*) AS n, sum(r.rating) AS rating_sum, count(r.rating) AS rated,
             count(*) FILTER (WHERE r.sentiment = 'positive') AS pos,
             count(*) FILTER (WHERE r.sentiment = 'neutral') AS neu,
             count(*) FILTER (WHERE r.sentiment = 'negative') AS neg,
             count(*) FILTER (WHERE r.is_verified) AS ver
      FROM clean_reviews r LEFT JOIN cats c ON r.product_id = c.product_id GROUP BY 1, 2)
SELECT category, review_month, CAST(n AS BIGINT) AS reviews,
       {_rdiv('rating_sum', 'rated', 2, 'DECIMAL(5,2)')} AS avg_rating,
       {_rdiv('pos * 100', 'n', 1, 'DECIMAL(5,1)')} AS positive_pct,
       {_rdiv('neu * 100', 'n', 1, 'DECIMAL(5,1)')} AS neutral_pct,
       {_rdiv('neg * 100', 'n', 1, 'DECIMAL(5,1)')} AS negative_pct,
       {_rdiv('ver * 100', 'n', 1, 'DECIMAL(5,1)')} AS verified_pct
FROM g
"""

_ITEMS = """
items AS (SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(line_total) AS sub, sum(item_discount) AS disc
          FROM clean_order_items GROUP BY order_id)
"""

_ENRICHED_SELECT = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.created_at, o.updated_at, o.order_status, o.coupon_code, o.subtotal,
       o.discount_amount, o.tax_amount, o.order_total, o.is_voided, o.is_returned,
       CAST(coalesce(i.n, 0) AS BIGINT) AS item_count, CAST(coalesce(i.units, 0) AS BIGINT) AS total_units,
       CAST(coalesce(i.sub, 0) AS DECIMAL(28,2)) AS items_subtotal,
       CAST(coalesce(i.disc, 0) AS DECIMAL(28,2)) AS items_discount_total,
       o.payment_attempt_count, o.has_successfull_payment, o.has_refund, o.successfull_payment_method,
       o.total_collected, o.total_refunded, o.net_revenue,
       CASE WHEN o.order_status = 'delivered' THEN 'fulfilled' WHEN o.order_status = 'shipped' THEN 'in_transit'
            WHEN o.order_status IN ('returned', 'cancelled', 'pending') THEN o.order_status ELSE 'unknown' END
         AS fulfilment_status,
       CAST(date_diff('day', o.order_date, coalesce(CAST(o.updated_at AS DATE), o.order_date)) AS INTEGER)
         AS days_to_resolution,
       o.is_completed_order, o._loaded_at
FROM ops o LEFT JOIN items i ON o.order_id = i.order_id
"""

ENRICH_ORDERS = f"{BASE}, {_ITEMS} {_ENRICHED_SELECT}"

PAYMENT_ROLLUPS = f"""{BASE}
SELECT o.order_id, o.order_total, o.order_date, p.payment_id AS primary_payment_id,
       p.payment_method AS primary_payment_method, p.payment_status AS primary_payment_status,
       p.payment_amount AS primary_payment_amount, p.processed_at AS primary_processed_at,
       p.is_successful AS payment_is_successful, p.is_refunded AS payment_is_refunded,
       CAST(s.total_payment_attempts AS BIGINT) AS total_payment_attempts,
       CAST(s.total_amount_collected AS DECIMAL(28,2)) AS total_amount_collected,
       CAST(s.total_amount_refunded AS DECIMAL(28,2)) AS total_amount_refunded,
       CAST(s.failed_attempt_count AS BIGINT) AS failed_attempt_count, s.first_attempt_at, s.last_attempt_at,
       CAST((epoch(date_trunc('minute', s.last_success_at)) - epoch(date_trunc('minute', s.first_attempt_at))) / 60
            AS BIGINT) AS minutes_to_payment_success,
       CAST(s.total_amount_collected - s.total_amount_refunded AS DECIMAL(29,2)) AS net_amount_collected,
       coalesce(s.total_payment_attempts IS NOT NULL AND s.total_amount_collected >= o.order_total, false)
         AS is_fully_paid,
       coalesce(s.total_payment_attempts > 1, false) AS had_payment_retry, o._loaded_at
FROM clean_orders o LEFT JOIN pay_stats s ON o.order_id = s.order_id LEFT JOIN primary_pay p ON o.order_id = p.order_id
"""

DIM_PRODUCTS = f"""{BASE},
sales AS (SELECT product_id, count(DISTINCT order_id) AS t, sum(quantity) AS u, sum(line_total) AS r,
                 sum(unit_price) AS ps, count(unit_price) AS pc, sum(item_discount) AS d, count(*) AS l,
                 count(*) FILTER (WHERE item_discount > 0) AS dl
          FROM clean_order_items GROUP BY product_id),
rv AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE rating = 5) AS five,
              count(*) FILTER (WHERE rating = 1) AS one, sum(rating) AS rs, count(rating) AS rc
       FROM clean_reviews GROUP BY product_id),
j AS (SELECT p.*, s.*, rv.*, CAST(coalesce(s.r, 0) AS DECIMAL(28,2)) AS revenue,
             {_rdiv('rv.rs', 'rv.rc', 2, 'DECIMAL(5,2)')} AS avg_r
      FROM clean_products p LEFT JOIN sales s ON p.product_id = s.product_id
      LEFT JOIN rv ON p.product_id = rv.product_id)
SELECT j.product_id, product_name, category, subcategory, sku, cost_price, retail_price, gross_margin_pct, is_active,
       created_at, CAST(coalesce(t, 0) AS BIGINT) AS times_ordered, CAST(coalesce(u, 0) AS BIGINT) AS total_units_sold,
       revenue AS total_revenue,
       CAST(coalesce({_rdiv(_cents('ps'), 'pc * 100', 6, 'DECIMAL(24,6)')}, 0) AS DECIMAL(24,6)) AS avg_selling_price,
       CAST(coalesce(d, 0) AS DECIMAL(28,2)) AS total_discounts_given,
       CAST(coalesce({_rdiv('dl * 100', 'l', 2, 'DECIMAL(5,2)')}, 0) AS DECIMAL(5,2)) AS pct_orders_discounted,
       CAST(revenue - cost_price * coalesce(u, 0) AS DECIMAL(28,2)) AS total_gross_profit,
       t IS NOT NULL AS has_been_ordered,
       CASE WHEN retail_price >= 100 THEN 'premium' WHEN retail_price >= 50 THEN 'mid_range'
            WHEN retail_price >= 20 THEN 'value' ELSE 'budget' END AS price_tier,
       CASE WHEN revenue >= 1000 THEN 'hero' WHEN revenue >= 500 THEN 'strong' WHEN revenue >= 100 THEN 'average'
            WHEN revenue > 0 THEN 'weak' ELSE 'no_sales' END AS performance_tier,
       CAST(coalesce(n, 0) AS BIGINT) AS review_count, CAST(coalesce(five, 0) AS BIGINT) AS five_star_count,
       CAST(coalesce(one, 0) AS BIGINT) AS one_star_count,
       CAST(coalesce({_rdiv('(coalesce(five, 0) - coalesce(one, 0)) * 100', 'n', 2, 'DECIMAL(7,2)')}, 0)
            AS DECIMAL(7,2)) AS review_score,
       avg_r AS avg_rating, coalesce(avg_r >= 4.5, false) AS is_top_rated,
       revenue >= 500 AND coalesce(avg_r, 0) < 3 AS has_quality_alert
FROM j
"""

_CURRENT_CUSTOMERS = """
cur_c AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC NULLS LAST,
                   account_status DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                   full_name DESC NULLS LAST, phone DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
            FROM clean_customers) WHERE rn = 1)
"""

CUSTOMER_ORDER_HISTORY = f"""{BASE}, {_ITEMS}, {_CURRENT_CUSTOMERS.strip()},
enr AS ({_ENRICHED_SELECT}),
hseq AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS customer_order_number,
         lag(order_date) OVER w AS previous_order_date,
         CAST(sum(net_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS running_lifetime_value,
         CAST(sum(CASE WHEN is_completed_order THEN 1 ELSE 0 END)
              OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_completed_order_count
  FROM enr WHERE NOT is_voided
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id ASC,
               _loaded_at ASC NULLS FIRST, order_status ASC NULLS FIRST, order_total ASC NULLS FIRST,
               subtotal ASC NULLS FIRST, discount_amount ASC NULLS FIRST, tax_amount ASC NULLS FIRST,
               coupon_code ASC NULLS FIRST)
)
SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.coupon_code, h.subtotal, h.discount_amount,
       h.tax_amount, h.order_total, h.is_voided, h.is_returned, h.item_count, h.total_units, h.items_subtotal,
       h.items_discount_total, h.payment_attempt_count, h.has_successfull_payment, h.has_refund,
       h.successfull_payment_method, h.total_collected, h.total_refunded, h.net_revenue, h.fulfilment_status,
       h.days_to_resolution, h.is_completed_order, h.customer_order_number, h.customer_order_number = 1 AS is_first_order,
       h.previous_order_date, CAST(date_diff('day', h.previous_order_date, h.order_date) AS INTEGER)
         AS days_since_previous_order,
       h.running_lifetime_value, h.running_completed_order_count,
       c.full_name AS customer_name, c.email AS customer_email, c.country_code, c.signup_date AS customer_signup_date,
       c.account_status AS customer_account_status,
       CAST(date_diff('day', c.signup_date, h.order_date) AS INTEGER) AS days_since_signup, h._loaded_at
FROM hseq h LEFT JOIN cur_c c ON h.customer_id = c.customer_id
"""

LOAD_SEED_TABLES = """
SELECT c.country_code, c.country_name, c.region, c.currency_code, t.tax_rate_pct, t.tax_name
FROM country_codes c LEFT JOIN tax_rates t ON c.country_code = t.country_code
"""

CONVERT_CENTS = f"""
SELECT id, {_money('subtotal_cents')} AS subtotal, {_money('discount_cents')} AS discount_amount,
       {_money('tax_cents')} AS tax_amount, {_money('total_cents')} AS order_total
FROM shop_orders
"""

ADD_SURROGATE_KEY = """
SELECT id, order_id, product_id, md5(CAST(order_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR)) AS item_key
FROM shop_order_items
"""

READ_RAW_TABLE = "SELECT * REPLACE (timezone('UTC', _loaded_at) AS _loaded_at) FROM shop_orders"


RESTATE_DAILY_REVENUE = f"""{BASE},
done AS (
  SELECT order_date, net_revenue, rn = 1 AS newest FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST, updated_at DESC NULLS LAST,
           order_status DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST,
           customer_id DESC NULLS LAST) AS rn
    FROM ops) WHERE is_completed_order AND order_date IS NOT NULL),
d AS (SELECT order_date, count(*) AS reported_orders, count(*) FILTER (WHERE newest) AS restated_orders,
             CAST(sum(net_revenue) AS DECIMAL(28,2)) AS reported_revenue,
             CAST(coalesce(sum(net_revenue) FILTER (WHERE newest), 0) AS DECIMAL(28,2)) AS restated_revenue
      FROM done GROUP BY order_date)
SELECT *, CAST(restated_revenue - reported_revenue AS DECIMAL(28,2)) AS revenue_difference FROM d
"""

TAX_BY_COUNTRY_MONTH = f"""{BASE}, {_CURRENT_CUSTOMERS.strip()},
m AS (SELECT c.country_code, CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, count(*) AS orders,
             CAST(coalesce(sum(s.subtotal), 0) - coalesce(sum(s.discount_amount), 0) AS DECIMAL(28,2)) AS taxable_amount,
             CAST(coalesce(sum(s.tax_amount), 0) AS DECIMAL(28,2)) AS tax_charged
      FROM seq s LEFT JOIN cur_c c ON s.customer_id = c.customer_id
      WHERE s.is_completed_order AND s.order_date IS NOT NULL GROUP BY 1, 2),
e AS (SELECT m.*, t.tax_rate_pct,
             {_rdiv(f"{_cents('taxable_amount')} * {_cents('tax_rate_pct')}", '1000000', 2, 'DECIMAL(28,2)')} AS expected_tax
      FROM m LEFT JOIN tax_rates t ON m.country_code = t.country_code)
SELECT *, CAST(tax_charged - expected_tax AS DECIMAL(28,2)) AS tax_difference FROM e
"""

ATTRIBUTE_REVENUE_TO_CAMPAIGNS = f"""{BASE},
done AS (SELECT *, row_number() OVER () AS n FROM seq WHERE is_completed_order),
touched AS (SELECT d.n, max({{'at': e.occurred_at, 'id': e.event_id, 'campaign': e.campaign_id}}) AS last
            FROM done d JOIN clean_marketing_events e ON e.customer_id = d.customer_id AND e.occurred_at <= d.created_at
            WHERE e.campaign_id IS NOT NULL GROUP BY d.n)
SELECT t.last.campaign AS campaign_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE customer_order_number = 1) AS first_orders,
       CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM done LEFT JOIN touched t ON done.n = t.n GROUP BY 1
"""

MATCH_ORDERS_TO_CUSTOMER_HISTORY = f"""
WITH history AS ({REPLAY_CUSTOMER_HISTORY}), orders AS ({CLEAN_ORDERS})
SELECT o.order_id, o.customer_id, o.created_at, h.account_status, h.city, h.country_code, h.valid_from,
       c.account_status AS current_status
FROM orders o
LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_from <= o.created_at
                    AND (h.valid_to > o.created_at OR h.valid_to IS NULL)
LEFT JOIN history c ON c.customer_id = o.customer_id AND c.valid_to IS NULL
"""

LINK_CUSTOMER_ACCOUNTS = f"""WITH RECURSIVE {CLEANED_CTES}, {PAYMENT_CTES}, {_LTV},
held AS (SELECT DISTINCT customer_id, email FROM clean_customers WHERE email <> ''),
linked AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b ON a.email = b.email),
reached(a, b) AS (SELECT customer_id, customer_id FROM clean_customers
                  UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a)
SELECT r.a AS customer_id, min(r.b) AS person_id, count(*) AS accounts,
       CAST(coalesce(sum(s.ltv), 0) AS DECIMAL(28,2)) AS person_lifetime_value
FROM reached r LEFT JOIN summ s ON s.customer_id = r.b GROUP BY r.a
"""


PRODUCTS_BOUGHT_TOGETHER = f"""{BASE},
l AS (SELECT DISTINCT order_id, product_id FROM clean_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM l GROUP BY 1)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together, any_value(x.orders) AS product_orders,
       any_value(y.orders) AS other_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM l) / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id GROUP BY 1, 2
"""

FIND_ABANDONED_CHECKOUTS = f"""{BASE},
known AS (SELECT * FROM clean_marketing_events WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL),
c AS (SELECT * FROM known k WHERE event_type = 'checkout_started' AND NOT EXISTS (
        SELECT 1 FROM known p WHERE p.event_type = 'purchase' AND p.customer_id = k.customer_id
        AND p.occurred_at BETWEEN k.occurred_at AND k.occurred_at + INTERVAL 24 HOUR)),
cart AS (SELECT c.event_id, list_sort(list(DISTINCT a.product_id)) AS products
         FROM c JOIN known a ON a.customer_id = c.customer_id AND a.event_type = 'add_to_cart' AND a.product_id IS NOT NULL
         AND a.occurred_at BETWEEN c.occurred_at - INTERVAL 24 HOUR AND c.occurred_at GROUP BY 1),
mail AS (SELECT * FROM (SELECT customer_id, email, row_number() OVER (
           PARTITION BY customer_id ORDER BY _loaded_at DESC, email DESC NULLS LAST) AS rn FROM clean_customers) WHERE rn = 1)
SELECT c.event_id, c.customer_id, c.occurred_at, CAST(coalesce(cart.products, []) AS BIGINT[]) AS cart_products, mail.email
FROM c LEFT JOIN cart ON c.event_id = cart.event_id LEFT JOIN mail ON c.customer_id = mail.customer_id
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "clean_customers": CLEAN_CUSTOMERS,
        "clean_orders": CLEAN_ORDERS,
        "clean_order_items": CLEAN_ORDER_ITEMS,
        "clean_payments": CLEAN_PAYMENTS,
        "clean_products": CLEAN_PRODUCTS,
        "clean_reviews": CLEAN_REVIEWS,
        "clean_sessions": CLEAN_SESSIONS,
        "clean_marketing_events": CLEAN_MARKETING_EVENTS,
        "convert_cents": CONVERT_CENTS,
        "add_surrogate_key": ADD_SURROGATE_KEY,
        "read_raw_table": READ_RAW_TABLE,
        "load_seed_tables": LOAD_SEED_TABLES,
        "order_payment_summary": ORDER_PAYMENT_SUMMARY,
        "enrich_orders": ENRICH_ORDERS,
        "payment_rollups": PAYMENT_ROLLUPS,
        "customer_order_history": CUSTOMER_ORDER_HISTORY,
        "dim_products": DIM_PRODUCTS,
        "primary_payment": PRIMARY_PAYMENT,
        "order_sequence": ORDER_SEQUENCE,
        "customer_value_tiers": CUSTOMER_VALUE_TIERS,
        "product_sales_summary": PRODUCT_SALES_SUMMARY,
        "top_products": TOP_PRODUCTS,
        "ltv_quartiles": LTV_QUARTILES,
        "daily_revenue_kpis": DAILY_REVENUE_KPIS,
        "cohort_retention": COHORT_RETENTION,
        "campaign_funnel": CAMPAIGN_FUNNEL,
        "channel_conversion": CHANNEL_CONVERSION,
        "utm_campaign_conversion": UTM_CAMPAIGN_CONVERSION,
        "revenue_by_region_month": REVENUE_BY_REGION_MONTH,
        "restate_daily_revenue": RESTATE_DAILY_REVENUE,
        "tax_by_country_month": TAX_BY_COUNTRY_MONTH,
        "attribute_revenue_to_campaigns": ATTRIBUTE_REVENUE_TO_CAMPAIGNS,
        "match_orders_to_customer_history": MATCH_ORDERS_TO_CUSTOMER_HISTORY,
        "link_customer_accounts": LINK_CUSTOMER_ACCOUNTS,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "find_abandoned_checkouts": FIND_ABANDONED_CHECKOUTS,
        "payment_retry_outcomes": PAYMENT_RETRY_OUTCOMES,
        "review_sentiment_by_category": REVIEW_SENTIMENT_BY_CATEGORY,
        "check_unique": CHECK_UNIQUE,
        "check_not_null": CHECK_NOT_NULL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "check_relationship": CHECK_RELATIONSHIP,
        "check_customer_lifespan": CHECK_CUSTOMER_LIFESPAN,
        "check_delivered_paid": CHECK_DELIVERED_PAID,
        "check_one_first_order": CHECK_ONE_FIRST_ORDER,
        "check_order_total": CHECK_ORDER_TOTAL,
        "check_overpayment": CHECK_OVERPAYMENT,
        "check_net_revenue": CHECK_NET_REVENUE,
        "check_ratings": CHECK_RATINGS,
        "check_source_freshness": CHECK_SOURCE_FRESHNESS,
        "explode_event_pages": EXPLODE_EVENT_PAGES,
        "flatten_events": FLATTEN_EVENTS,
        "append_events": APPEND_EVENTS,
        "events_since_watermark": EVENTS_SINCE_WATERMARK,
        "advance_watermark": ADVANCE_WATERMARK,
        "ingest_event_pages": INGEST_EVENT_PAGES,
        "page_duplicates": PAGE_DUPLICATES,
        "dedupe_event_batches": DEDUPE_EVENT_BATCHES,
        "stream_event_pages": STREAM_EVENT_PAGES,
        "stream_clean_marketing_events": STREAM_CLEAN_MARKETING_EVENTS,
        "stream_campaign_funnel": STREAM_CAMPAIGN_FUNNEL,
        "stream_daily_revenue": DAILY_REVENUE_KPIS,
        "stream_hourly_event_counts": STREAM_HOURLY_EVENT_COUNTS,
        "replay_customer_history": REPLAY_CUSTOMER_HISTORY,
        "snapshot_customer_status": SNAPSHOT_CUSTOMER_STATUS,
        "load_fact_orders_incremental": LOAD_FACT_ORDERS_INCREMENTAL,
        "replay_incremental_fact_loads": REPLAY_INCREMENTAL_FACT_LOADS,
        "repair_order_fact": REPAIR_ORDER_FACT,
    }
