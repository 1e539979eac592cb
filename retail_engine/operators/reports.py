"""Reporting marts: daily revenue, cohort retention, value distribution, channel and campaign funnels.

Every report aggregates first and only then joins or windows, so the windows below
run over one row per day or per cohort offset, never over orders or events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.functions.frames import left_join_keyed
from retail_engine.functions.money import pct, round_div, unscaled



def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _cnt(cond) -> F.Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def _mean(sum_col: str, count_col: str, scale: int, out: str, src_scale: int = 2):
    """Exact mean of a decimal of ``src_scale`` places from its sum and count."""
    return round_div(unscaled(sum_col, src_scale), F.col(count_col) * F.lit(10**src_scale), scale, out)


def daily_revenue_kpis(sequence: DataFrame) -> DataFrame:
    """Per order date: completed orders, customers, revenue, month-to-date and a 7-row average."""
    done = sequence.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    daily = done.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.sum("order_total").cast("decimal(28,2)").alias("gross_revenue"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
        F.count("order_total").alias("_totals"),
    )
    return running_revenue_kpis(daily)


def running_revenue_kpis(daily: DataFrame) -> DataFrame:
    """Averages, month-to-date and 7-row figures of daily sums, where ``_totals`` counts orders with a total."""
    # One row per day: these windows run over a table bounded by the calendar.
    month_w = (
        Window.partitionBy(F.trunc("order_date", "month"))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seven = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return daily.select(
        "order_date", "total_orders", "unique_customers", "gross_revenue", "net_revenue",
        _mean("gross_revenue", "_totals", 2, "decimal(18,2)").alias("avg_order_value"),
        F.sum("net_revenue").over(month_w).cast("decimal(28,2)").alias("running_revenue_mtd"),
        round_div(
            F.sum(unscaled("net_revenue", 2)).over(seven), F.count(F.lit(1)).over(seven) * F.lit(100), 2, "decimal(18,2)"
        ).alias("revenue_7day_avg"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Daily KPIs of completed fact orders with payment mix and running totals."""
    done = fact.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    first = F.col("is_first_order")
    method = F.col("payment_method")
    daily = done.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        _cnt(F.col("is_returned")).alias("returned_orders"),
        _cnt(first).alias("first_orders"),
        _cnt(~first).alias("repeat_orders"),
        _cnt(F.col("has_coupon")).alias("coupon_orders"),
        F.sum("order_total").alias("_gross"),
        F.sum("net_revenue").alias("_net"),
        F.sum("discount_amount").alias("_discounts"),
        F.sum("tax_amount").alias("_tax"),
        F.sum("total_amount_refunded").alias("_refunds"),
        F.count("order_total").alias("_totals"),
        F.sum("total_units").alias("_units"),
        F.count("total_units").alias("_unit_rows"),
        F.sum(F.when(first, F.col("net_revenue")).otherwise(0)).alias("_new_rev"),
        F.sum(F.when(~first, F.col("net_revenue")).otherwise(0)).alias("_repeat_rev"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.count_distinct("country_code").cast("bigint").alias("unique_countries"),
        _cnt(method == "upi").alias("upi_orders"),
        _cnt(method == "credit_card").alias("credit_card_orders"),
        _cnt(method == "paypal").alias("paypal_orders"),
        _cnt(F.col("had_payment_retry")).alias("retry_orders"),
        F.sum("days_to_resolution").alias("_days"),
        F.count("days_to_resolution").alias("_day_rows"),
    )
    month = F.trunc("order_date", "month")
    month_w = Window.partitionBy(month).orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seven = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    money = "decimal(28,2)"
    return daily.select(
        "order_date",
        month.alias("order_month"),
        F.trunc("order_date", "quarter").alias("order_quarter"),
        F.trunc("order_date", "year").alias("order_year"),
        F.trunc("order_date", "week").alias("order_week"),
        F.date_format("order_date", "E").alias("day_name"),
        "total_orders",
        F.col("total_orders").alias("order_count"),
        "returned_orders", "first_orders", "repeat_orders", "coupon_orders",
        F.col("_gross").cast(money).alias("gross_revenue"),
        F.col("_net").cast(money).alias("net_revenue"),
        F.col("_discounts").cast(money).alias("total_discounts"),
        F.col("_tax").cast(money).alias("total_tax"),
        F.coalesce(F.col("_refunds"), _zero()).cast(money).alias("total_refunds"),
        _mean("_gross", "_totals", 2, "decimal(18,2)").alias("avg_order_value"),
        round_div("_units", "_unit_rows", 2, "decimal(18,2)").alias("avg_items_per_order"),
        F.col("_new_rev").cast(money).alias("new_customer_revenue"),
        F.col("_repeat_rev").cast(money).alias("repeat_customer_revenue"),
        "unique_customers", "unique_countries", "upi_orders", "credit_card_orders", "paypal_orders", "retry_orders",
        round_div("_days", "_day_rows", 2, "decimal(18,2)").alias("avg_days_to_resolution"),
        F.sum("_net").over(month_w).cast(money).alias("running_revenue_mtd"),
        F.sum("total_orders").over(month_w).cast("bigint").alias("running_orders_mtd"),
        round_div(
            F.sum(unscaled("_net", 2)).over(seven), F.count(F.lit(1)).over(seven) * F.lit(100), 2, "decimal(18,2)"
        ).alias("revenue_7day_avg"),
    )


def cohort_retention(sequence: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first completed order.

    Orders collapse to one row per (customer, month) before the per-customer minimum,
    so even the busiest account contributes at most one row per month.
    """
    done = sequence.where(
        F.col("is_completed_order") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    active = done.select("customer_id", F.trunc("order_date", "month").alias("activity_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    offsets = active.join(cohorts, "customer_id").withColumn(
        "months_since_first_order", F.months_between("activity_month", "cohort_month").cast("int")
    )
    counts = offsets.groupBy("cohort_month", "months_since_first_order").agg(
        F.count(F.lit(1)).cast("bigint").alias("retained_customers")
    )
    sizes = counts.where(F.col("months_since_first_order") == 0).select(
        "cohort_month", F.col("retained_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first_order",
        F.add_months("cohort_month", F.col("months_since_first_order")).alias("activity_month"),
        "retained_customers",
        "cohort_size",
        pct("retained_customers", "cohort_size", 1, "decimal(5,1)").alias("retention_rate_pct"),
    ).orderBy("cohort_month", "months_since_first_order")


def ltv_distribution(dim_customers: DataFrame) -> DataFrame:
    """Value, churn and revenue share per customer segment, tier and country."""
    positive_total = dim_customers.where(F.col("lifetime_value") > 0).agg(
        F.sum("lifetime_value").alias("_grand_total")
    )
    grouped = dim_customers.groupBy("customer_segment", "customer_tier", "country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _cnt(F.col("has_ever_ordered")).alias("ordering_customers"),
        _cnt(F.col("is_churning")).alias("churning_customers"),
        _cnt(F.col("is_active")).alias("active_customers"),
        F.sum("lifetime_value").alias("_ltv"),
        F.min("lifetime_value").alias("_min"),
        F.max("lifetime_value").alias("_max"),
        F.sum("avg_order_value").alias("_aov"),
        F.sum("total_orders").alias("_orders"),
        F.sum("return_rate_pct").alias("_returns"),
        F.sum("coupon_usage_pct").alias("_coupons"),
        F.sum("days_since_last_order").alias("_days"),
        F.count("days_since_last_order").alias("_day_rows"),
    )
    n = "customer_count"
    out = grouped.withColumn("_grand_total", positive_total.scalar())
    return out.select(
        "customer_segment", "customer_tier", "country_code", "customer_count", "ordering_customers",
        "churning_customers", "active_customers",
        F.col("_ltv").cast("decimal(28,2)").alias("total_ltv"),
        _mean("_ltv", n, 2, "decimal(18,2)").alias("avg_ltv"),
        F.col("_min").cast("decimal(18,2)").alias("min_ltv"),
        F.col("_max").cast("decimal(18,2)").alias("max_ltv"),
        _mean("_aov", n, 2, "decimal(18,2)", src_scale=6).alias("avg_order_value"),
        round_div("_orders", n, 2, "decimal(18,2)").alias("avg_orders_per_customer"),
        _mean("_returns", n, 2, "decimal(18,2)").alias("avg_return_rate"),
        _mean("_coupons", n, 2, "decimal(18,2)").alias("avg_coupon_usage"),
        round_div("_days", "_day_rows", 0, "decimal(18,0)").alias("avg_days_since_last_order"),
        pct("churning_customers", n, 1, "decimal(5,1)").alias("churn_rate_pct"),
        round_div(unscaled("_ltv", 2) * F.lit(100), unscaled("_grand_total", 2), 2, "decimal(18,2)")
        .alias("pct_of_total_revenue"),
    ).orderBy(F.desc("total_ltv"), "customer_segment", "customer_tier", "country_code")


def campaign_funnel(events: DataFrame, with_rates: bool = True) -> DataFrame:
    """Funnel step counts, revenue and step rates per campaign and event month (cleaned events)."""
    kind = F.col("event_type")
    agg = (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "event_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_events"),
            F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
            _cnt(kind == "page_view").alias("page_views"),
            _cnt(kind == "add_to_cart").alias("add_to_carts"),
            _cnt(kind == "checkout_started").alias("checkouts_started"),
            _cnt(kind == "purchase").alias("purchases"),
            F.coalesce(F.sum("revenue"), _zero()).cast("decimal(28,2)").alias("api_revenue"),
        )
    )
    if not with_rates:
        return agg
    return agg.select(
        "*",
        pct("add_to_carts", "page_views", 1, "decimal(10,1)").alias("add_to_cart_rate"),
        pct("purchases", "checkouts_started", 1, "decimal(10,1)").alias("checkout_conversion_rate"),
    )


def sessions_to_orders(sessions: DataFrame, orders: DataFrame, order_cols: list[str]) -> DataFrame:
    """Sessions left-joined to order rows on ``order_id``.

    Most sessions carry no order id; joining them would hash every NULL key to one
    task, so only sessions with an order id take part in the join and the rest are
    unioned back with NULL order columns.
    """
    right = orders.select("order_id", *[F.col(c).alias(f"o_{c}") for c in order_cols])
    return left_join_keyed(sessions, right, "order_id")


def channel_conversion(sessions: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per session channel: sessions, conversions, rate, revenue of completed orders, mobile share."""
    done = sequence.where(F.col("is_completed_order"))
    rows = sessions_to_orders(sessions, done, ["net_revenue"])
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
        _cnt(F.col("did_convert")).alias("converted_sessions"),
        F.coalesce(F.sum("o_net_revenue"), _zero()).cast("decimal(28,2)").alias("total_revenue"),
        _cnt(F.col("device_type") == "mobile").alias("mobile_sessions"),
        F.sum("session_duration_seconds").alias("_secs"),
        F.count("session_duration_seconds").alias("_timed"),
    )
    return agg.select(
        "channel", "total_sessions", "converted_sessions",
        pct("converted_sessions", "total_sessions", 1, "decimal(5,1)").alias("conversion_rate_pct"),
        "total_revenue", "mobile_sessions",
        round_div("_secs", "_timed", 0, "decimal(18,0)").alias("avg_session_duration_secs"),
    )


def utm_campaign_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions, rate and mean duration per UTM source, medium and campaign."""
    agg = sessions.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        _cnt(F.col("did_convert")).alias("converted"),
        F.sum("session_duration_seconds").alias("_secs"),
        F.count("session_duration_seconds").alias("_timed"),
    )
    return agg.select(
        "utm_source", "utm_medium", "utm_campaign", "sessions", "converted",
        pct("converted", "sessions", 1, "decimal(5,1)").alias("conversion_rate_pct"),
        round_div("_secs", "_timed", 0, "decimal(18,0)").alias("avg_duration_seconds"),
    )


def channel_funnel(sessions: DataFrame, fact: DataFrame, funnel: DataFrame) -> DataFrame:
    """Session conversion and revenue per channel, joined to campaign funnel rows whose
    campaign id equals the channel name, ignoring case (one row per matching month)."""
    done = fact.where(F.col("is_completed_order"))
    rows = sessions_to_orders(
        sessions, done, ["order_total", "net_revenue", "is_first_order", "customer_id"]
    )
    converted = F.col("did_convert")
    summary = rows.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
        _cnt(converted).alias("converted_sessions"),
        F.sum("session_duration_seconds").alias("_secs"),
        F.count("session_duration_seconds").alias("_timed"),
        F.coalesce(F.sum("o_net_revenue"), _zero()).alias("_revenue"),
        F.sum(F.when(converted, F.col("o_order_total"))).alias("_conv_total"),
        F.count(F.when(converted, F.col("o_order_total"))).alias("_conv_rows"),
        F.count_distinct("o_customer_id").cast("bigint").alias("unique_customers"),
        _cnt(F.col("o_is_first_order")).alias("new_customers_acquired"),
        _cnt(F.col("device_type") == "mobile").alias("mobile_sessions"),
        _cnt(F.col("device_type") == "desktop").alias("desktop_sessions"),
    )
    summary = summary.select(
        "channel", "total_sessions", "converted_sessions",
        pct("converted_sessions", "total_sessions", 1, "decimal(5,1)").alias("conversion_rate_pct"),
        round_div("_secs", "_timed", 0, "decimal(18,0)").alias("avg_session_duration_secs"),
        F.col("_revenue").cast("decimal(28,2)").alias("total_revenue"),
        _mean("_conv_total", "_conv_rows", 2, "decimal(18,2)").alias("avg_order_value"),
        _mean("_revenue", "total_sessions", 2, "decimal(18,2)").alias("revenue_per_session"),
        "unique_customers", "new_customers_acquired",
        pct("new_customers_acquired", "converted_sessions", 1, "decimal(5,1)").alias("pct_new_customer_orders"),
        "mobile_sessions", "desktop_sessions",
        pct("mobile_sessions", "total_sessions", 1, "decimal(5,1)").alias("mobile_pct"),
    )
    events = funnel.select(
        F.lower("campaign_id").alias("_campaign_key"),
        "total_events", "page_views", "add_to_carts", "checkouts_started", "purchases", "api_revenue",
        "add_to_cart_rate", "checkout_conversion_rate",
    )
    joined = summary.join(events, F.lower(summary["channel"]) == events["_campaign_key"], "left")
    zero = F.lit(0)
    return joined.select(
        *summary.columns,
        F.coalesce("total_events", zero).cast("bigint").alias("total_marketing_events"),
        F.coalesce("page_views", zero).cast("bigint").alias("total_page_views"),
        F.coalesce("add_to_carts", zero).cast("bigint").alias("total_add_to_carts"),
        F.coalesce("checkouts_started", zero).cast("bigint").alias("total_checkouts_started"),
        F.coalesce("purchases", zero).cast("bigint").alias("total_purchases_from_events"),
        F.coalesce("api_revenue", _zero()).cast("decimal(28,2)").alias("api_tracked_revenue"),
        F.coalesce("add_to_cart_rate", zero).cast("decimal(10,1)").alias("add_to_cart_rate"),
        F.coalesce("checkout_conversion_rate", zero).cast("decimal(10,1)").alias("checkout_conversion_rate"),
    ).orderBy(F.desc("total_revenue"), "channel")


def revenue_by_region_month(sequence: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Completed net revenue, orders and customers per world region and order month.

    The region comes from the customer's latest row and the country lookup.
    """
    from retail_engine.operators.orders import current_customers

    done = sequence.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    country = current_customers(customers).select("customer_id", "country_code")
    regions = countries.select("country_code", "region")
    rows = (
        done.join(country, "customer_id", "left")
        .join(regions, "country_code", "left")
        .withColumn("region", F.coalesce("region", F.lit("unknown")))
    )
    return rows.groupBy("region", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("completed_orders"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


# What decides between landings of one order with the same load stamp, greatest first.
NEWEST_TIES = ("updated_at", "order_status", "order_date", "order_total", "customer_id")


def restate_daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order date: completed orders and revenue as reported, over every landed row, and over newest rows only."""
    from retail_engine.operators.orders import order_payment_summary

    newest = Window.partitionBy("order_id").orderBy(*[F.col(c).desc_nulls_last() for c in ("_loaded_at", *NEWEST_TIES)])
    rows = order_payment_summary(orders, payments, keep=("updated_at", "_loaded_at")).withColumn("_place", F.row_number().over(newest))
    done = rows.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    now = F.col("_place") == 1
    days = done.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("reported_orders"),
        F.count_if(now).alias("restated_orders"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("reported_revenue"),
        F.coalesce(F.sum(F.when(now, F.col("net_revenue"))), _zero()).cast("decimal(28,2)").alias("restated_revenue"),
    )
    return days.withColumn("revenue_difference", (F.col("restated_revenue") - F.col("reported_revenue")).cast("decimal(28,2)"))


def tax_by_country_month(kept: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Tax charged on completed orders beside what the country's rate gives, per customer country and order month.

    ``kept`` holds non-voided orders with ``subtotal``, ``discount_amount`` and ``tax_amount``.
    """
    from retail_engine.operators.orders import current_customers

    done = kept.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    located = left_join_keyed(done.drop("country_code"), current_customers(customers).select("customer_id", "country_code"), "customer_id")

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), _zero())

    months = located.groupBy("country_code", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        (total("subtotal") - total("discount_amount")).cast("decimal(28,2)").alias("taxable_amount"),
        total("tax_amount").cast("decimal(28,2)").alias("tax_charged"),
    )
    rated = months.join(rates.select("country_code", "tax_rate_pct"), "country_code", "left")
    expected = round_div(unscaled("taxable_amount", 2) * unscaled("tax_rate_pct", 2), F.lit(10**6), 2, "decimal(28,2)")
    return rated.withColumn("expected_tax", expected).withColumn(
        "tax_difference", (F.col("tax_charged") - F.col("expected_tax")).cast("decimal(28,2)")
    )


def payment_retry_outcomes(attempts: DataFrame) -> DataFrame:
    """Per month of an order's first payment attempt and its primary method: how often payment
    needed retries, how many attempts failed, and how many orders ended with a successful primary.

    ``attempts`` is one row per order id (see ``orders.payment_attempts``); orders whose
    attempts carry no processing time fall in a NULL month.
    """
    agg = attempts.groupBy(
        F.trunc(F.to_date("first_attempt_at"), "month").alias("attempt_month"),
        F.col("primary_payment_method").alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        _cnt(F.col("had_payment_retry")).alias("retried_orders"),
        F.sum("failed_attempt_count").cast("bigint").alias("failed_attempts"),
        _cnt(F.col("primary_payment_status") == "success").alias("paid_orders"),
        F.sum("minutes_to_payment_success").alias("_minutes"),
        F.count("minutes_to_payment_success").alias("_timed"),
    )
    return agg.select(
        "attempt_month", "payment_method", "orders", "retried_orders", "failed_attempts", "paid_orders",
        pct("retried_orders", "orders", 1, "decimal(5,1)").alias("retry_rate_pct"),
        pct("paid_orders", "orders", 1, "decimal(5,1)").alias("paid_rate_pct"),
        round_div("_minutes", "_timed", 1, "decimal(18,1)").alias("avg_minutes_to_success"),
    )


def review_sentiment_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category (``'Unknown'`` without a catalogue row) and review month: review
    counts, exact average rating of rated reviews, sentiment shares and the verified share."""
    cats = products.groupBy("product_id").agg(F.min("category").alias("category"))
    rows = reviews.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Unknown"))
    )
    s = F.col("sentiment")
    agg = rows.groupBy("category", F.trunc("submitted_at", "month").alias("review_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rated"),
        _cnt(s == "positive").alias("positive"),
        _cnt(s == "neutral").alias("neutral"),
        _cnt(s == "negative").alias("negative"),
        _cnt(F.col("is_verified")).alias("verified"),
    )
    return agg.select(
        "category", "review_month", "reviews",
        round_div("_rating_sum", "_rated", 2, "decimal(5,2)").alias("avg_rating"),
        pct("positive", "reviews", 1, "decimal(5,1)").alias("positive_pct"),
        pct("neutral", "reviews", 1, "decimal(5,1)").alias("neutral_pct"),
        pct("negative", "reviews", 1, "decimal(5,1)").alias("negative_pct"),
        pct("verified", "reviews", 1, "decimal(5,1)").alias("verified_pct"),
    )
