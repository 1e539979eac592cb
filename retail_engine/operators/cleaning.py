"""Cleaners: one typed, normalised projection per raw table.

Each takes the raw DataFrame and returns the cleaned one.  Only the order-item and
marketing-event cleaners deduplicate (latest landing wins); the rest keep every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.functions.columns import (
    blank_to_null,
    flag,
    lower_trim,
    parse_iso_timestamp,
    parse_order_date,
    parse_ymd_date,
    title_case,
    upper_trim,
)
from retail_engine.functions.money import cents_to_amount, round_div

# Raw event types and the funnel stage each belongs to; anything else is 'other'.
EVENT_CATEGORIES = {
    "page_view": "awareness",
    "search": "awareness",
    "add_to_cart": "consideration",
    "wishlist_add": "consideration",
    "checkout_started": "intent",
    "purchase": "conversion",
    "email_open": "retention",
    "email_click": "retention",
}


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() == 1`` lets Spark plan a WindowGroupLimit on both sides of the
    shuffle, so only one candidate per key and map task crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Typed, normalised customers: names, email, country, title-cased city, signup date, active flag."""
    return raw.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        lower_trim("email").alias("email"),
        F.trim("phone").alias("phone"),
        upper_trim("country_code").alias("country_code"),
        title_case(F.trim("city")).alias("city"),
        parse_ymd_date("signup_date").alias("signup_date"),
        lower_trim("account_status").alias("account_status"),
        blank_to_null("referral_code").alias("referral_code"),
        F.coalesce(lower_trim("account_status") == F.lit("active"), F.lit(False)).alias("is_active"),
        "_loaded_at",
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: four-layout dates, ISO times, normalised status, amounts, void and return flags."""
    status = lower_trim("status")
    return raw.select(
        F.col("id").alias("order_id"),
        "customer_id",
        parse_order_date("order_date").alias("order_date"),
        parse_iso_timestamp("created_at").alias("created_at"),
        parse_iso_timestamp("updated_at").alias("updated_at"),
        status.alias("order_status"),
        "shipping_address",
        "billing_address",
        blank_to_null("coupon_code").alias("coupon_code"),
        cents_to_amount("subtotal_cents").alias("subtotal"),
        cents_to_amount("discount_cents").alias("discount_amount"),
        cents_to_amount("tax_cents").alias("tax_amount"),
        cents_to_amount("total_cents").alias("order_total"),
        F.coalesce(status.isin("cancelled", "returned"), F.lit(False)).alias("is_voided"),
        F.coalesce(status == F.lit("returned"), F.lit(False)).alias("is_returned"),
        "_loaded_at",
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Latest landing per line id; a NULL stamp counts as latest, remaining ties descending."""
    order = [
        F.col(c).desc_nulls_first()
        for c in ("_loaded_at", "product_id", "quantity", "unit_price_cents", "discount_cents", "order_id")
    ]
    latest = latest_per_key(raw, "id", order)
    line_cents = F.col("unit_price_cents") * F.col("quantity") - F.col("discount_cents")
    return latest.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        cents_to_amount("unit_price_cents").alias("unit_price"),
        cents_to_amount("discount_cents").alias("item_discount"),
        cents_to_amount(line_cents).alias("line_total"),
        "_loaded_at",
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Typed payment attempts: normalised method, status, currency, amount, time, outcome flags."""
    status = lower_trim("status")
    return raw.select(
        F.col("id").alias("payment_id"),
        "order_id",
        lower_trim("payment_method").alias("payment_method"),
        status.alias("payment_status"),
        upper_trim("currency").alias("currency"),
        cents_to_amount("amount_cents").alias("payment_amount"),
        parse_iso_timestamp("processed_at").alias("processed_at"),
        blank_to_null("gateway_ref").alias("gateway_ref"),
        F.coalesce(status == F.lit("success"), F.lit(False)).alias("is_successful"),
        F.coalesce(status == F.lit("refunded"), F.lit(False)).alias("is_refunded"),
        "_loaded_at",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue: trimmed names, title-cased categories, prices, gross margin, active flag."""
    margin_cents = (F.col("price_cents") - F.col("cost_cents")) * F.lit(100)
    return raw.select(
        F.col("id").alias("product_id"),
        F.trim("name").alias("product_name"),
        title_case(F.trim("category")).alias("category"),
        title_case(F.trim("subcategory")).alias("subcategory"),
        upper_trim("sku").alias("sku"),
        cents_to_amount("cost_cents").alias("cost_price"),
        cents_to_amount("price_cents").alias("retail_price"),
        round_div(margin_cents, F.col("price_cents"), 2, "decimal(18,2)").alias("gross_margin_pct"),
        flag("is_active").alias("is_active"),
        parse_ymd_date("created_at").alias("created_at"),
        "_loaded_at",
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Typed reviews: trimmed text, sentiment from the rating, date, verified flag."""
    rating = F.col("rating")
    return raw.select(
        F.col("id").alias("review_id"),
        "product_id",
        "customer_id",
        "order_id",
        "rating",
        blank_to_null("review_text").alias("review_text"),
        F.when(rating >= 4, "positive").when(rating == 3, "neutral").otherwise("negative").alias("sentiment"),
        parse_ymd_date("submitted_at").alias("submitted_at"),
        flag("is_verified").alias("is_verified"),
        "_loaded_at",
    )


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Typed sessions: times, duration in seconds, normalised channel and device, conversion flag."""
    start = parse_iso_timestamp("session_start")
    end = parse_iso_timestamp("session_end")
    return raw.select(
        F.col("id").alias("session_id"),
        "anonymous_id",
        "customer_id",
        start.alias("session_started_at"),
        end.alias("session_ended_at"),
        (F.unix_seconds(end) - F.unix_seconds(start)).alias("session_duration_seconds"),
        lower_trim("channel").alias("channel"),
        lower_trim("device_type").alias("device_type"),
        blank_to_null("utm_source").alias("utm_source"),
        blank_to_null("utm_medium").alias("utm_medium"),
        blank_to_null("utm_campaign").alias("utm_campaign"),
        blank_to_null("landing_page").alias("landing_page"),
        upper_trim("country_code").alias("country_code"),
        flag("converted").alias("did_convert"),
        "order_id",
        "_loaded_at",
    )


def event_category(raw_type: Column) -> Column:
    """Funnel stage of the raw, untrimmed event type (case and spaces count)."""
    expr = None
    for value, stage in EVENT_CATEGORIES.items():
        expr = (F.when if expr is None else expr.when)(raw_type == F.lit(value), F.lit(stage))
    return expr.otherwise(F.lit("other"))


# Latest delivery wins; the trailing keys only make full ties deterministic.
EVENT_DELIVERY_KEYS = (
    "_fetched_at", "_batch_id", "_source_cursor", "occurred_at", "event_type", "properties", "customer_id",
    "anonymous_id", "session_id", "page_url", "product_id", "campaign_id", "email_subject", "revenue_cents",
)


def event_delivery_order() -> list[Column]:
    """Sort order that puts an event's winning delivery first."""
    return [F.col(c).desc_nulls_last() for c in EVENT_DELIVERY_KEYS]


def type_marketing_events(raw: DataFrame) -> DataFrame:
    """Typed projection of landed events, one output row per input row."""
    occurred = parse_iso_timestamp("occurred_at")
    return raw.select(
        "event_id",
        lower_trim("event_type").alias("event_type"),
        "customer_id",
        "anonymous_id",
        "session_id",
        occurred.alias("occurred_at"),
        F.date_trunc("month", occurred).alias("event_month"),
        F.when(F.col("customer_id").isNotNull(), "known").otherwise("anonymous").alias("customer_type"),
        blank_to_null("page_url").alias("page_url"),
        blank_to_null("campaign_id").alias("campaign_id"),
        blank_to_null("email_subject").alias("email_subject"),
        "product_id",
        F.coalesce(cents_to_amount("revenue_cents"), F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        "properties",
        event_category(F.col("event_type")).alias("event_category"),
        "_fetched_at",
        "_batch_id",
    )


def clean_marketing_events(raw: DataFrame) -> DataFrame:
    """One row per event id: the latest ``_fetched_at``, then the largest ``_batch_id``."""
    return type_marketing_events(latest_per_key(raw, "event_id", event_delivery_order()))
