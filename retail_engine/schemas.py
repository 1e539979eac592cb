"""Declared schemas of the raw shop tables, the feed pages and the lookups."""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_TABLES = {
    "shop_customers": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, country_code STRING, "
        "city STRING, signup_date STRING, account_status STRING, referral_code STRING, _loaded_at TIMESTAMP"
    ),
    "shop_orders": (
        "id BIGINT, customer_id BIGINT, order_date STRING, created_at STRING, updated_at STRING, status STRING, "
        "shipping_address STRING, billing_address STRING, coupon_code STRING, subtotal_cents BIGINT, "
        "discount_cents BIGINT, tax_cents BIGINT, total_cents BIGINT, _loaded_at TIMESTAMP"
    ),
    "shop_order_items": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT, unit_price_cents BIGINT, "
        "discount_cents BIGINT, _loaded_at TIMESTAMP"
    ),
    "shop_products": (
        "id BIGINT, name STRING, category STRING, subcategory STRING, sku STRING, cost_cents BIGINT, "
        "price_cents BIGINT, is_active STRING, created_at STRING, _loaded_at TIMESTAMP"
    ),
    "shop_payments": (
        "id BIGINT, order_id BIGINT, payment_method STRING, status STRING, currency STRING, amount_cents BIGINT, "
        "processed_at STRING, gateway_ref STRING, _loaded_at TIMESTAMP"
    ),
    "shop_reviews": (
        "id BIGINT, product_id BIGINT, customer_id BIGINT, order_id BIGINT, rating INT, review_text STRING, "
        "submitted_at STRING, is_verified STRING, _loaded_at TIMESTAMP"
    ),
    "shop_sessions": (
        "id STRING, anonymous_id STRING, customer_id BIGINT, session_start STRING, session_end STRING, "
        "channel STRING, utm_source STRING, utm_medium STRING, utm_campaign STRING, landing_page STRING, "
        "device_type STRING, country_code STRING, converted STRING, order_id BIGINT, _loaded_at TIMESTAMP"
    ),
    "marketing_events": (
        "event_id STRING, event_type STRING, customer_id BIGINT, anonymous_id STRING, session_id STRING, "
        "occurred_at STRING, properties STRING, page_url STRING, product_id BIGINT, campaign_id STRING, "
        "email_subject STRING, revenue_cents BIGINT, _batch_id STRING, _source_cursor STRING, _fetched_at TIMESTAMP"
    ),
}

FEED_EVENT = (
    "event_id STRING, event_type STRING, customer_id BIGINT, anonymous_id STRING, session_id STRING, "
    "occurred_at STRING, properties STRING"
)

OTHER_TABLES = {
    "feed_pages": (
        "run_id STRING, landed_at TIMESTAMP, data ARRAY<STRUCT<event_id: STRING, event_type: STRING, "
        "customer_id: BIGINT, anonymous_id: STRING, session_id: STRING, occurred_at: STRING, properties: STRING>>, "
        "meta STRUCT<total: BIGINT, page: BIGINT, limit: BIGINT, next_cursor: STRING, has_more: BOOLEAN>"
    ),
    "api_watermarks": (
        "source_name STRING, last_fetched_at TIMESTAMP, last_cursor STRING, records_fetched BIGINT, updated_at TIMESTAMP"
    ),
    "country_codes": (
        "country_code STRING, country_name STRING, region STRING, sub_region STRING, currency_code STRING, "
        "currency_name STRING"
    ),
    "tax_rates": "country_code STRING, tax_rate_pct DECIMAL(5,2), tax_name STRING, applies_to_digital_goods BOOLEAN",
}

ALL_TABLES = {**RAW_TABLES, **OTHER_TABLES}


def schema_of(name: str) -> StructType:
    """The declared schema of a named table."""
    return StructType.fromDDL(ALL_TABLES[name])


# Columns of a raw event row as landed by the feed loader, in table order.
RAW_EVENT_COLUMNS = [part.split()[0] for part in RAW_TABLES["marketing_events"].split(",")]
