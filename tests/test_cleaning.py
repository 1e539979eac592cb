"""Hand-computed cases for the cleaners.

All names, emails and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retail_engine.operators import cleaning
from tests.rows import raw


def test_customer_names_city_and_flags(spark):
    df = raw(spark, "shop_customers", [
        {"id": 1, "first_name": "Ana", "last_name": None, "city": " winston-salem", "account_status": " ACTIVE",
         "email": " User@Example.com ", "signup_date": "2023-02-30", "referral_code": "  "},
        {"id": 2, "first_name": "Bo", "last_name": "Li", "city": "o'brien  port lin-ka", "account_status": None,
         "signup_date": "2023-2-3", "referral_code": " R1 ", "country_code": " in"},
    ])
    out = {r.customer_id: r for r in cleaning.clean_customers(df).collect()}
    assert out[1].full_name is None and out[2].full_name == "Bo Li"
    assert out[1].city == "Winston-Salem"
    assert out[2].city == "O'Brien  Port Lin-Ka"
    assert out[1].is_active is True and out[2].is_active is False
    assert out[1].email == "user@example.com"
    assert out[1].signup_date is None and out[2].signup_date == dt.date(2023, 2, 3)
    assert out[1].referral_code is None and out[2].referral_code == "R1"
    assert out[2].country_code == "IN"


def test_order_dates_in_four_layouts_and_void_flags(spark):
    df = raw(spark, "shop_orders", [
        {"id": 1, "order_date": "2024-03-04", "status": " Delivered"},
        {"id": 2, "order_date": "04-03-2024", "status": "CANCELLED"},
        {"id": 3, "order_date": "3/4/2024", "status": "returned "},
        {"id": 4, "order_date": "2024/3/4", "status": None},
        {"id": 5, "order_date": "2024-02-30", "created_at": "2024-01-02T03:04:05Z", "updated_at": "bad"},
        {"id": 6, "order_date": "24-3-4", "created_at": "2024-01-02 03:04:05", "total_cents": -150},
    ])
    out = {r.order_id: r for r in cleaning.clean_orders(df).collect()}
    for k in (1, 2, 3, 4):
        assert out[k].order_date == dt.date(2024, 3, 4)
    assert out[5].order_date is None and out[6].order_date is None
    assert out[4].is_voided is False and out[4].order_status is None
    assert out[2].is_voided and not out[2].is_returned
    assert out[3].is_voided and out[3].is_returned
    assert out[5].created_at == dt.datetime(2024, 1, 2, 3, 4, 5) == out[6].created_at
    assert out[5].updated_at is None
    assert out[6].order_total == Decimal("-1.50")


def test_order_items_keep_latest_landing(spark):
    later = dt.datetime(2024, 2, 1)
    df = raw(spark, "shop_order_items", [
        {"id": 7, "order_id": 1, "quantity": 1, "unit_price_cents": 1999, "discount_cents": 0},
        {"id": 7, "order_id": 1, "quantity": 3, "unit_price_cents": 1999, "discount_cents": 500, "_loaded_at": later},
        {"id": 8, "order_id": 2, "quantity": 1, "unit_price_cents": 100, "discount_cents": 0, "_loaded_at": later},
        {"id": 8, "order_id": 2, "quantity": 2, "unit_price_cents": 100, "discount_cents": 0, "_loaded_at": None},
    ])
    out = {r.order_item_id: r for r in cleaning.clean_order_items(df).collect()}
    assert len(out) == 2
    assert out[7].line_total == Decimal("54.97") and out[7].quantity == 3
    assert out[8].quantity == 2


def test_product_margin(spark):
    df = raw(spark, "shop_products", [
        {"id": 1, "price_cents": 0, "cost_cents": 10, "is_active": " True"},
        {"id": 2, "price_cents": 3000, "cost_cents": 2000, "is_active": "yes"},
        {"id": 3, "price_cents": 3, "cost_cents": 2, "category": "home-kitchen  & garden"},
    ])
    out = {r.product_id: r for r in cleaning.clean_products(df).collect()}
    assert out[1].gross_margin_pct is None and out[1].is_active is True
    assert out[2].gross_margin_pct == Decimal("33.33") and out[2].is_active is False
    assert out[3].gross_margin_pct == Decimal("33.33")
    assert out[3].category == "Home-Kitchen  & Garden"


def test_review_sentiment(spark):
    df = raw(spark, "shop_reviews", [
        {"id": 1, "rating": None}, {"id": 2, "rating": 3}, {"id": 3, "rating": 6}, {"id": 4, "rating": 0},
    ])
    out = {r.review_id: r.sentiment for r in cleaning.clean_reviews(df).collect()}
    assert out == {1: "negative", 2: "neutral", 3: "positive", 4: "negative"}


def test_session_duration_and_conversion(spark):
    df = raw(spark, "shop_sessions", [
        {"id": "a", "session_start": "2024-01-01T10:00:00Z", "session_end": "2024-01-01 10:01:30", "converted": " TRUE"},
        {"id": "b", "session_start": "2024-01-01T10:00:00", "session_end": "2024-01-01T09:59:00Z", "converted": "0"},
        {"id": "c", "session_start": "2024-01-01T10:00:00", "session_end": None, "utm_source": "  "},
    ])
    out = {r.session_id: r for r in cleaning.clean_sessions(df).collect()}
    assert out["a"].session_duration_seconds == 90 and out["a"].did_convert is True
    assert out["b"].session_duration_seconds == -60 and out["b"].did_convert is False
    assert out["c"].session_duration_seconds is None and out["c"].utm_source is None


def test_event_category_reads_raw_type_and_latest_delivery_wins(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = raw(spark, "marketing_events", [
        {"event_id": "e1", "event_type": " Purchase", "occurred_at": "2024-01-05T00:00:00Z",
         "_fetched_at": early, "_batch_id": "b1"},
        {"event_id": "e2", "event_type": "page_view", "occurred_at": "2024-01-05T00:00:00Z",
         "_fetched_at": early, "_batch_id": "b1", "campaign_id": "old"},
        {"event_id": "e2", "event_type": "page_view", "occurred_at": "2024-01-05T00:00:00Z",
         "_fetched_at": late, "_batch_id": "b0", "campaign_id": " new "},
        {"event_id": "e3", "event_type": "search", "occurred_at": "2024-01-05T00:00:00Z",
         "_fetched_at": late, "_batch_id": "b2", "revenue_cents": 1234},
        {"event_id": "e3", "event_type": "search", "occurred_at": "2024-01-05T00:00:00Z",
         "_fetched_at": late, "_batch_id": "b1"},
    ], stamp_col=None)
    out = {r.event_id: r for r in cleaning.clean_marketing_events(df).collect()}
    assert out["e1"].event_type == "purchase" and out["e1"].event_category == "other"
    assert out["e1"].revenue == Decimal("0.00") and out["e1"].customer_type == "anonymous"
    assert out["e2"].campaign_id == "new"
    assert out["e3"]._batch_id == "b2" and out["e3"].revenue == Decimal("12.34")
    assert out["e1"].event_month == dt.datetime(2024, 1, 1)
