"""Hand-computed cases for the order, customer, product and report marts.

All orders, payments and customers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from retail_engine.operators import cleaning, customers, orders, products, reports
from tests.rows import raw


def _orders(spark, rows):
    return cleaning.clean_orders(raw(spark, "shop_orders", rows))


def _payments(spark, rows):
    return cleaning.clean_payments(raw(spark, "shop_payments", rows))


def test_refund_makes_net_revenue_and_blocks_completion(spark):
    o = _orders(spark, [{"id": 1, "status": "delivered", "total_cents": 5000, "order_date": "2024-01-01"},
                        {"id": 2, "status": "delivered", "total_cents": 5000, "order_date": "2024-01-01"}])
    p = _payments(spark, [
        {"id": 10, "order_id": 1, "status": "success", "amount_cents": 5000, "payment_method": "upi"},
        {"id": 11, "order_id": 1, "status": "refunded", "amount_cents": 2000, "payment_method": "upi"},
        {"id": 12, "order_id": 99, "status": "success", "amount_cents": 1},
    ])
    s = {r.order_id: r for r in orders.order_payment_summary(o, p).collect()}
    assert s[1].net_revenue == Decimal("30.00") and s[1].is_completed_order is False
    assert s[1].has_refund == 1 and s[1].successfull_payment_method == "upi"
    assert s[2].payment_attempt_count == 0 and s[2].total_collected == Decimal("0.00")
    assert s[2].has_successfull_payment == 0 and s[2].is_completed_order is False
    assert set(s) == {1, 2}


def test_orders_without_payments_get_nulls_in_rollups(spark):
    o = _orders(spark, [{"id": 1, "status": "placed", "total_cents": 1000}])
    p = _payments(spark, [{"id": 5, "order_id": 2, "status": "success", "amount_cents": 1}])
    r = orders.payment_rollups(o, p).collect()[0]
    assert r.total_payment_attempts is None and r.total_amount_collected is None
    assert r.is_fully_paid is False and r.had_payment_retry is False


def test_primary_payment_and_minute_boundaries(spark):
    p = _payments(spark, [
        {"id": 1, "order_id": 7, "status": "failed", "processed_at": "2024-01-01T10:00:59Z", "payment_method": "upi"},
        {"id": 2, "order_id": 7, "status": "success", "processed_at": "2024-01-01T10:01:00Z", "payment_method": "paypal"},
        {"id": 3, "order_id": 8, "status": "pending", "processed_at": None},
        {"id": 4, "order_id": 8, "status": "pending", "processed_at": "2024-01-01T10:00:00Z"},
        {"id": 5, "order_id": 8, "status": "chargeback", "processed_at": "2023-01-01T10:00:00Z"},
    ])
    out = {r.order_id: r for r in orders.primary_payment(p).collect()}
    assert out[7].primary_payment_id == 2 and out[7].minutes_to_payment_success == 1
    assert out[7].had_payment_retry is True and out[7].failed_attempt_count == 1
    assert out[8].primary_payment_id == 4 and out[8].minutes_to_payment_success is None


def test_sequence_numbers_same_day_orders_by_id(spark):
    o = _orders(spark, [
        {"id": 3, "customer_id": 1, "order_date": "2024-01-05", "status": "cancelled"},
        {"id": 5, "customer_id": 1, "order_date": "2024-01-06", "status": "delivered"},
        {"id": 4, "customer_id": 1, "order_date": "2024-01-06", "status": "delivered"},
        {"id": 6, "customer_id": None, "order_date": None, "status": "placed"},
        {"id": 2, "customer_id": None, "order_date": "2024-01-01", "status": "placed"},
    ])
    p = _payments(spark, [{"id": 1, "order_id": 4, "status": "success", "amount_cents": 1000}])
    rows = {r.order_id: r for r in orders.order_sequence(o, p).collect()}
    assert set(rows) == {2, 4, 5, 6}
    assert rows[4].customer_order_number == 1 and rows[4].is_first_order
    assert rows[5].customer_order_number == 2 and rows[5].days_since_previous_order == 0
    assert rows[5].running_lifetime_value == Decimal("10.00") and rows[5].running_completed_order_count == 1
    assert rows[2].customer_order_number == 1 and rows[6].customer_order_number == 2
    assert rows[6].previous_order_date == dt.date(2024, 1, 1) and rows[6].days_since_previous_order is None


def test_quartiles_of_six_buyers(spark):
    hist = spark.createDataFrame(
        [(i, Decimal(v)) for i, v in enumerate(["5", "1", "3", "2", "6", "4"], start=1)],
        "customer_id bigint, net_revenue decimal(18,2)",
    )
    q = {r.customer_id: r.ltv_quartile for r in customers.ltv_quartiles(hist).collect()}
    by_value = [q[i] for i in (2, 4, 3, 6, 1, 5)]
    assert by_value == [1, 1, 2, 2, 3, 4]


def test_tiers_and_churn_thresholds(spark):
    as_of = dt.date(2024, 12, 31)
    days = [29, 30, 60, 90]
    hist = spark.createDataFrame(
        [(i + 1, as_of - dt.timedelta(days=d), Decimal(v)) for i, (d, v) in
         enumerate(zip(days, ["0.01", "50", "200", "400"]))] + [(5, as_of, Decimal("0"))],
        "customer_id bigint, order_date date, net_revenue decimal(18,2)",
    )
    cust = spark.createDataFrame([(i,) for i in range(1, 7)], "customer_id bigint")
    out = {r.customer_id: r for r in customers.customer_value_tiers(hist, cust, as_of).collect()}
    assert [out[i].churn_status for i in range(1, 7)] == [
        "highly_active", "active", "at_risk", "churned", "highly_active", "never_ordered"]
    assert [out[i].customer_tier for i in range(1, 7)] == [
        "starter", "bronze", "silver", "gold", "no_purchase", "no_purchase"]
    assert out[6].ltv_quartile is None and out[6].customer_segment == "new"


def test_unreviewed_product_with_revenue_raises_alert(spark):
    prods = cleaning.clean_products(raw(spark, "shop_products", [
        {"id": 1, "price_cents": 25000, "cost_cents": 10000}, {"id": 2, "price_cents": 1000, "cost_cents": None}]))
    items = cleaning.clean_order_items(raw(spark, "shop_order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price_cents": 25000, "discount_cents": 0}]))
    reviews = cleaning.clean_reviews(raw(spark, "shop_reviews", [{"id": 1, "product_id": 2, "rating": 1}]))
    dim = {r.product_id: r for r in products.dim_products(prods, items, reviews).collect()}
    assert dim[1].performance_tier == "strong" and dim[1].has_quality_alert is True
    assert dim[1].price_tier == "premium" and dim[1].total_gross_profit == Decimal("300.00")
    assert dim[2].performance_tier == "no_sales" and dim[2].review_score == Decimal("-100.00")
    summary = {r.product_id: r for r in products.product_sales_summary(prods, items).collect()}
    assert summary[2].total_gross_profit is None and summary[2].price_tier == "budget"


def _completed(spark, rows):
    return spark.createDataFrame(
        [(oid, cid, d, Decimal(v), Decimal(v), True) for oid, cid, d, v in rows],
        "order_id bigint, customer_id bigint, order_date date, order_total decimal(18,2), "
        "net_revenue decimal(18,2), is_completed_order boolean",
    )


def test_month_to_date_and_seven_row_average(spark):
    seq = _completed(spark, [(1, 1, dt.date(2024, 1, 1), "10.00"), (2, 1, dt.date(2024, 2, 1), "30.00")])
    out = {r.order_date: r for r in reports.daily_revenue_kpis(seq).collect()}
    feb = out[dt.date(2024, 2, 1)]
    assert feb.running_revenue_mtd == Decimal("30.00") and feb.revenue_7day_avg == Decimal("20.00")


def test_exact_half_up_rounding_of_means(spark):
    # 0.01 + 0.00 + 0.00 + 0.00: the exact mean 0.0025 rounds to 0.00; 0.005 rounds up to 0.01.
    seq = _completed(spark, [(1, 1, dt.date(2024, 1, 1), "0.01")] +
                     [(i, 1, dt.date(2024, 1, 1), "0.00") for i in (2, 3, 4)] +
                     [(5, 1, dt.date(2024, 1, 2), "0.01"), (6, 1, dt.date(2024, 1, 2), "0.00")])
    out = {r.order_date: r.avg_order_value for r in reports.daily_revenue_kpis(seq).collect()}
    assert out == {dt.date(2024, 1, 1): Decimal("0.00"), dt.date(2024, 1, 2): Decimal("0.01")}


def test_cohort_offsets_skip_empty_months(spark):
    seq = _completed(spark, [(1, 1, dt.date(2024, 1, 3), "1"), (2, 2, dt.date(2024, 1, 9), "1"),
                             (3, 3, dt.date(2024, 1, 20), "1"), (4, 1, dt.date(2024, 3, 2), "1")])
    out = {r.months_since_first_order: r for r in reports.cohort_retention(seq).collect()}
    assert set(out) == {0, 2}
    assert out[0].retention_rate_pct == Decimal("100.0") and out[2].retention_rate_pct == Decimal("33.3")
    assert out[2].activity_month == dt.date(2024, 3, 1)


def test_channel_joins_campaign_by_name_per_month(spark):
    sessions = cleaning.clean_sessions(raw(spark, "shop_sessions", [
        {"id": "s1", "channel": "Email", "converted": "true", "order_id": 1},
        {"id": "s2", "channel": "organic"}]))
    fact = spark.createDataFrame(
        [(1, 9, Decimal("12.00"), Decimal("12.00"), True, True)],
        "order_id bigint, customer_id bigint, order_total decimal(18,2), net_revenue decimal(18,2), "
        "is_first_order boolean, is_completed_order boolean",
    )
    events = cleaning.clean_marketing_events(raw(spark, "marketing_events", [
        {"event_id": "a", "event_type": "page_view", "campaign_id": "EMAIL", "occurred_at": "2024-01-02T00:00:00Z",
         "_fetched_at": dt.datetime(2024, 3, 1), "_batch_id": "b"},
        {"event_id": "b", "event_type": "page_view", "campaign_id": "email", "occurred_at": "2024-02-02T00:00:00Z",
         "_fetched_at": dt.datetime(2024, 3, 1), "_batch_id": "b"}], stamp_col=None))
    funnel = reports.campaign_funnel(events)
    out = reports.channel_funnel(sessions, fact, funnel).collect()
    email = [r for r in out if r.channel == "email"]
    assert len(email) == 2 and all(r.total_revenue == Decimal("12.00") for r in email)
    organic = [r for r in out if r.channel == "organic"][0]
    assert organic.total_marketing_events == 0 and organic.unique_customers == 0


def test_sessions_without_orders_are_kept_in_conversion(spark):
    sessions = cleaning.clean_sessions(raw(spark, "shop_sessions", [
        {"id": "s1", "channel": "email", "converted": "true", "order_id": 1, "device_type": "Mobile"},
        {"id": "s2", "channel": "email", "converted": "true", "order_id": 1},
        {"id": "s3", "channel": "email"}]))
    seq = _completed(spark, [(1, 5, dt.date(2024, 1, 1), "7.00")])
    r = reports.channel_conversion(sessions, seq).collect()[0]
    assert r.total_sessions == 3 and r.converted_sessions == 2
    assert r.total_revenue == Decimal("14.00") and r.mobile_sessions == 1
    assert r.conversion_rate_pct == Decimal("66.7")


def test_placed_is_unknown_fulfilment_and_refund_only_value_is_negative(spark):
    o = _orders(spark, [{"id": 1, "customer_id": 1, "status": "placed", "order_date": "2024-01-01"},
                        {"id": 2, "customer_id": 2, "status": "delivered", "order_date": "2024-01-01"}])
    p = _payments(spark, [{"id": 1, "order_id": 2, "status": "refunded", "amount_cents": 500}])
    items = cleaning.clean_order_items(raw(spark, "shop_order_items", []))
    enriched = {r.order_id: r for r in orders.enrich_orders(o, p, items).collect()}
    assert enriched[1].fulfilment_status == "unknown" and enriched[2].fulfilment_status == "fulfilled"
    assert enriched[1].item_count == 0 and enriched[1].items_subtotal == Decimal("0.00")
    tiers = {r.customer_id: r for r in customers.customer_value_tiers(
        orders.order_sequence_rows(o, p), spark.createDataFrame([(1,), (2,)], "customer_id bigint"),
        dt.date(2024, 2, 1)).collect()}
    assert tiers[2].lifetime_value == Decimal("-5.00") and tiers[2].customer_tier == "no_purchase"


def test_product_sales_count_lines_of_voided_and_unknown_orders(spark):
    prods = cleaning.clean_products(raw(spark, "shop_products", [{"id": 1, "price_cents": 1000, "cost_cents": 500}]))
    items = cleaning.clean_order_items(raw(spark, "shop_order_items", [
        {"id": 1, "order_id": 404, "product_id": 1, "quantity": 1, "unit_price_cents": 1000, "discount_cents": 0},
        {"id": 2, "order_id": None, "product_id": 1, "quantity": 2, "unit_price_cents": 1000, "discount_cents": 0}]))
    r = products.product_sales_summary(prods, items).collect()[0]
    assert (r.times_ordered, r.total_units_sold, r.total_revenue) == (1, 3, Decimal("30.00"))
