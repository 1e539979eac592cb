"""Every job with reference SQL returns exactly the rows the SQL states, at several scales."""

from __future__ import annotations

import pytest

from retail_engine import jobs
from retail_engine.reference_sql import reference_sql
from retail_engine.streaming import jobs as stream_jobs
from tests.compare import compare, duck

JOBS = {
    "clean_customers": jobs.clean_customers,
    "clean_orders": jobs.clean_orders,
    "clean_order_items": jobs.clean_order_items,
    "clean_payments": jobs.clean_payments,
    "clean_products": jobs.clean_products,
    "clean_reviews": jobs.clean_reviews,
    "clean_sessions": jobs.clean_sessions,
    "clean_marketing_events": jobs.clean_marketing_events,
    "convert_cents": jobs.convert_cents,
    "add_surrogate_key": jobs.order_item_keys,
    "read_raw_table": jobs.read_raw_orders,
    "load_seed_tables": jobs.load_seed_tables,
    "order_payment_summary": jobs.order_payment_summary,
    "enrich_orders": jobs.enrich_orders,
    "payment_rollups": jobs.payment_rollups,
    "customer_order_history": jobs.customer_order_history,
    "dim_products": jobs.dim_products,
    "primary_payment": jobs.primary_payment,
    "order_sequence": jobs.order_sequence,
    "customer_value_tiers": jobs.customer_value_tiers,
    "product_sales_summary": jobs.product_sales_summary,
    "top_products": jobs.top_products,
    "ltv_quartiles": jobs.ltv_quartiles,
    "daily_revenue_kpis": jobs.daily_revenue_kpis,
    "cohort_retention": jobs.cohort_retention,
    "campaign_funnel": jobs.campaign_funnel,
    "channel_conversion": jobs.channel_conversion,
    "utm_campaign_conversion": jobs.utm_campaign_conversion,
    "revenue_by_region_month": jobs.revenue_by_region_month,
    "restate_daily_revenue": jobs.restate_daily_revenue,
    "tax_by_country_month": jobs.tax_by_country_month,
    "attribute_revenue_to_campaigns": jobs.attribute_revenue_to_campaigns,
    "match_orders_to_customer_history": jobs.match_orders_to_customer_history,
    "link_customer_accounts": jobs.link_customer_accounts,
    "products_bought_together": jobs.products_bought_together,
    "find_abandoned_checkouts": jobs.find_abandoned_checkouts,
    "payment_retry_outcomes": jobs.payment_retry_outcomes,
    "review_sentiment_by_category": jobs.review_sentiment_by_category,
    "check_unique": jobs.check_unique,
    "check_not_null": jobs.check_not_null,
    "check_accepted_values": jobs.check_accepted_values,
    "check_relationship": jobs.check_relationship,
    "check_customer_lifespan": jobs.check_customer_lifespan,
    "check_delivered_paid": jobs.check_delivered_paid,
    "check_one_first_order": jobs.check_one_first_order,
    "check_order_total": jobs.check_order_total,
    "check_overpayment": jobs.check_overpayment,
    "check_net_revenue": jobs.check_net_revenue,
    "check_ratings": jobs.check_ratings,
    "check_source_freshness": jobs.check_source_freshness,
    "explode_event_pages": jobs.explode_event_pages,
    "flatten_events": jobs.flatten_events,
    "append_events": jobs.append_events,
    "events_since_watermark": jobs.events_since_watermark,
    "advance_watermark": jobs.advance_watermark,
    "ingest_event_pages": jobs.ingest_event_pages,
    "page_duplicates": jobs.page_duplicates,
    "dedupe_event_batches": jobs.dedupe_event_batches,
    "stream_event_pages": stream_jobs.stream_event_pages,
    "stream_clean_marketing_events": stream_jobs.stream_clean_marketing_events,
    "stream_campaign_funnel": stream_jobs.stream_campaign_funnel,
    "stream_daily_revenue": stream_jobs.stream_daily_revenue,
    "stream_hourly_event_counts": stream_jobs.stream_hourly_event_counts,
    "replay_customer_history": jobs.replay_customer_history,
    "snapshot_customer_status": jobs.snapshot_customer_status,
    "load_fact_orders_incremental": jobs.load_fact_orders_incremental,
    "replay_incremental_fact_loads": jobs.replay_incremental_fact_loads,
    "repair_order_fact": jobs.repair_order_fact,
}

JSON_COLUMNS = ("properties",)
SQL = reference_sql()


def test_every_reference_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf001", "odd", "sf01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    con = duck(root)
    compare(JOBS[name](spark, root), con, SQL[name], json_columns=JSON_COLUMNS)
