"""Plan properties that matter at scale: no Python evaluation, pushdown and pruning at the scan."""

from __future__ import annotations

import pytest

from retail_engine import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "clean_customers", "clean_marketing_events", "order_payment_summary", "primary_payment", "daily_revenue_kpis",
    "cohort_retention", "campaign_funnel", "channel_conversion", "check_relationship", "flatten_events",
    "page_duplicates", "dedupe_event_batches", "replay_customer_history", "replay_incremental_fact_loads",
])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.utm_campaign_conversion(spark, sf001))
    assert "ReadSchema: struct<session_start:string,session_end:string,utm_source:string" in plan
    assert "landing_page" not in plan.split("ReadSchema")[1].split(">")[0]


def test_watermark_filter_keeps_other_tables_unread(spark, sf001):
    plan = _plan(jobs.events_since_watermark(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_name), EqualTo(source_name,marketing_events)]" in plan


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _unpartitioned_windows_over_raw_rows(plan) -> list[str]:
    """Windows without a partition key whose input is not aggregated first."""
    bad = []

    def aggregated_below(node) -> bool:
        name = node.nodeName()
        if "Aggregate" in name:
            return True
        if name.startswith("Scan") or "Scan" in name or name in ("LocalTableScan", "ExistingRDD"):
            return False
        return any(aggregated_below(c) for c in _children(node))

    def walk(node):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            if not aggregated_below(node):
                bad.append(node.toString())
        for c in _children(node):
            walk(c)

    walk(plan)
    return bad


@pytest.mark.parametrize("name", [
    "daily_revenue_kpis", "daily_revenue", "ltv_quartiles", "customer_value_tiers", "replay_incremental_fact_loads",
    "top_products",
])
def test_global_windows_run_over_aggregated_rows_only(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan()
    assert _unpartitioned_windows_over_raw_rows(plan) == []


def test_split_sequence_has_no_global_window_over_orders(spark, sf001):
    from retail_engine.operators import orders
    from retail_engine.plans.build import ShopModel

    m = ShopModel(spark, sf001)
    df = orders.order_sequence_rows(m.orders, m.payments)
    assert _unpartitioned_windows_over_raw_rows(df._jdf.queryExecution().sparkPlan()) == []


def test_checker_flags_a_global_window_over_raw_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = jobs.clean_orders(spark, sf001)
    df = raw.select("order_id", F.row_number().over(Window.orderBy("order_id")).alias("n"))
    assert len(_unpartitioned_windows_over_raw_rows(df._jdf.queryExecution().sparkPlan())) == 1
