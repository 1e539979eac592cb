"""Queries without a fixed statement: approximate ones within their bounds of the exact answer,
and marts checked for grain and for reconciling with each other."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_engine import jobs
from retail_engine.plans.build import MARTS, ShopModel, build_marts
from retail_engine.plans.together import TablesTogether


@pytest.fixture(scope="module")
def model(spark, sf01):
    return ShopModel(spark, sf01)


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_daily_visitors_within_five_percent_and_exact_when_small(spark, sf01, model):
    est = {r.event_date: r for r in jobs.approx_daily_unique_visitors(spark, sf01).collect()}
    ev = model.marketing_events.where(F.col("occurred_at").isNotNull())
    visitor = F.coalesce(F.col("customer_id").cast("string"), F.concat(F.lit("anon:"), F.col("anonymous_id")))
    exact = {r.d: r for r in ev.groupBy(F.to_date("occurred_at").alias("d")).agg(
        F.count_distinct(visitor).alias("v"), F.count_distinct("customer_id").alias("k"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(est) == set(exact)
    good = sum(_within(est[d].visitors, exact[d].v, 0.05) and _within(est[d].known_customers, exact[d].k, 0.05)
               for d in exact)
    assert good >= 0.95 * len(exact)
    for d, e in exact.items():
        assert est[d].events == e.n
        if e.v < 100:
            assert est[d].visitors == e.v
        if e.k < 100:
            assert est[d].known_customers == e.k


def test_campaign_reach_within_bounds(spark, sf01, model):
    est = {r.campaign_id: r for r in jobs.approx_campaign_reach(spark, sf01).collect()}
    exact = {r.campaign_id: r for r in model.marketing_events.where(F.col("campaign_id").isNotNull())
             .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"),
                                         F.count_distinct("session_id").alias("s")).collect()}
    assert set(est) == set(exact)
    for k, e in exact.items():
        assert est[k].events == e.n
        assert _within(est[k].reached_customers, e.c, 0.05) and _within(est[k].reached_sessions, e.s, 0.05)


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = q * n
    tol = max(1, 0.01 * n)
    return v in values and (lo - tol <= target <= hi + tol)


def test_order_total_quantiles_within_one_percent_of_rank(spark, sf01, model):
    est = jobs.approx_order_total_quantiles(spark, sf01).collect()
    done = model.sequence.where(F.col("is_completed_order") & F.col("order_date").isNotNull()
                                & F.col("order_total").isNotNull())
    by_month = {}
    for r in done.select(F.trunc("order_date", "month").alias("m"), "order_total").collect():
        by_month.setdefault(r.m, []).append(r.order_total)
    assert {r.order_month for r in est} == set(by_month)
    for r in est:
        vals = by_month[r.order_month]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_ltv_cutoffs_within_one_percent_of_rank(spark, sf01, model):
    r = jobs.approx_ltv_quartile_cutoffs(spark, sf01).collect()[0]
    values = [x.v for x in model.sequence.groupBy("customer_id").agg(F.sum("net_revenue").alias("v")).collect()]
    assert r.customers == len(values)
    assert r.q1_cutoff <= r.q2_cutoff <= r.q3_cutoff
    for q, v in ((0.25, r.q1_cutoff), (0.5, r.q2_cutoff), (0.75, r.q3_cutoff)):
        assert _rank_ok(values, v, q)


def test_fact_keeps_one_row_per_history_row(model):
    assert model.fact.count() == model.history.count()
    ids = Counter(r.order_id for r in model.fact.select("order_id").collect())
    hist = Counter(r.order_id for r in model.history.select("order_id").collect())
    assert ids == hist


def test_daily_revenue_reconciles_with_completed_fact(model):
    fact_total = model.fact.where(F.col("is_completed_order") & F.col("order_date").isNotNull()).agg(
        F.sum("net_revenue")).first()[0]
    daily_total = model.daily_revenue.agg(F.sum("net_revenue")).first()[0]
    assert daily_total == fact_total
    assert model.daily_revenue.where(F.col("total_refunds") != 0).count() == 0


def test_dimensions_have_declared_grain(model, sf01, spark):
    ids = [r.customer_id for r in model.dim_customers.select("customer_id").collect()]
    assert len(ids) == len(set(ids)) == model.customers.select("customer_id").distinct().count() < model.customers.count()
    assert model.dim_products.count() == model.products.count()
    funnel_rows = model.channel_funnel.count()
    assert funnel_rows >= model.sessions.select("channel").distinct().count()


def test_reports_from_orders_equal_those_from_the_fact(spark, sf01, model):
    for job, from_fact in ((jobs.daily_revenue, model.daily_revenue), (jobs.channel_funnel, model.channel_funnel)):
        assert Counter(map(tuple, job(spark, sf01).collect())) == Counter(map(tuple, from_fact.collect()))


def test_reports_are_sorted(spark, sf01, model):
    cohorts = [(r.cohort_month, r.months_since_first_order) for r in jobs.cohort_retention(spark, sf01).collect()]
    assert cohorts == sorted(cohorts)
    for report, value in ((model.ltv_distribution, "total_ltv"), (jobs.channel_funnel(spark, sf01), "total_revenue")):
        values = [r[value] for r in report.collect()]
        assert values == sorted(values, reverse=True)


def test_value_distribution_shares_sum_to_positive_total(model):
    rows = model.ltv_distribution.collect()
    assert sum(r.customer_count for r in rows) == model.dim_customers.count()
    positive = model.dim_customers.where(F.col("lifetime_value") > 0).agg(F.sum("lifetime_value")).first()[0]
    total_ltv = sum(r.total_ltv for r in rows)
    assert total_ltv == model.dim_customers.agg(F.sum("lifetime_value")).first()[0]
    share = sum(r.pct_of_total_revenue for r in rows if r.pct_of_total_revenue is not None)
    assert abs(share - Decimal(100) * total_ltv / positive) <= Decimal("0.01") * len(rows)


def test_quality_report_has_every_check(spark, sf001):
    report = jobs.run_quality_checks(spark, sf001).collect()
    assert len(report) == 113
    assert {r.status for r in report} <= {"pass", "fail"}
    assert all((r.failures > 0) == (r.status == "fail") for r in report)


def test_build_marts_counts_every_relation(spark, sf001, tmp_path):
    counts = {r.table_name: r.row_count for r in build_marts(spark, sf001, str(tmp_path)).collect()}
    assert len(counts) == 19
    m = ShopModel(spark, sf001)
    assert counts["fact_orders"] == m.fact.count() and counts["clean_orders"] == m.orders.count()
    tables = TablesTogether(spark, str(tmp_path))
    assert all(counts[name] == tables.read(name).count() for name in MARTS)
    # what the writes counted is what the quality report finds in a scan of its own
    report = {r.test_name: (r.failures, r.status) for r in jobs.run_quality_checks(spark, sf001).collect()}
    written = {r.test_name: (r.failures, r.status) for r in tables.read("row_checks").collect()}
    assert len(written) == 31 and written == {name: report[name] for name in written}
