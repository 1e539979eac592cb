"""Incremental loads, schema alignment, customer history and their day-by-day replays.

All customers and orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_engine.operators import cleaning, orders
from retail_engine.plans import history, incremental
from tests.rows import raw


def _fact(spark, rows):
    return spark.createDataFrame(
        [(oid, 1, d, "delivered", Decimal("1.00"), d.replace(day=1) if d else None) for oid, d in rows],
        "order_id bigint, customer_id bigint, order_date date, order_status string, net_revenue decimal(18,2), "
        "order_month date",
    )


def test_incremental_takes_only_orders_after_the_stored_maximum(spark):
    table = tempfile.mkdtemp(prefix="fact-") + "/fact"
    first = _fact(spark, [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 10))])
    incremental.load_fact_orders_incremental(spark, table, first, "2024-03-10 00:00:00")
    fresh = _fact(spark, [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 10)), (3, dt.date(2024, 3, 9)),
                          (4, dt.date(2024, 3, 10)), (5, dt.date(2024, 3, 11))])
    out = incremental.load_fact_orders_incremental(spark, table, fresh, "2024-03-12 00:00:00")
    got = {r.order_id: r.loaded_at for r in out.collect()}
    assert set(got) == {1, 2, 5}
    assert got[5] == dt.datetime(2024, 3, 12) and got[1] == dt.datetime(2024, 3, 10)
    again = incremental.load_fact_orders_incremental(spark, table, fresh, "2024-03-13 00:00:00")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_incremental_asks_only_for_orders_after_the_stored_maximum(spark, tmp_path):
    full = _fact(spark, [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 5)), (3, dt.date(2024, 3, 9))])
    asked = []

    def fresh(until):
        def dated(after):
            asked.append(after)
            return full.where(F.col("order_date") <= F.lit(until)).where(F.lit(after is None) | (F.col("order_date") > F.lit(after)))
        return dated

    for until in (dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 31)):
        out = incremental.load_fact_orders_incremental(spark, str(tmp_path / "fact"), fresh(until), until.isoformat())
    assert asked == [None, dt.date(2024, 3, 5), dt.date(2024, 3, 5)]
    assert {r.order_id: r.loaded_at.day for r in out.collect()} == {1: 5, 2: 5, 3: 31}


def test_incremental_replaces_stored_rows_of_a_redated_order(spark):
    table = tempfile.mkdtemp(prefix="fact-") + "/fact"
    incremental.load_fact_orders_incremental(spark, table, _fact(spark, [(1, dt.date(2024, 3, 1))]), "2024-03-02")
    out = incremental.load_fact_orders_incremental(
        spark, table, _fact(spark, [(1, dt.date(2024, 3, 5)), (1, dt.date(2024, 3, 6))]), "2024-03-07")
    assert sorted(r.order_date for r in out.collect()) == [dt.date(2024, 3, 5), dt.date(2024, 3, 6)]


def test_sync_schema_adds_drops_and_casts(spark):
    stored = spark.createDataFrame([(1, "2024-01-01", "x")], "order_id bigint, order_date string, old string")
    incoming = spark.createDataFrame([(2, dt.date(2024, 1, 2), "c")], "order_id bigint, order_date date, coupon string")
    out = incremental.sync_and_append(stored, incoming)
    assert out.columns == ["order_id", "order_date", "coupon"]
    assert dict(out.dtypes)["order_date"] == "date"
    assert sorted((r.order_id, r.order_date, r.coupon) for r in out.collect()) == [
        (1, dt.date(2024, 1, 1), None), (2, dt.date(2024, 1, 2), "c")]


def _customers(spark, rows):
    return cleaning.clean_customers(raw(spark, "shop_customers", rows))


def test_snapshot_versions_on_tracked_columns_only(spark):
    t1 = dt.datetime(2024, 1, 1)
    base = [{"id": 1, "city": "a", "first_name": "x", "last_name": "y", "account_status": "active", "_loaded_at": t1},
            {"id": 2, "city": "b", "first_name": "x", "last_name": "y", "_loaded_at": t1},
            {"id": 3, "city": "c", "_loaded_at": t1}]
    h1 = history.snapshot_customers(history.empty_history(spark), _customers(spark, base), "2024-01-02 00:00:00")
    t2 = dt.datetime(2024, 1, 5)
    later = base + [{"id": 1, "city": "z", "first_name": "x", "last_name": "y", "account_status": "active",
                     "_loaded_at": t2},
                    {"id": 2, "city": "b", "first_name": "renamed", "last_name": "y", "_loaded_at": t2}]
    current = _customers(spark, later).where(F.col("customer_id") != 3)
    h2 = history.snapshot_customers(h1, current, "2024-01-06 00:00:00").collect()
    by_id = {}
    for r in h2:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[1]) == 2 and len(by_id[2]) == 1 and len(by_id[3]) == 1
    closed = [r for r in by_id[1] if r.valid_to is not None][0]
    opened = [r for r in by_id[1] if r.valid_to is None][0]
    assert closed.valid_to == dt.datetime(2024, 1, 6) and opened.city == "Z"
    assert by_id[2][0].full_name == "x y" and by_id[3][0].valid_to is None


def _daily_customer_rows():
    # Made-up customer landings over five days, with repeats and NULL-to-NULL "changes".
    rows = []
    days = [dt.datetime(2024, 1, d, h) for d in (1, 2, 4, 7, 8) for h in (3, 15)]
    for i, stamp in enumerate(days):
        for cid in (1, 2, 3):
            if (i + cid) % 3 == 0:
                continue
            city = None if (i + cid) % 4 == 0 else f"c{(i * cid) % 3}"
            rows.append({"id": cid, "city": city, "email": f"e{cid}", "first_name": f"n{i}", "last_name": "l",
                         "account_status": "active" if i % 5 else "churned", "_loaded_at": stamp})
    return rows


def test_replay_customer_history_matches_daily_snapshots(spark):
    customers = _customers(spark, _daily_customer_rows()).cache()
    days = sorted({r._loaded_at.date() for r in customers.select("_loaded_at").collect()})
    h = history.empty_history(spark)
    for d in days:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        seen = customers.where(F.col("_loaded_at") < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
        h = spark.createDataFrame(history.snapshot_customers(h, seen, end).collect(), h.schema)
    want = sorted(tuple(r) for r in h.collect())
    got = sorted(tuple(r) for r in history.replay_customer_history(customers).collect())
    assert got == want


def _daily_order_rows():
    # Made-up order landings: late arrivals, status changes and repeated rows over six days.
    spec = [
        (1, "2024-01-01", "placed", 1), (2, "2024-01-03", "delivered", 1), (3, "2024-01-02", "pending", 2),
        (1, "2024-01-01", "delivered", 2), (4, "2024-01-05", "delivered", 3), (5, "2024-01-04", "placed", 3),
        (6, "2024-01-06", "cancelled", 4), (4, "2024-01-07", "shipped", 4), (7, None, "placed", 4),
        (8, "2024-01-08", "delivered", 6), (8, "2024-01-08", "delivered", 6), (9, "2024-01-02", "placed", 6),
    ]
    return [{"id": oid, "customer_id": oid % 3, "order_date": d, "status": s, "total_cents": 1000,
             "_loaded_at": dt.datetime(2024, 1, day, 12)} for oid, d, s, day in spec]


def _daily_payment_rows():
    spec = [(1, 1, "success", 1), (2, 2, "success", 2), (3, 4, "success", 3), (4, 4, "refunded", 5),
            (5, 8, "success", 6), (6, 2, "refunded", 6)]
    return [{"id": pid, "order_id": oid, "status": s, "amount_cents": 400,
             "_loaded_at": dt.datetime(2024, 1, day, 13)} for pid, oid, s, day in spec]


def test_replay_incremental_fact_loads_matches_daily_runs(spark):
    o = cleaning.clean_orders(raw(spark, "shop_orders", _daily_order_rows())).cache()
    p = cleaning.clean_payments(raw(spark, "shop_payments", _daily_payment_rows())).cache()
    table = tempfile.mkdtemp(prefix="replay-") + "/fact"
    days = sorted({r._loaded_at.date() for r in o.select("_loaded_at").collect()})
    stored = None
    for d in days:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        cut = F.col("_loaded_at") < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        seq = orders.order_sequence_rows(o.where(cut), p.where(cut)).select(
            "order_id", "customer_id", "order_date", "order_status", "net_revenue",
            F.trunc("order_date", "month").alias("order_month"))
        stored = incremental.load_fact_orders_incremental(spark, table, seq, end.strftime("%Y-%m-%d %H:%M:%S"))
    want = sorted(tuple(r) for r in stored.select(*incremental.FACT_LOAD_COLUMNS).collect())
    got = sorted(tuple(r) for r in incremental.replay_incremental_fact_loads(o, p).collect())
    assert got == want


def test_publish_replaces_every_partition(spark):
    from retail_engine.plans.build import publish_marts

    out = tempfile.mkdtemp(prefix="marts-")
    old = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 2, 1))], "order_id bigint, order_month date")
    publish_marts({"fact_orders": old}, out)
    new = spark.createDataFrame([(3, dt.date(2024, 2, 1))], "order_id bigint, order_month date")
    tables, rows = publish_marts({"fact_orders": new}, out)
    assert [r.order_id for r in tables.read("fact_orders").collect()] == [3] and rows == {"fact_orders": 1}


def test_a_failed_publish_changes_no_mart(spark, tmp_path):
    from retail_engine.plans.build import publish_marts
    from retail_engine.plans.together import TablesTogether

    odd_ids = {"a": [("odd", "id", F.col("id") % 2 == 1), ("large", "id", F.col("id") > 9)]}
    tables, _ = publish_marts({"a": spark.range(5), "b": spark.range(5)}, str(tmp_path), odd_ids)
    assert sorted(map(tuple, tables.read("row_checks").collect())) == [("large", "a", "id", 0, "pass"), ("odd", "a", "id", 2, "fail")]
    broken = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_marts({"a": spark.range(7), "b": broken}, str(tmp_path), odd_ids)
    after = TablesTogether(spark, str(tmp_path))
    assert (after.read("a").count(), after.read("b").count(), after.read("row_checks").count()) == (5, 5, 2)
