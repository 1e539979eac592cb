"""Jobs that go on from stored tables: refreshes, feed landings and what a failed run leaves behind.

All feed pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_engine import jobs
from retail_engine.plans import history, incremental, refresh
from retail_engine.plans.build import ShopModel
from retail_engine.plans.catch_up import RUN_LOG_COLUMNS, catch_up_event_feed
from retail_engine.plans.together import TablesTogether

TIMES = ("2024-04-01 00:00:00", "2024-10-01 00:00:00", "2026-01-01 00:00:00")


def rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    tables = TablesTogether(spark, str(tmp_path)).commit(append={"a": spark.range(2)}, replace={"b": spark.range(5)})
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.commit(append={"a": spark.range(7)}, replace={"b": broken})
    after = TablesTogether(spark, str(tmp_path))
    assert (after.run, after.read("a").count(), after.read("b").count()) == (1, 2, 5)
    after = after.commit(append={"a": spark.range(7)}, replace={"b": after.read("b").limit(1)})
    assert (after.run, after.read("a").count(), after.read("b").count(), after.read("c")) == (2, 9, 1, None)
    assert TablesTogether(spark, str(tmp_path), before=2).read("a").count() == 2


def test_refresh_equals_single_loads_and_goes_on_after_a_restart(spark, sf001, tmp_path):
    state, alone = str(tmp_path / "state"), str(tmp_path / "alone")
    jobs.refresh_shop_tables(spark, sf001, state, TIMES[:2])
    report = {str(r.run_at): r for r in jobs.refresh_shop_tables(spark, sf001, state, [TIMES[2], "2026-01-02 00:00:00"]).collect()}
    assert len(report) == 4
    last = report["2026-01-02 00:00:00"]
    assert (last.loaded_orders, last.opened_versions, last.closed_versions) == (0, 0, 0)
    for run_at in TIMES:
        seen = ShopModel(spark, "", loaded_at=run_at, raw_overrides=refresh.landed_before(spark, sf001, run_at))
        fact = incremental.load_fact_orders_incremental(spark, f"{alone}/fact", seen.fact, run_at)
        versions = history.snapshot_customer_status(spark, f"{alone}/history", seen.customers, run_at)
        stored = fact.groupBy("order_id").agg(F.max("loaded_at").cast("string").alias("at"))
        assert report[run_at].stored_orders == stored.count()
        assert report[run_at].loaded_orders == stored.where(F.col("at") == run_at).count()
        assert report[run_at].open_versions == versions.where("valid_to is null").count()
    tables = TablesTogether(spark, state)
    columns = [c for c in fact.columns if c != "order_month"]
    assert rows(tables.read("fact_orders"), columns) == rows(fact, columns)
    assert rows(tables.read("customer_status"), versions.columns) == rows(versions, versions.columns)


def _page(run, number, minute, events):
    data = [{"event_id": e, "event_type": "purchase", "occurred_at": at, "properties": {"revenue_cents": 5, "campaign_id": "c"}} for e, at in events]
    return {"run_id": run, "landed_at": f"2024-05-0{run[-1]}T00:0{minute}:00.000123Z", "data": data, "meta": {"page": number, "limit": 100}}


def _land(folder, run, *pages):
    os.makedirs(folder / run)
    (folder / run / "pages.json").write_text("\n".join(json.dumps(_page(run, *p)) for p in pages))


def test_feed_goes_on_where_the_last_start_stopped(spark, tmp_path, monkeypatch):
    pages, store = tmp_path / "pages", str(tmp_path / "store")
    _land(pages, "r2", (0, 1, [("c", "2024-05-01T00:00:59Z"), ("b", "2024-05-01T12:00:00Z"), ("b", "2024-05-01T12:00:00Z")]), (1, 3, []))
    _land(pages, "r1", (0, 1, [("a", "2024-04-30T00:00:00Z"), ("late", "2022-12-31T00:00:00Z")]))
    log = jobs.catch_up_event_feed(spark, str(pages), store).orderBy("until").collect()
    assert [(r.run_id, r.pages, r.received, r.landed, r.repeated, r.revenue_cents, r.records_fetched) for r in log] == [
        ("r1", 1, 2, 1, 0, 5, 1), ("r2", 2, 3, 2, 1, 10, 3)]
    assert log[0].since == dt.datetime(2023, 1, 1) and log[1].since == log[0].until == dt.datetime(2024, 5, 1, 0, 1, 0, 123)

    _land(pages, "r3", (0, 1, [("d", "2024-05-02T12:00:00Z")]))
    _land(pages, "r4", (0, 1, []))
    with monkeypatch.context() as broken:
        broken.setattr("retail_engine.plans.together.write_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catch_up_event_feed(spark, str(pages), store)
    assert TablesTogether(spark, store).read("marketing_events").count() == 3
    tables = catch_up_event_feed(spark, str(pages), store)
    assert sorted(r.event_id for r in tables.read("marketing_events").collect()) == ["a", "b", "b", "d"]
    assert [(r.records_fetched, str(r.last_fetched_at)) for r in tables.read("api_watermarks").collect()] == [(4, "2024-05-04 00:01:00.000123")]
    assert catch_up_event_feed(spark, str(pages), store).run == tables.run == 4


def test_waiting_feed_runs_land_at_once_as_they_do_one_by_one(spark, tmp_path, monkeypatch):
    pages, single, store = tmp_path / "pages", str(tmp_path / "single"), str(tmp_path / "store")
    runs = {f"poll+%3A é{n}": [("x", f"2024-05-0{n - 1 or 1}T00:0{m}:30Z") for m in (0, 1, 2)] for n in range(1, 7)}
    for run, events in runs.items():
        _land(pages, run, (0, 1, events), (n := int(run[-1]), 2, events[:n % 3]))
        catch_up_event_feed(spark, str(pages), single)
    with monkeypatch.context() as broken:
        commit = TablesTogether.commit

        def fail_at_fifth(tables, append, **others):
            assert not append["run_log"].where("run_id like '%5'").count(), "made to fail"
            return commit(tables, append, **others)

        broken.setattr(TablesTogether, "commit", fail_at_fifth)
        with pytest.raises(AssertionError, match="made to fail"):
            catch_up_event_feed(spark, str(pages), store)
    stopped = TablesTogether(spark, store)
    assert (stopped.run, stopped.read("run_log").count()) == (4, 4)
    tables, alone = catch_up_event_feed(spark, str(pages), store), TablesTogether(spark, single)
    assert [len(t.parts["run_log"]) for t in (alone, stopped, tables)] == [6, 2, 3]
    for name in ("run_log", "marketing_events", "source_states", "api_watermarks"):
        assert rows(tables.read(name), alone.read(name).columns) == rows(alone.read(name), alone.read(name).columns)
    assert tables.read("run_log").where("landed > 0").count() > 3
    assert [r.last_cursor for r in tables.read("source_states").orderBy("last_fetched_at").collect()] == list("123456")
    at_once = catch_up_event_feed(spark, str(pages), str(tmp_path / "at_once"))
    assert (at_once.run, len(at_once.parts["run_log"])) == (6, 1)
    assert rows(at_once.read("run_log"), RUN_LOG_COLUMNS) == rows(alone.read("run_log"), RUN_LOG_COLUMNS)
