"""Feed landing, watermark state, and stream restarts without loss or repeats.

All feed pages and events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_engine.operators import events as event_ops
from retail_engine.plans import ingest
from retail_engine.plans.together import TablesTogether
from retail_engine.schemas import schema_of
from retail_engine.streaming.pipelines import DedupedEvents, stream_deduped_events, stream_event_pages
from tests.rows import raw


def _page(run, page, events, landed):
    data = [
        {"event_id": e, "event_type": "page_view", "customer_id": None, "anonymous_id": "a", "session_id": "s",
         "occurred_at": t, "properties": p}
        for e, t, p in events
    ]
    meta = {"total": 0, "page": page, "limit": 100, "next_cursor": None, "has_more": False}
    return (run, landed, data, meta)


def _pages(spark, pages):
    return spark.createDataFrame(pages, schema_of("feed_pages"))


PROPS = json.dumps({"page_url": "/p", "product_id": 7, "campaign_id": "c", "revenue_cents": None, "device": "m"})


def test_page_duplicates_count_within_pages_only(spark):
    t = dt.datetime(2024, 5, 1)
    pages = _pages(spark, [
        _page("r", 0, [("a", "", None), ("a", "", None), ("b", "", None)], t),
        _page("r", 1, [("b", "", None)], t),
    ])
    out = {r.page: (r.events, r.duplicates) for r in event_ops.page_duplicates(pages).collect()}
    assert out == {0: (3, 1), 1: (1, 0)}


def test_watermark_window_and_advance(spark):
    state = spark.createDataFrame(
        [("src", dt.datetime(2024, 1, 10), "3", 200, dt.datetime(2024, 1, 10)),
         ("other", None, None, 5, dt.datetime(2024, 1, 1))], schema_of("api_watermarks"))
    events = raw(spark, "marketing_events", [
        {"event_id": str(i), "occurred_at": ts} for i, ts in enumerate(
            ["2024-01-09T23:59:59Z", "2024-01-10T00:00:00Z", "2024-01-11 08:00:00", "2024-01-12T00:00:00Z", "bad"])
    ], stamp_col=None)
    window = ingest.events_since_watermark(events, state, "src", "2024-01-12 00:00:00")
    assert sorted(r.event_id for r in window.collect()) == ["1", "2"]
    fresh = ingest.events_since_watermark(events, state, "never", "2024-01-12 00:00:00")
    assert fresh.count() == 3
    batch = window.unionByName(window.limit(1))
    for _ in range(47):
        batch = batch.unionByName(window.limit(1))
    new_state = {r.source_name: r for r in
                 ingest.advance_watermark(state, batch, "src", "2024-01-12 00:00:00", "9", "2024-01-12 00:01:00")
                 .collect()}
    assert new_state["src"].records_fetched == 250 and new_state["src"].last_cursor == "9"
    assert new_state["other"].records_fetched == 5
    added = ingest.advance_watermark(state, batch.limit(0), "new", "2024-01-12 00:00:00", None, "2024-01-12")
    assert {r.source_name: r.records_fetched for r in added.collect()}["new"] == 0


def test_failed_load_leaves_state_untouched(spark):
    t = dt.datetime(2024, 5, 1)
    pages = _pages(spark, [_page("r1", 0, [("e1", "2024-04-01T00:00:00Z", PROPS)], t)])
    state = spark.createDataFrame([], schema_of("api_watermarks"))
    blocker = tempfile.mkdtemp(prefix="ingest-") + "/not-a-folder"
    with open(blocker, "w") as fh:
        fh.write("a file where the table folder should be")
    with pytest.raises(Exception):
        ingest.ingest_event_pages(pages, state, "r1", "marketing_events", t, "B1", blocker + "/events")
    events_path = tempfile.mkdtemp(prefix="ingest-") + "/events"
    appended, new_state = ingest.ingest_event_pages(pages, state, "r1", "marketing_events", t, "B1", events_path)
    assert appended.count() == 1 and new_state.first().records_fetched == 1
    again, retried = ingest.ingest_event_pages(pages, state, "r1", "marketing_events", t, "B1", events_path)
    assert again.count() == 1 and retried.first().records_fetched == 1 and spark.read.parquet(events_path).count() == 2
    empty_path = tempfile.mkdtemp(prefix="ingest-") + "/events"
    none, _ = ingest.ingest_event_pages(pages, state, "r1", "marketing_events", dt.datetime(2023, 6, 1), "B2",
                                        empty_path)
    assert none.count() == 0 and not os.path.exists(empty_path)


def test_page_stream_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-pages-")
    src, out, ckpt = f"{work}/pages", f"{work}/events", f"{work}/ckpt"
    t = dt.datetime(2024, 5, 1)
    _pages(spark, [_page("r1", 0, [("e1", "2024-04-01T00:00:00Z", PROPS), ("e1", "2024-04-01T00:00:00Z", PROPS)], t)]
           ).write.parquet(f"{src}/part1")
    stream_event_pages(spark, f"{src}/*", out, ckpt)
    _pages(spark, [_page("r2", 0, [("e2", "2024-04-02T00:00:00Z", None)], t)]).write.parquet(f"{src}/part2")
    stream_event_pages(spark, f"{src}/*", out, ckpt)
    stream_event_pages(spark, f"{src}/*", out, ckpt)
    got = sorted((r.event_id, r._batch_id) for r in spark.read.parquet(out).collect())
    assert got == [("e1", "r1"), ("e1", "r1"), ("e2", "r2")]


def test_deduped_event_stream_lets_a_late_redelivery_win(spark):
    work = tempfile.mkdtemp(prefix="stream-events-")
    src, table, ckpt = f"{work}/raw", f"{work}/table", f"{work}/ckpt"
    first = raw(spark, "marketing_events", [
        {"event_id": "e1", "event_type": "page_view", "occurred_at": "2024-01-01T00:00:00Z",
         "_fetched_at": dt.datetime(2024, 1, 2), "_batch_id": "b1", "campaign_id": "old"},
        {"event_id": "e2", "event_type": "search", "occurred_at": "2024-01-01T00:00:00Z",
         "_fetched_at": dt.datetime(2024, 1, 2), "_batch_id": "b1"}], stamp_col=None)
    first.write.parquet(f"{src}/p1")
    stream_deduped_events(spark, f"{src}/*", table, ckpt)
    late = raw(spark, "marketing_events", [
        {"event_id": "e1", "event_type": "page_view", "occurred_at": "2024-01-01T00:00:00Z",
         "_fetched_at": dt.datetime(2024, 3, 1), "_batch_id": "b0", "campaign_id": "new"}], stamp_col=None)
    late.write.parquet(f"{src}/p2")
    stream_deduped_events(spark, f"{src}/*", table, ckpt)
    stream_deduped_events(spark, f"{src}/*", table, ckpt)
    out = {r.event_id: r.campaign_id for r in DedupedEvents(spark, table).read_clean().collect()}
    assert out == {"e1": "new", "e2": None}


def _ev(eid, kind, campaign, customer, occurred, fetched, batch, cents=None):
    return {"event_id": eid, "event_type": kind, "campaign_id": campaign, "customer_id": customer,
            "occurred_at": occurred, "_fetched_at": fetched, "_batch_id": batch, "revenue_cents": cents,
            "anonymous_id": "a"}


def test_stream_aggregates_follow_redeliveries_across_batches(spark):
    from retail_engine.operators import cleaning, reports
    from retail_engine.streaming import jobs as sj

    d1, d2, d3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    batches = [
        [_ev("e1", "page_view", "c1", 1, "2024-01-05T10:00:00Z", d1, "b1"),
         _ev("e2", "purchase", "c1", 2, "2024-01-05T11:00:00Z", d1, "b1", 500),
         _ev("e3", "add_to_cart", "c2", 1, "2024-02-05T10:00:00Z", d1, "b1"),
         _ev("e4", "page_view", None, 3, "2024-01-05T10:30:00Z", d1, "b1"),
         _ev("e5", "search", "c1", None, "2024-01-06T10:00:00Z", d1, "b1")],
        [_ev("e1", "page_view", "c2", 1, "2024-02-05T12:00:00Z", d2, "b2"),
         _ev("e2", "purchase", "c1", 4, "2024-01-05T11:00:00Z", d2, "b2", 700),
         _ev("e6", "checkout_started", "c1", 2, "2024-01-07T10:00:00Z", d2, "b2")],
        [_ev("e1", "page_view", "c1", 1, "2024-01-05T10:00:00Z", d3, "b3"),
         _ev("e3", "add_to_cart", "c2", 1, "2024-02-05T10:00:00Z", d3, "b3"),
         _ev("e6", "checkout_started", "c1", 2, "2024-01-07T10:00:00Z", d1, "b0")],
    ]
    work = tempfile.mkdtemp(prefix="stream-agg-")
    landed = []
    for i, rows in enumerate(batches):
        landed += rows
        # new part files of a table stored as a folder; each run continues from the state of the one before
        raw(spark, "marketing_events", rows, stamp_col=None).write.mode("append").parquet(f"{work}/marketing_events.parquet")
        clean = cleaning.clean_marketing_events(raw(spark, "marketing_events", landed, stamp_col=None))
        want_f = sorted(map(tuple, reports.campaign_funnel(clean, with_rates=False).select(*sj.FUNNEL_COLUMNS)
                            .collect()), key=repr)
        got_f = sorted(map(tuple, sj.stream_campaign_funnel(spark, work, state=f"{work}/state").collect()), key=repr)
        assert got_f == want_f, i
        want_h = sorted(map(tuple, clean.groupBy(F.date_trunc("hour", "occurred_at").alias("hour"), "event_category").agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("customer_type") == "known", 1)).alias("known_customer_events"),
            F.sum("revenue").alias("revenue")).collect()), key=repr)
        got_h = sorted(map(tuple, sj.stream_hourly_event_counts(spark, work, state=f"{work}/state").collect()), key=repr)
        assert got_h == want_h, i


def test_event_merge_survives_stops(spark):
    """A stop before the commit loses nothing, and a replay after it changes nothing."""
    path = tempfile.mkdtemp(prefix="stream-stop-") + "/events"
    day = dt.datetime(2024, 2, 1)
    first, second = (raw(spark, "marketing_events", [_ev(e, "search", "c", 1, "2024-01-05T10:00:00Z", day, "b")], stamp_col=None)
                     for e in ("e1", "e2"))
    table = DedupedEvents(spark, path)
    table.merge(first, 0)
    first.write.parquet(f"{path}/run=000002/events")  # what a stopped write of the second batch left behind, without its marker
    assert [r.event_id for r in table.read().collect()] == ["e1"]
    for _ in range(2):
        table.merge(second, 1)
        assert sorted(r.event_id for r in table.read().collect()) == ["e1", "e2"]


def test_event_batches_are_added_and_now_and_then_written_as_one(spark, monkeypatch):
    monkeypatch.setattr("retail_engine.streaming.pipelines.MOST_PARTS", 2)
    path = tempfile.mkdtemp(prefix="stream-parts-") + "/events"
    table, parts = DedupedEvents(spark, path), []
    for number in range(4):
        day = dt.datetime(2024, 2, 1 + number)
        rows = [_ev(e, "search", f"c{number}", 1, "2024-01-05T10:00:00Z", day, "b") for e in ("e", f"e{number}")]
        table.merge(raw(spark, "marketing_events", rows, stamp_col=None), number)
        stored = TablesTogether(spark, path)
        parts.append((len(stored.parts["events"]), stored.read("events").count()))
        assert {r.event_id: r.campaign_id for r in table.read().collect()} == {**{f"e{i}": f"c{i}" for i in range(number + 1)}, "e": f"c{number}"}
    assert parts == [(1, 2), (2, 4), (1, 4), (2, 6)]
