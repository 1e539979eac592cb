"""Streaming jobs over a folder of landed tables.

Each job streams the named table of ``root`` (a file or a folder of part files), runs until everything
available is processed, restarts once from its checkpoint (which must change nothing), and returns the
result.  State lives in ``state``, a shared folder that later runs continue from; without one, each run
starts anew below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_engine.schemas import schema_of
from retail_engine.session import job, scratch_dir
from retail_engine.streaming.event_reports import FUNNEL_DDL, HOUR_DDL
from retail_engine.streaming.pipelines import DedupedEvents, stream_deduped_events, stream_event_pages as _pages
from retail_engine.streaming.revenue import stream_daily_revenue as _daily_revenue

CLEAN_STREAM_COLUMNS = [
    "event_id", "event_type", "customer_id", "occurred_at", "event_month", "campaign_id", "revenue",
    "event_category", "_fetched_at", "_batch_id",
]
FUNNEL_COLUMNS = [
    "campaign_id", "event_month", "total_events", "unique_customers", "page_views", "add_to_carts",
    "checkouts_started", "purchases", "api_revenue",
]


def _source(root: str, table: str) -> str:
    """The table's path as a pattern: a stream then reads a single file as well as a folder of part files."""
    return f"{root}/{table}.parque[t]"


@job
def stream_event_pages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream feed pages into the raw event table, resuming from the checkpoint after a stop."""
    work = state or scratch_dir(spark, "stream-pages")
    for _ in range(2):
        _pages(spark, _source(root, "feed_pages"), f"{work}/marketing_events", f"{work}/checkpoint")
    return spark.read.schema(schema_of("marketing_events")).parquet(f"{work}/marketing_events")


def _events(spark: SparkSession, root: str, state: str | None) -> DedupedEvents:
    """The deduplicated events after streaming everything that has landed."""
    work = state or scratch_dir(spark, "stream-events")
    for _ in range(2):
        table = stream_deduped_events(spark, _source(root, "marketing_events"), f"{work}/events", f"{work}/checkpoint")
    return table


@job
def stream_clean_marketing_events(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream raw events into the deduplicated event table (latest delivery wins)."""
    return _events(spark, root, state).read_clean().select(*CLEAN_STREAM_COLUMNS)


@job
def stream_campaign_funnel(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream raw events into campaign funnel counts per campaign and month."""
    return _events(spark, root, state).report("campaign_funnel", FUNNEL_DDL).select(*FUNNEL_COLUMNS)


@job
def stream_hourly_event_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream raw events into event counts per hour of occurrence and category."""
    return _events(spark, root, state).report("hourly_events", HOUR_DDL)


@job
def stream_daily_revenue(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream orders and payments into the daily revenue KPIs, which are current after every batch."""
    work = state or scratch_dir(spark, "stream-revenue")
    for _ in range(2):
        table = _daily_revenue(spark, _source(root, "shop_orders"), _source(root, "shop_payments"), f"{work}/days", f"{work}/checkpoint")
    return table.read()
