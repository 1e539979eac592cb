"""Feed ingestion: watermark windows, at-least-once landing of a poll run, state upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_engine.functions.columns import parse_iso_timestamp, utc_timestamp
from retail_engine.session import checkpoint_root
from retail_engine.sources.feed import append_events, as_raw_events, explode_event_pages, flatten_events

# Lower bound of a source that has never been loaded.
DEFAULT_SINCE = "2023-01-01 00:00:00"


def watermark_since(state: DataFrame, source: str) -> DataFrame:
    """One row holding the source's stored mark, or the default when absent or NULL."""
    mark = state.where(F.col("source_name") == source).agg(F.max("last_fetched_at").alias("_mark"))
    return mark.select(F.coalesce("_mark", utc_timestamp(DEFAULT_SINCE)).alias("_since"))


def events_between(events: DataFrame, since: Column, until: Column) -> DataFrame:
    """Rows whose ISO ``occurred_at`` lies in [``since``, ``until``); unreadable times drop out."""
    occurred = parse_iso_timestamp("occurred_at")
    return events.where((occurred >= since) & (occurred < until))


def events_since_watermark(events: DataFrame, state: DataFrame, source: str, until: dt.datetime | str) -> DataFrame:
    """Rows whose ISO ``occurred_at`` lies in [stored mark, ``until``).

    The mark is a scalar subquery over the state table; unreadable times drop out.
    """
    return events_between(events, watermark_since(state, source).scalar(), utc_timestamp(until))


def records_so_far(state: DataFrame, source: str) -> DataFrame:
    """One row holding the number of records fetched from the source, 0 when absent."""
    return state.where(F.col("source_name") == source).agg(F.coalesce(F.sum("records_fetched"), F.lit(0)).alias("_prev"))


def advance_watermark(
    state: DataFrame,
    batch: DataFrame,
    source: str,
    run_start: dt.datetime | str,
    cursor: str | None,
    updated_at: dt.datetime | str,
) -> DataFrame:
    """The state table with the source's row replaced (or added): new mark, cursor and count."""
    batch_rows = batch.agg(F.count(F.lit(1)).alias("_n")).scalar()
    new_row = records_so_far(state, source).select(
        F.lit(source).alias("source_name"),
        utc_timestamp(run_start).alias("last_fetched_at"),
        F.lit(cursor).cast("string").alias("last_cursor"),
        (F.col("_prev") + batch_rows).cast("bigint").alias("records_fetched"),
        utc_timestamp(updated_at).alias("updated_at"),
    )
    others = state.where(~F.col("source_name").eqNullSafe(F.lit(source)))
    return others.select(*new_row.columns).unionByName(new_row)


def run_batch(pages: DataFrame, state: DataFrame, run_id: str, source: str, run_start, batch_id: str) -> DataFrame:
    """The events of one poll run that fall inside the source's watermark window, flattened."""
    run_pages = pages.where(F.col("run_id") == run_id)
    events = explode_event_pages(run_pages)
    window = events_since_watermark(events, state, source, run_start)
    return as_raw_events(flatten_events(window, batch_id, run_start))


def last_cursor(pages: DataFrame, run_id: str) -> str | None:
    """The cursor of the last page of a run (its page number as text)."""
    row = pages.where(F.col("run_id") == run_id).agg(F.max("meta.page").alias("p")).first()
    return None if row is None or row["p"] is None else str(row["p"])


def ingest_event_pages(
    pages: DataFrame,
    state: DataFrame,
    run_id: str,
    source: str,
    run_start: dt.datetime | str,
    batch_id: str,
    events_path: str,
    updated_at: dt.datetime | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land one poll run into the raw event table, then advance the source's state.

    Returns (the rows this run appended, new state), also when a retry lands a batch again.  The state is computed only after the append
    succeeded, so a failed load leaves the stored state untouched; repeated event ids
    are landed as they come (at least once) and removed later by the event cleaner.
    """
    checkpoint_root(pages.sparkSession)
    appended = run_batch(pages, state, run_id, source, run_start, batch_id).checkpoint()
    append_events(appended, events_path)
    new_state = advance_watermark(state, appended, source, run_start, last_cursor(pages, run_id), updated_at or run_start)
    return appended, new_state
