"""Event-feed diagnostics and approximate event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for the HyperLogLog++ sketches: about 1%, well inside
# a 5% error bound; Spark's sketch is exact-by-construction for small cardinalities.
DISTINCT_RSD = 0.01


def page_duplicates(pages: DataFrame) -> DataFrame:
    """Per landed page: number of events and event ids repeated within the page.

    Computed per row with array functions, so no explode or shuffle is needed.
    """
    ids = F.col("data.event_id")
    events = F.coalesce(F.array_size("data"), F.lit(0))
    distinct_ids = F.coalesce(F.array_size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))), F.lit(0))
    return pages.select(
        "run_id",
        F.col("meta.page").alias("page"),
        events.cast("bigint").alias("events"),
        (events - distinct_ids).cast("bigint").alias("duplicates"),
    )


def dedupe_event_batches(raw_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: deliveries, batches, fetch span and the batch kept.

    The kept batch follows the cleaner's rule (latest fetch, then largest batch id)
    and is taken from a max over a struct in the same aggregation.
    """
    # Struct ordering puts NULL first, matching the cleaner's "NULL last" for a maximum.
    keep = F.struct("_fetched_at", "_batch_id")
    agg = raw_events.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("_batch_id").cast("bigint").alias("batches"),
        F.min("_fetched_at").alias("first_fetched_at"),
        F.max("_fetched_at").alias("last_fetched_at"),
        F.max(keep).alias("_kept"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        "event_id", "deliveries", "batches", "first_fetched_at", "last_fetched_at",
        F.col("_kept._batch_id").alias("kept_batch_id"),
    )


# Visitors that a day's sketch holds before it starts to estimate, as a power of two.
EXACT_BITS = 14


def approx_daily_unique_visitors(events: DataFrame, exact_bits: int = EXACT_BITS) -> DataFrame:
    """Approximate distinct visitors (known id, else 'anon:' + anonymous id) per UTC day, in one pass.

    Theta sketches count up to 2 ** ``exact_bits`` values exactly and estimate beyond, with an
    error of about 1 percent.
    """
    keyed = events.where(F.col("occurred_at").isNotNull()).select(
        F.to_date("occurred_at").alias("event_date"),
        F.col("customer_id").cast("string").alias("_known"),
        F.concat(F.lit("anon:"), F.col("anonymous_id")).alias("_anonymous"),
    )

    def distinct(values):
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(values, exact_bits)), F.lit(0)).cast("bigint")

    return keyed.groupBy("event_date").agg(
        distinct(F.coalesce("_known", "_anonymous")).alias("visitors"),
        distinct(F.col("_known")).alias("known_customers"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )


def approx_campaign_reach(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers and sessions reached per campaign."""
    return (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("reached_customers"),
            F.approx_count_distinct("session_id", rsd).cast("bigint").alias("reached_sessions"),
        )
    )


def approx_order_total_quantiles(sequence: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per month."""
    done = sequence.where(
        F.col("is_completed_order") & F.col("order_date").isNotNull() & F.col("order_total").isNotNull()
    )
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (
        done.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select(
            "order_month", "orders",
            *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )
