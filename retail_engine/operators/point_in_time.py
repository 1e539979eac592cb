"""Joins over time: what was in force, or happened last, when something else did."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.functions.frames import left_join_keyed

# Seconds of one key's time that are sorted together; a busy key is spread over as many tasks as it has such steps.
STEP_SECONDS = 24 * 3600


def join_latest_before(
    left: DataFrame, right: DataFrame, key: str, at: str, since: str, values: Sequence[str], ties: Sequence[str] = (),
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of its key's latest row in ``right`` whose ``since`` is not after ``at``.

    Of several rows at one time the one with the greatest ``ties`` counts.  Rows of ``left`` keep their number; the values
    are NULL without a match and where the key or the time is NULL.  However old a match is, it is found.

    Both sides are sorted together by time, within a key and a step of time, and the last match of each step is carried to
    the steps after it.  So rows are never paired, and no task holds a whole key.
    """
    event = F.struct(F.col(since).alias("_since"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], *values)
    row = F.struct(*left.columns)
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    rows = left.where(timed).select(F.col(key).alias("_key"), F.col(at).alias("_time"), row.alias("_row"))
    events = right.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), event.alias("_event")
    )
    step = F.floor(F.unix_seconds("_time") / step_seconds).alias("_step")
    both = rows.unionByName(events, allowMissingColumns=True).select("*", step)
    # rows of one time are peers in this window, so an event at the very time of a row counts
    inside = Window.partitionBy("_key", "_step").orderBy("_time")
    found = both.withColumn("_here", F.max("_event").over(inside))
    earlier = Window.partitionBy("_key").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("_key", "_step").agg(F.max("_here").alias("_last")).withColumn("_before", F.max("_last").over(earlier))
    matched = found.where(F.col("_row").isNotNull()).join(carried.select("_key", "_step", "_before"), ["_key", "_step"])
    latest = matched.select("_row.*", F.coalesce("_here", "_before").alias("_match"))
    unmatched = left.where(~timed)
    return latest.unionByName(unmatched, allowMissingColumns=True).select(*left.columns, *[F.col(f"_match.{c}").alias(c) for c in values])


VERSION_COLUMNS = ("account_status", "city", "country_code", "valid_from")


def match_orders_to_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order row with its customer's version in force when it was placed, and the customer's status today.

    A version holds from ``valid_from`` up to, and not at, ``valid_to``.
    """
    today = history.where(F.col("valid_to").isNull()).select("customer_id", F.col("account_status").alias("current_status"))
    placed = left_join_keyed(orders.select("order_id", "customer_id", "created_at"), today, "customer_id")
    then = join_latest_before(placed, history, "customer_id", "created_at", "valid_from", [*VERSION_COLUMNS, "valid_to"])
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at"))
    versions = [F.when(in_force, F.col(c)).alias(c) for c in VERSION_COLUMNS]
    return then.select("order_id", "customer_id", "created_at", *versions, "current_status")


def attribute_revenue(sequence: DataFrame, events: DataFrame) -> DataFrame:
    """Completed orders and their revenue per campaign that last reached the customer before the order.

    ``sequence`` holds sequenced orders with ``created_at``, ``events`` cleaned marketing events.  Orders that no campaign
    preceded count for a NULL campaign, so the totals are those of all completed orders.
    """
    done = sequence.where("is_completed_order").select("customer_id", "created_at", "is_first_order", "net_revenue")
    touches = events.where(F.col("campaign_id").isNotNull())
    credited = join_latest_before(done, touches, "customer_id", "created_at", "occurred_at", ["campaign_id"], ties=["event_id"])
    return credited.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if("is_first_order").alias("first_orders"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
    )
