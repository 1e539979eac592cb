"""Incremental loads of the order fact, schema alignment, and a set-based replay of daily loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_engine.functions.columns import utc_timestamp
from retail_engine.plans.tables import append_version, read_latest, write_version
from retail_engine.session import checkpoint_root

FACT_LOAD_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "net_revenue", "loaded_at"]


def sync_schema(target: DataFrame, incoming: StructType) -> DataFrame:
    """Reshape stored rows to an incoming schema: new columns as NULL, removed ones dropped,
    changed types cast to the incoming type."""
    have = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for field in incoming.fields:
        if field.name in have:
            col = F.col(field.name)
            cols.append((col if have[field.name] == field.dataType else col.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def sync_and_append(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Align ``target`` to ``incoming``'s schema, then append the incoming rows."""
    return sync_schema(target, incoming.schema).unionByName(incoming)


def merge_new_orders(stored: DataFrame, fresh: DataFrame, max_date) -> DataFrame:
    """Stored rows plus fresh rows dated after ``max_date``; fresh rows replace every stored
    row of their order id."""
    new = fresh.where(F.col("order_date") > F.lit(max_date))
    kept = stored.join(new.select("order_id").distinct(), "order_id", "left_anti")
    return sync_and_append(kept, new)


def load_fact_orders_incremental(
    spark: SparkSession,
    table_root: str,
    fresh_fact: DataFrame | Callable[[dt.date | None], DataFrame],
    loaded_at: dt.datetime | str,
) -> DataFrame:
    """Upsert the fact computed from the raw history into the stored fact at ``table_root``.

    ``fresh_fact`` is the full fact, or a function that gives all of its rows dated after a day (None: the full fact) and
    may leave out others, so that a load need not compute customers without new orders.

    An absent or empty stored fact is a first run and takes every row.  Later runs take
    rows dated strictly after the stored maximum order date.  When none of them
    replaces a stored order and the schema is unchanged, the new rows are appended as
    new files; otherwise the merged fact is written as a new table version.  The
    table is partitioned by order month, so appends touch only recent months.
    """
    stored = read_latest(spark, table_root)
    first = stored is None or stored.isEmpty()
    max_date = None if first else stored.agg(F.max("order_date")).first()[0]
    if callable(fresh_fact):
        fresh_fact = fresh_fact(max_date)
    fresh = fresh_fact.withColumn("loaded_at", utc_timestamp(loaded_at))
    if first:
        write_version(fresh, table_root, partition_by=["order_month"])
    else:
        stored = stored.select(*[c for c in fresh.columns if c in stored.columns], *[
            c for c in stored.columns if c not in fresh.columns
        ])
        if max_date is not None:
            checkpoint_root(spark)
            new = fresh.where(F.col("order_date") > F.lit(max_date)).checkpoint()
            if not new.isEmpty():
                same_schema = [(f.name, f.dataType) for f in stored.schema.fields] == [
                    (f.name, f.dataType) for f in fresh.schema.fields
                ]
                replaces = not stored.join(new.select("order_id"), "order_id", "left_semi").isEmpty()
                if same_schema and not replaces:
                    append_version(new.select(*stored.columns), table_root, partition_by=["order_month"])
                else:
                    write_version(merge_new_orders(stored, new, max_date), table_root, partition_by=["order_month"])
    return read_latest(spark, table_root)


def replay_incremental_fact_loads(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What the stored fact holds after one incremental load per load day of the raw orders.

    Set-based equivalent of running the daily loads in turn.  Let M(d) be the largest
    order date among non-voided rows loaded before day d.  A non-voided row landed on
    day d is loaded that day if d is the first day with such rows or its date is
    after M(d); it can never be loaded later, since M only grows.  If the first day's
    rows are all undated, the stored fact has no latest date and takes nothing more.  Each order keeps
    the rows of the last day it was loaded, with net revenue over the payments landed
    by the end of that day and that day's end as its load stamp.
    """
    rows = orders.where(~F.col("is_voided")).withColumn("_day", F.to_date("_loaded_at"))
    # One row per load day: bounded by the calendar, so the single-partition window is small.
    days = rows.groupBy("_day").agg(F.max("order_date").alias("_day_max"))
    ordered = Window.orderBy("_day")
    days = days.select(
        "_day",
        F.max("_day_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"),
        (F.row_number().over(ordered) == 1).alias("_first_day"),
        F.first("_day_max").over(ordered).isNotNull().alias("_dated"),
    )
    later = F.col("_dated") & (F.col("order_date") > F.col("_prev_max"))
    loaded = rows.join(days, "_day").where(F.col("_first_day") | later)
    last = loaded.withColumn("_last_day", F.max("_day").over(Window.partitionBy("order_id")))
    kept = last.where(F.col("_day") == F.col("_last_day"))

    paid = payments.select(
        "order_id", F.to_date("_loaded_at").alias("_pay_day"), "payment_status", "payment_amount"
    )
    load_days = kept.select("order_id", "_day").distinct()
    money = (
        load_days.join(paid, "order_id")
        .where(F.col("_pay_day") <= F.col("_day"))
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("payment_status") == "success", F.col("payment_amount"))).alias("_in"),
            F.sum(F.when(F.col("payment_status") == "refunded", F.col("payment_amount"))).alias("_out"),
        )
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return kept.join(money, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        (F.coalesce("_in", zero) - F.coalesce("_out", zero)).cast("decimal(18,2)").alias("net_revenue"),
        F.date_add("_day", 1).cast("timestamp").alias("loaded_at"),
    )
