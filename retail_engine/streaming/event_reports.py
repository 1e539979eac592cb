"""Event reports kept current while deliveries arrive: each batch only counts what it changes.

A delivery may replace an earlier one of its event.  What the earlier one counted for is then taken off, so the reports
are those of the latest deliveries after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.operators.cleaning import type_marketing_events
from retail_engine.plans.together import TablesTogether

FUNNEL_STEPS = {"page_views": "page_view", "add_to_carts": "add_to_cart", "checkouts_started": "checkout_started", "purchases": "purchase"}
FUNNEL_SUMS = {"total_events": "BIGINT", **dict.fromkeys(FUNNEL_STEPS, "BIGINT"), "api_revenue": "DECIMAL(28,2)"}
HOUR_SUMS = {"events": "BIGINT", "known_customer_events": "BIGINT", "revenue": "DECIMAL(28,2)"}
FUNNEL_KEYS, HOUR_KEYS = "campaign_id STRING, event_month TIMESTAMP", "hour TIMESTAMP, event_category STRING"


def _ddl(keys: str, sums: dict[str, str]) -> str:
    return ", ".join([keys, *[f"{name} {kind}" for name, kind in sums.items()]])


CHANGE_DDL = _ddl(f"{FUNNEL_KEYS}, customer_id BIGINT", FUNNEL_SUMS)
FUNNEL_DDL = _ddl(f"{FUNNEL_KEYS}, unique_customers BIGINT", FUNNEL_SUMS)
HOUR_DDL = _ddl(HOUR_KEYS, HOUR_SUMS)


def _sums(columns: dict[str, str]) -> list:
    return [F.sum(name).cast(kind).alias(name) for name, kind in columns.items()]


def _funnel(tables: TablesTogether, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes per campaign, month and customer, the funnel after them)."""
    steps = [(F.when(F.col("event_type") == kind, F.col("sign")).otherwise(0)).alias(name) for name, kind in FUNNEL_STEPS.items()]
    rows = counted.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "event_month", "customer_id", F.col("sign").alias("total_events"), *steps, (F.col("revenue") * F.col("sign")).alias("api_revenue")
    )
    changes = rows.groupBy("campaign_id", "event_month", "customer_id").agg(*_sums(FUNNEL_SUMS))
    touched = changes.select(F.col("campaign_id").alias("_campaign"), F.col("event_month").alias("_month")).distinct()
    same = (F.col("campaign_id") == F.col("_campaign")) & F.col("event_month").eqNullSafe(F.col("_month"))
    earlier = tables.read("funnel_changes", CHANGE_DDL).join(touched, same, "left_semi")
    customers = earlier.unionByName(changes).groupBy("campaign_id", "event_month", "customer_id").agg(*_sums(FUNNEL_SUMS))
    reached = F.count_if(F.col("customer_id").isNotNull() & (F.col("total_events") > 0)).alias("unique_customers")
    again = customers.groupBy("campaign_id", "event_month").agg(reached, *_sums(FUNNEL_SUMS)).where("total_events > 0")
    return changes, tables.read("campaign_funnel", FUNNEL_DDL).join(touched, same, "left_anti").unionByName(again)


def _hours(tables: TablesTogether, counted: DataFrame) -> DataFrame:
    """Event counts per hour and category after the changes."""
    known = F.when(F.col("customer_type") == "known", F.col("sign")).otherwise(0)
    rows = counted.where(F.col("occurred_at").isNotNull()).select(
        F.date_trunc("hour", "occurred_at").alias("hour"), "event_category", F.col("sign").alias("events"), known.alias("known_customer_events"),
        (F.col("revenue") * F.col("sign")).alias("revenue"),
    )
    return tables.read("hourly_events", HOUR_DDL).unionByName(rows).groupBy("hour", "event_category").agg(*_sums(HOUR_SUMS)).where("events > 0")


def updated_reports(tables: TablesTogether, had: DataFrame, now: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(tables to append to, tables to replace) when the winning deliveries ``had`` give way to ``now``."""
    counted = type_marketing_events(now).withColumn("sign", F.lit(1)).unionByName(type_marketing_events(had).withColumn("sign", F.lit(-1)))
    changes, funnel = _funnel(tables, counted)
    return {"funnel_changes": changes}, {"campaign_funnel": funnel, "hourly_events": _hours(tables, counted)}
