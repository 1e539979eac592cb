"""The shop's regular refresh: new order facts and customer history, kept between separate starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.functions.columns import utc_timestamp
from retail_engine.operators.orders import kept_orders
from retail_engine.plans.build import ShopModel
from retail_engine.plans.history import HISTORY_DDL, snapshot_changes
from retail_engine.plans.incremental import merge_new_orders
from retail_engine.plans.together import TablesTogether
from retail_engine.sources.raw import read_raw

REFRESHED_FROM = ("shop_orders", "shop_payments", "shop_order_items", "shop_customers", "shop_reviews")


def landed_before(spark: SparkSession, root: str, run_at: dt.datetime | str) -> dict[str, DataFrame]:
    """The raw tables a refresh reads, as they were at ``run_at``."""
    return {name: read_raw(spark, root, name).where(F.col("_loaded_at") < utc_timestamp(run_at)) for name in REFRESHED_FROM}


def refresh_shop_tables(tables: TablesTogether, raw: dict[str, DataFrame], run_at: dt.datetime | str) -> TablesTogether:
    """Load new orders into the stored ``fact_orders`` and extend ``customer_status``, both or neither.

    The first run takes all orders.  Later ones take those dated after the latest stored one, computed for their customers
    only, and append them unless they replace stored rows.  ``refresh_runs`` gets one row on what the run
    changed: facts loaded and stored, orders the stored fact has missed, and history versions opened, closed and open.
    """
    spark = tables.spark
    stored, history = tables.read("fact_orders"), tables.read("customer_status", HISTORY_DDL)
    first = stored is None or stored.isEmpty()
    latest = None if first else stored.agg(F.max("order_date")).first()[0]
    append, replace = {}, {}
    if first or latest is not None:
        model = ShopModel(spark, "", loaded_at=run_at, raw_overrides=raw, after=latest)
        new = model.fact.withColumn("loaded_at", utc_timestamp(run_at))
        new = (new if first else new.where(F.col("order_date") > F.lit(latest))).checkpoint()
        if first:
            replace["fact_orders"] = new
        elif not stored.join(new, "order_id", "left_semi").isEmpty():
            replace["fact_orders"] = merge_new_orders(stored, new, latest)
        elif not new.isEmpty():
            append["fact_orders"] = new
    after, opened = snapshot_changes(history, ShopModel(spark, "", raw_overrides=raw).customers, run_at)
    if "customer_status" not in tables.parts or not opened.isEmpty():
        replace["customer_status"] = after
    facts = replace.get("fact_orders", stored if "fact_orders" not in append else stored.unionByName(append["fact_orders"]))
    append["refresh_runs"] = _run_figures(facts, replace.get("customer_status", history), raw, run_at)
    return tables.commit(append, replace, {"fact_orders": ["order_month"]})


def _run_figures(facts: DataFrame, history: DataFrame, raw: dict[str, DataFrame], run_at: dt.datetime | str) -> DataFrame:
    """One row on the tables after a run at ``run_at``."""
    at = utc_timestamp(run_at)
    model = ShopModel(facts.sparkSession, "", raw_overrides=raw)
    stored = facts.groupBy("order_id").agg(F.max(F.col("loaded_at") == at).alias("now"))
    missed = kept_orders(model.orders, model.payments).select("order_id").distinct().join(stored, "order_id", "left_anti")
    versions = history.agg(
        F.count_if(F.col("valid_from") == at).alias("opened_versions"),
        F.count_if(F.col("valid_to") == at).alias("closed_versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
    )
    counts = stored.agg(F.count_if("now").alias("loaded_orders"), F.count(F.lit(1)).alias("stored_orders"))
    return counts.select(
        at.alias("run_at"), "loaded_orders", "stored_orders", missed.agg(F.count(F.lit(1))).scalar().alias("missed_orders"),
        *[versions.select(c).scalar().alias(c) for c in versions.columns],
    )
