"""Full rebuild: clean every raw table, build marts and reports, publish them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retail_engine.operators import cleaning, customers, facts, orders, products, quality, reports
from retail_engine.plans.together import TablesTogether
from retail_engine.session import checkpoint_root
from retail_engine.sources.raw import read_raw

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclass
class ShopModel:
    """Lazily built relations of one raw-table root, each built once per instance.

    Intermediate relations are plain DataFrames; the customer order history, which
    feeds the customer marts and the fact, is checkpointed once so its sequencing
    runs a single time and later plans start from stored rows; without ``store_history``
    it is only cached, until ``release``.

    With ``after``, the history and what is built from it cover only customers with an order dated later.  Their
    rows are those of the full history, as value quartiles still rank all customers.
    """

    spark: SparkSession
    root: str
    as_of: dt.date | str = DEFAULT_AS_OF
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT
    raw_overrides: dict = field(default_factory=dict)
    after: dt.date | None = None
    store_history: bool = True
    persisted: list = field(default_factory=list)

    def keep(self, *names: str) -> None:
        """Persist the named relations (memory, spilling to disk) for a job that reuses them."""
        for name in names:
            self.persisted.append(getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK))

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()

    def raw(self, name: str) -> DataFrame:
        if name in self.raw_overrides:
            return self.raw_overrides[name]
        return read_raw(self.spark, self.root, name)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("shop_customers"))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("shop_order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("shop_payments"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("shop_products"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("shop_reviews"))

    @cached_property
    def sessions(self) -> DataFrame:
        return cleaning.clean_sessions(self.raw("shop_sessions"))

    @cached_property
    def marketing_events(self) -> DataFrame:
        return cleaning.clean_marketing_events(self.raw("marketing_events"))

    @cached_property
    def enriched(self) -> DataFrame:
        return orders.enrich_orders(self.orders, self.payments, self.order_items)

    @cached_property
    def attempts(self) -> DataFrame:
        return orders.payment_attempts(self.payments)

    @cached_property
    def rollups(self) -> DataFrame:
        return orders.payment_rollups(self.orders, self.payments)

    @cached_property
    def history(self) -> DataFrame:
        enriched = self.enriched
        if self.after is not None:
            later = self.orders.where(~F.col("is_voided") & (F.col("order_date") > F.lit(self.after))).select(F.col("customer_id").alias("_later")).distinct()
            enriched = enriched.join(later, F.col("customer_id").eqNullSafe(F.col("_later")), "left_semi")
        history = orders.customer_order_history(enriched, self.customers)
        if not self.store_history:
            self.persisted.append(history.persist(StorageLevel.MEMORY_AND_DISK))
            return history
        checkpoint_root(self.spark)
        return history.checkpoint(eager=True)

    @cached_property
    def kept_orders(self) -> DataFrame:
        return orders.kept_orders(self.orders, self.payments)

    @cached_property
    def sequence(self) -> DataFrame:
        return orders.order_sequence_rows(self.orders, self.payments)

    @cached_property
    def quartiles(self) -> DataFrame:
        return customers.ltv_quartiles(self.history if self.after is None else self.kept_orders)

    @cached_property
    def lifetime(self) -> DataFrame:
        current = orders.current_customers(self.customers).drop("_loaded_at")
        return customers.customer_lifetime(self.history, current, self.reviews, self.as_of, self.quartiles)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.lifetime, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.products, self.order_items, self.reviews)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_orders(self.history, self.attempts, self.dim_customers, self.loaded_at)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return reports.daily_revenue(self.fact)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return reports.cohort_retention(self.fact)

    @cached_property
    def ltv_distribution(self) -> DataFrame:
        return reports.ltv_distribution(self.dim_customers)

    @cached_property
    def campaign_funnel(self) -> DataFrame:
        return reports.campaign_funnel(self.marketing_events)

    @cached_property
    def channel_funnel(self) -> DataFrame:
        return reports.channel_funnel(self.sessions, self.fact, self.campaign_funnel)


CLEANED = [
    "clean_customers", "clean_orders", "clean_order_items", "clean_payments", "clean_products", "clean_reviews",
    "clean_sessions", "clean_marketing_events",
]
INTERMEDIATE = ["enrich_orders", "payment_rollups", "customer_order_history", "customer_lifetime"]
MARTS = ["dim_customers", "dim_products", "fact_orders", "daily_revenue", "cohort_retention", "ltv_distribution",
         "channel_funnel"]


def _relations(model: ShopModel) -> dict[str, DataFrame]:
    return {
        "clean_customers": model.customers,
        "clean_orders": model.orders,
        "clean_order_items": model.order_items,
        "clean_payments": model.payments,
        "clean_products": model.products,
        "clean_reviews": model.reviews,
        "clean_sessions": model.sessions,
        "clean_marketing_events": model.marketing_events,
        "enrich_orders": model.enriched,
        "payment_rollups": model.rollups,
        "customer_order_history": model.history,
        "customer_lifetime": model.lifetime,
        "dim_customers": model.dim_customers,
        "dim_products": model.dim_products,
        "fact_orders": model.fact,
        "daily_revenue": model.daily_revenue,
        "cohort_retention": model.cohort_retention,
        "ltv_distribution": model.ltv_distribution,
        "channel_funnel": model.channel_funnel,
    }


ROW_CHECKS_DDL = "test_name string, table_name string, column_name string, failures bigint, status string"


def publish_marts(
    marts: dict[str, DataFrame], out_root: str, checks: Mapping[str, Sequence[quality.RowCheck]] = {}
) -> tuple[TablesTogether, dict[str, int]]:
    """Replace each mart table in full, all at once; returns the tables below ``out_root`` and the rows of each mart.

    The write itself counts the rows and those that fail one of ``checks``, tests by mart that look at one row at a time.
    The table ``row_checks`` holds these failures and becomes visible with the marts.  Until then readers see the
    earlier marts.
    """
    spark = next(iter(marts.values())).sparkSession
    checks = {name: checks.get(name, ()) for name in marts}
    seen = {name: Observation() for name in marts}
    watched = {
        name: df.observe(seen[name], F.count(F.lit(1)).alias("rows"), *[F.count_if(fails).alias(test) for test, _, fails in checks[name]])
        for name, df in marts.items()
    }

    def failures() -> DataFrame:
        found = [(test, name, col, seen[name].get[test]) for name in marts for test, col, _ in checks[name]]
        return spark.createDataFrame([(*f, "fail" if f[-1] else "pass") for f in found], ROW_CHECKS_DDL)

    tables = TablesTogether(spark, out_root.rstrip("/")).commit(
        replace=watched, partition_by={"fact_orders": ["order_month"]}, after={"row_checks": failures}
    )
    return tables, {name: seen[name].get["rows"] for name in marts}


def build_marts(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Rebuild everything from one read of the raw tables and publish it.

    Cleaned tables become temporary views, intermediates stay unstored, marts and
    reports replace their tables in full, all at once.  Returns one row per relation with its
    row count (marts counted while they are written).
    """
    # Each raw table is listed once; every relation reuses that listing, so all marts
    # see the same snapshot of the append-only inputs.
    snapshot = {
        name: read_raw(spark, raw_root, name)
        for name in ("shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments",
                     "shop_sessions", "shop_reviews", "marketing_events")
    }
    model = ShopModel(spark, raw_root, as_of, loaded_at, raw_overrides=snapshot, store_history=False)
    # Cleaned tables and shared intermediates feed several marts each.
    model.keep("customers", "orders", "order_items", "payments", "reviews", "sessions", "marketing_events",
               "enriched", "attempts", "dim_customers", "fact")
    try:
        relations = _relations(model)
        for name in CLEANED:
            relations[name].createOrReplaceTempView(name)
        _, published = publish_marts({n: relations[n] for n in MARTS}, out_root, quality.row_checks())
        counts = []
        for name in CLEANED + INTERMEDIATE:
            counts.append((name, relations[name].count()))
        counts += published.items()
    finally:
        model.release()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
