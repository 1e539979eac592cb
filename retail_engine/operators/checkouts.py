"""Checkouts that customers began and left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.operators.point_in_time import join_latest_before

# Hours after a checkout in which a purchase completes it, and before it in which products were put in the cart.
WAIT_HOURS = 24


def _carts(checkouts: DataFrame, added: DataFrame, seconds: int) -> DataFrame:
    """Per checkout the products its customer added in the ``seconds`` up to it.

    Time is cut into steps of that length and an added product belongs to its own step and the next, so every checkout
    finds all of its products in one step and a busy customer's time is spread over many tasks.
    """
    micros = F.unix_micros("occurred_at")
    step = F.floor(micros / (seconds * 1_000_000))
    rows = checkouts.select("event_id", "customer_id", micros.alias("at"), step.alias("step"))
    items = added.select("customer_id", "product_id", micros.alias("at"), F.explode(F.array(step, step + 1)).alias("step"))
    upto = Window.partitionBy("customer_id", "step").orderBy("at").rangeBetween(-seconds * 1_000_000, 0)
    both = rows.unionByName(items.distinct(), allowMissingColumns=True).withColumn("cart_products", F.array_sort(F.collect_set("product_id").over(upto)))
    return both.where(F.col("event_id").isNotNull()).select("event_id", "cart_products")


def find_abandoned_checkouts(events: DataFrame, current_customers: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Checkouts of known customers that no purchase followed within ``wait_hours``, with the cart and the customer's email.

    ``events`` are cleaned marketing events, ``current_customers`` holds one row per customer id.
    """
    known = events.where(F.col("customer_id").isNotNull() & F.col("occurred_at").isNotNull())
    started = known.where("event_type = 'checkout_started'").select("event_id", "customer_id", "occurred_at")
    deadline = started.withColumn("deadline", F.timestamp_add("HOUR", F.lit(wait_hours), "occurred_at"))
    bought = known.where("event_type = 'purchase'").select("customer_id", F.col("occurred_at").alias("bought_at"))
    last = join_latest_before(deadline, bought, "customer_id", "deadline", "bought_at", ["bought_at"])
    left = last.where(F.col("bought_at").isNull() | (F.col("bought_at") < F.col("occurred_at"))).select(*started.columns)
    added = known.where("event_type = 'add_to_cart' and product_id is not null")
    carts = left.join(_carts(left, added, wait_hours * 3600), "event_id")
    return carts.join(current_customers.select("customer_id", "email"), "customer_id", "left").select(*left.columns, "cart_products", "email")
