"""The wide order fact: one row per non-voided order row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.functions.columns import utc_timestamp



def with_payments(history: DataFrame, attempts: DataFrame) -> DataFrame:
    """Order history with its payment columns; ``attempts`` holds one row per order id (see ``payment_attempts``)."""
    pay = attempts.select(
        "order_id",
        F.col("primary_payment_method").alias("payment_method"),
        F.col("primary_payment_status").alias("payment_status"),
        "payment_is_successful", "payment_is_refunded", "total_payment_attempts", "total_amount_collected",
        "total_amount_refunded", "failed_attempt_count", "had_payment_retry", "minutes_to_payment_success",
    )
    return history.join(pay, "order_id", "left").withColumns({
        "has_coupon": F.col("coupon_code").isNotNull(),
        "net_amount_collected": F.col("total_amount_collected") - F.col("total_amount_refunded"),
        "is_fully_paid": F.coalesce(F.col("total_amount_collected") >= F.col("order_total"), F.lit(False)),
        "had_payment_retry": F.coalesce(F.col("had_payment_retry"), F.lit(False)),
    })


def fact_orders(
    history: DataFrame,
    attempts: DataFrame,
    dim_customers: DataFrame,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Order history with calendar, customer-dimension, payment and delivery-speed columns.

    ``attempts`` holds one row per order id (see ``payment_attempts``) and
    ``dim_customers`` one row per customer id (built from current customer rows), so
    the fact keeps exactly one row per history row.
    """
    dims = dim_customers.select("customer_id", "customer_segment", "customer_tier", "churn_status", "is_referred")
    stamp = F.current_timestamp() if loaded_at is None else utc_timestamp(loaded_at)
    day_name = F.date_format("order_date", "E")
    resolution = F.col("days_to_resolution")
    joined = with_payments(history, attempts).join(dims, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        F.trunc("order_date", "quarter").alias("order_quarter"),
        F.trunc("order_date", "year").alias("order_year"),
        day_name.alias("order_day_of_week"),
        F.coalesce(day_name.isin("Sat", "Sun"), F.lit(False)).alias("is_weekend_order"),
        "order_status", "fulfilment_status", "is_completed_order", "is_returned", "is_voided", "coupon_code",
        "has_coupon",
        "customer_name", "customer_email", "country_code", "customer_signup_date", "customer_account_status",
        "days_since_signup", "customer_order_number", "is_first_order", "previous_order_date",
        "days_since_previous_order", "customer_segment", "customer_tier", "churn_status", "is_referred",
        "order_total", "subtotal", "discount_amount", "tax_amount", "net_revenue", "item_count", "total_units",
        "items_subtotal", "items_discount_total",
        "payment_method", "payment_status", "payment_is_successful", "payment_is_refunded",
        "total_payment_attempts", "total_amount_collected", "total_amount_refunded", "net_amount_collected",
        "failed_attempt_count", "had_payment_retry", "is_fully_paid", "minutes_to_payment_success",
        "days_to_resolution",
        F.when(resolution <= 1, "same_day").when(resolution <= 3, "fast").when(resolution <= 7, "standard")
        .otherwise("slow").alias("delivery_speed"),
        stamp.alias("loaded_at"),
    )
