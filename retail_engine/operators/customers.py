"""Customer-grain marts: lifetime value, exact value quartiles, tiers, churn and the dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.functions.money import pct, round_div, unscaled
from retail_engine.operators.ranking import global_row_number, ntile_bucket



def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _as_of(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def ltv_quartiles(history: DataFrame) -> DataFrame:
    """Exact lifetime-value quartile of every customer id in the sequenced orders.

    All ids count (orphans and NULL included), sorted by value then id, and cut as
    ``ntile(4)`` would, but ranked by range partitions instead of in one task.
    """
    ltv = history.groupBy("customer_id").agg(F.sum("net_revenue").cast("decimal(28,2)").alias("lifetime_value"))
    ranked, total = global_row_number(
        ltv, [F.col("lifetime_value").asc_nulls_first(), F.col("customer_id").asc_nulls_first()], name="_rank"
    )
    return ranked.select(
        "customer_id", "lifetime_value", ntile_bucket(F.col("_rank"), total.scalar(), 4).alias("ltv_quartile")
    )


def ltv_quartile_cutoffs(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate value boundaries between the four quartiles (values that occur)."""
    ltv = history.groupBy("customer_id").agg(F.sum("net_revenue").alias("lifetime_value"))
    cuts = F.percentile_approx(F.col("lifetime_value"), [0.25, 0.5, 0.75], accuracy)
    return ltv.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), cuts.alias("_cuts")).select(
        "customers",
        *[F.col("_cuts")[i].cast("decimal(28,2)").alias(f"q{i + 1}_cutoff") for i in range(3)],
    )


def _segment(quartile):
    return (
        F.when(quartile == 4, "vip").when(quartile == 3, "loyal").when(quartile == 2, "potential").otherwise("new")
    )


def _tier(value):
    return (
        F.when(value >= 400, "gold")
        .when(value >= 200, "silver")
        .when(value >= 50, "bronze")
        .when(value > 0, "starter")
        .otherwise("no_purchase")
    )


def _churn(days):
    return (
        F.when(days.isNull(), "never_ordered")
        .when(days >= 90, "churned")
        .when(days >= 60, "at_risk")
        .when(days >= 30, "active")
        .otherwise("highly_active")
    )


def order_summary(history: DataFrame) -> DataFrame:
    """Per customer id: counts, value figures and order dates of its sequenced orders."""
    value = F.col("net_revenue")
    agg = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("is_completed_order"), 1)).alias("completed_orders"),
        F.count(F.when(F.col("is_returned"), 1)).alias("returned_orders"),
        F.sum(value).alias("_ltv"),
        F.max(value).alias("highest_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count(F.when(F.col("coupon_code").isNotNull(), 1)).alias("_coupon_orders"),
    )
    return agg.select(
        "customer_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        F.col("returned_orders").cast("bigint").alias("returned_orders"),
        F.col("_ltv").cast("decimal(28,2)").alias("lifetime_value"),
        round_div(unscaled("_ltv", 2), F.col("total_orders") * F.lit(100), 6, "decimal(24,6)").alias("avg_order_value"),
        F.col("highest_order_value").cast("decimal(18,2)").alias("highest_order_value"),
        "first_order_date",
        "most_recent_order_date",
        F.datediff("most_recent_order_date", "first_order_date").alias("customer_lifespan_days"),
        pct("returned_orders", "total_orders", 2, "decimal(5,2)").alias("return_rate_pct"),
        pct("_coupon_orders", "total_orders", 2, "decimal(5,2)").alias("coupon_usage_pct"),
    )


def preferred_payment(history: DataFrame) -> DataFrame:
    """Most used successful payment method per customer; ties go to the lowest name."""
    uses = (
        history.where(F.col("successfull_payment_method").isNotNull())
        .groupBy("customer_id", "successfull_payment_method")
        .agg(F.count(F.lit(1)).alias("_uses"))
    )
    best = uses.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("_uses")).alias("u"), F.col("successfull_payment_method").alias("m"))).alias("_best")
    )
    return best.select("customer_id", F.col("_best.m").alias("preferred_payment_method"))


def review_habits(reviews: DataFrame) -> DataFrame:
    """Per customer id: number of reviews and exact average rating given."""
    agg = reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rated"),
    )
    return agg.select(
        "customer_id",
        F.col("review_count").cast("bigint").alias("review_count"),
        round_div("_rating_sum", "_rated", 6, "decimal(24,6)").alias("avg_rating_given"),
    )


def customer_lifetime(
    history: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    as_of: dt.date | str | None = None,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """One row per row of ``customers``: lifetime figures, quartile segment, payment and review habits.

    ``history`` is the customer order history (non-voided, sequenced orders).
    Quartiles rank every customer id that has orders, before joining customers;
    pass ``quartiles`` (from :func:`ltv_quartiles`) to reuse an already ranked table.
    """
    summary = order_summary(history)
    quartiles = (quartiles if quartiles is not None else ltv_quartiles(history)).select("customer_id", "ltv_quartile")
    joined = (
        customers.join(summary, "customer_id", "left")
        .join(preferred_payment(history), "customer_id", "left")
        .join(quartiles, "customer_id", "left")
        .join(review_habits(reviews), "customer_id", "left")
    )
    has_orders = F.col("total_orders").isNotNull()
    return joined.select(
        "customer_id", "full_name", "email", "country_code", "city", "signup_date", "account_status",
        "is_active", "referral_code",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce("returned_orders", F.lit(0)).cast("bigint").alias("returned_orders"),
        F.coalesce("lifetime_value", _zero()).cast("decimal(28,2)").alias("lifetime_value"),
        F.coalesce("avg_order_value", F.lit(0)).cast("decimal(24,6)").alias("avg_order_value"),
        F.coalesce("highest_order_value", F.lit(0)).cast("decimal(18,2)").alias("highest_order_value"),
        "first_order_date", "most_recent_order_date",
        F.coalesce("customer_lifespan_days", F.lit(0)).alias("customer_lifespan_days"),
        F.coalesce("return_rate_pct", F.lit(0)).cast("decimal(5,2)").alias("return_rate_pct"),
        "preferred_payment_method",
        F.coalesce("coupon_usage_pct", F.lit(0)).cast("decimal(5,2)").alias("coupon_usage_pct"),
        F.datediff(_as_of(as_of), F.col("most_recent_order_date")).alias("days_since_last_order"),
        has_orders.alias("has_ever_ordered"),
        _segment(F.col("ltv_quartile")).alias("customer_segment"),
        "ltv_quartile",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_rating_given",
    )


def dim_customers(lifetime: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer dimension: lifetime figures plus tenure, value tier, churn status and reviewer flag."""
    days = F.col("days_since_last_order")
    return lifetime.select(
        "*",
        F.col("referral_code").isNotNull().alias("is_referred"),
        F.datediff(_as_of(as_of), F.col("signup_date")).alias("days_as_member"),
        F.year("signup_date").alias("signup_year"),
        F.trunc("signup_date", "month").alias("signup_month"),
        _tier(F.col("lifetime_value")).alias("customer_tier"),
        _churn(days).alias("churn_status"),
        F.coalesce(days >= 90, F.lit(False)).alias("is_churning"),
        (F.col("review_count") >= 3).alias("is_active_reviewer"),
    )


def customer_value_tiers(
    history: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None, quartiles: DataFrame | None = None
) -> DataFrame:
    """Per cleaned customer row: value, exact quartile, segment, tier and churn status as of a date."""
    summary = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("net_revenue").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )
    quartiles = (quartiles if quartiles is not None else ltv_quartiles(history)).select("customer_id", "ltv_quartile")
    joined = customers.select("customer_id").join(summary, "customer_id", "left").join(quartiles, "customer_id", "left")
    value = F.coalesce("lifetime_value", _zero()).cast("decimal(28,2)")
    days = F.datediff(_as_of(as_of), F.col("last_order_date"))
    return joined.select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        value.alias("lifetime_value"),
        days.alias("days_since_last_order"),
        "ltv_quartile",
        _segment(F.col("ltv_quartile")).alias("customer_segment"),
        _tier(value).alias("customer_tier"),
        _churn(days).alias("churn_status"),
    )
