"""Order-grain marts: payment outcomes, item totals, primary payment, customer order sequence.

Per-order aggregates are computed before any join (so a join never fans out and
Spark combines map-side), and every join is keyed on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.operators.ranking import running_sequence



def _zero():
    return F.lit(0).cast("decimal(18,2)")

# Status order that decides an order's primary payment attempt.
PRIMARY_STATUS_RANK = {"success": 1, "refunded": 2, "pending": 3, "failed": 4}


def payment_outcomes(payments: DataFrame) -> DataFrame:
    """Per order id: attempts, amounts collected and refunded, success and refund flags."""
    status = F.col("payment_status")
    amount = F.col("payment_amount")
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_attempt_count"),
        F.sum(F.when(status == "success", amount)).alias("_collected"),
        F.sum(F.when(status == "refunded", amount)).alias("_refunded"),
        F.max(F.when(status == "success", 1).otherwise(0)).alias("has_successfull_payment"),
        F.max(F.when(status == "refunded", 1).otherwise(0)).alias("has_refund"),
        F.min(F.when(status == "success", F.col("payment_method"))).alias("successfull_payment_method"),
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Per order id: line count, units, line totals and discounts."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("total_units"),
        F.sum("line_total").alias("_items_subtotal"),
        F.sum("item_discount").alias("_items_discount"),
    )


def _with_payment_outcome(orders: DataFrame, payments: DataFrame) -> DataFrame:
    joined = orders.join(payment_outcomes(payments), "order_id", "left")
    collected = F.coalesce(F.col("_collected"), _zero()).cast("decimal(18,2)")
    refunded = F.coalesce(F.col("_refunded"), _zero()).cast("decimal(18,2)")
    has_success = F.coalesce(F.col("has_successfull_payment"), F.lit(0)).cast("int")
    has_refund = F.coalesce(F.col("has_refund"), F.lit(0)).cast("int")
    return joined.withColumns({
        "payment_attempt_count": F.coalesce(F.col("payment_attempt_count"), F.lit(0)).cast("bigint"),
        "total_collected": collected,
        "total_refunded": refunded,
        "net_revenue": (collected - refunded).cast("decimal(18,2)"),
        "has_successfull_payment": has_success,
        "has_refund": has_refund,
        "is_completed_order": (
            F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & (has_success == 1) & (has_refund == 0)
        ),
    }).drop("_collected", "_refunded")


ORDER_PAYMENT_SUMMARY_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "order_total", "payment_attempt_count",
    "total_collected", "total_refunded", "net_revenue", "has_successfull_payment", "has_refund",
    "successfull_payment_method", "is_completed_order",
]


def order_payment_summary(orders: DataFrame, payments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned order row with its payment figures (payments of unknown orders ignored)."""
    return _with_payment_outcome(orders, payments).select(*ORDER_PAYMENT_SUMMARY_COLUMNS, *keep)


def enrich_orders(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Every order row with item totals, payment outcome, net revenue, fulfilment and completion."""
    with_pay = _with_payment_outcome(orders, payments)
    enriched = with_pay.join(item_totals(items), "order_id", "left")
    status = F.col("order_status")
    fulfilment = (
        F.when(status == "delivered", "fulfilled")
        .when(status == "shipped", "in_transit")
        .when(status.isin("returned", "cancelled", "pending"), status)
        .otherwise("unknown")
    )
    resolved_on = F.coalesce(F.to_date("updated_at"), F.col("order_date"))
    return enriched.select(
        "order_id", "customer_id", "order_date", "created_at", "updated_at", "order_status", "coupon_code",
        "subtotal", "discount_amount", "tax_amount", "order_total", "is_voided", "is_returned",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("total_units", F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce("_items_subtotal", _zero()).cast("decimal(28,2)").alias("items_subtotal"),
        F.coalesce("_items_discount", _zero()).cast("decimal(28,2)").alias("items_discount_total"),
        "payment_attempt_count", "has_successfull_payment", "has_refund", "successfull_payment_method",
        "total_collected", "total_refunded", "net_revenue",
        fulfilment.alias("fulfilment_status"),
        F.datediff(resolved_on, F.col("order_date")).alias("days_to_resolution"),
        "is_completed_order", "_loaded_at",
    )


def payment_attempts(payments: DataFrame) -> DataFrame:
    """Per non-NULL order id: the primary attempt and a summary of all attempts.

    The primary attempt is the minimum of one ordering struct (status rank, then the
    earliest processing time with NULL last, then the lowest payment id), so it is
    picked in the same aggregation as the totals, with map-side combining.
    """
    status = F.col("payment_status")
    rank = F.lit(len(PRIMARY_STATUS_RANK) + 1)
    for value, position in reversed(PRIMARY_STATUS_RANK.items()):
        rank = F.when(status == value, F.lit(position)).otherwise(rank)
    pick = F.struct(
        rank.alias("r"),
        F.col("processed_at").isNull().alias("no_time"),
        F.col("processed_at").alias("t"),
        F.col("payment_id").alias("id"),
        F.col("payment_method").alias("method"),
        status.alias("status"),
        F.col("payment_amount").alias("amount"),
        F.col("processed_at").alias("processed_at"),
        F.col("is_successful").alias("ok"),
        F.col("is_refunded").alias("refunded"),
    )
    agg = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(pick).alias("_primary"),
            F.count(F.lit(1)).alias("total_payment_attempts"),
            F.sum(F.when(status == "success", F.col("payment_amount"))).alias("_collected"),
            F.sum(F.when(status == "refunded", F.col("payment_amount"))).alias("_refunded"),
            F.count(F.when(status == "failed", 1)).alias("failed_attempt_count"),
            F.min("processed_at").alias("first_attempt_at"),
            F.max("processed_at").alias("last_attempt_at"),
            F.max(F.when(status == "success", F.col("processed_at"))).alias("_last_success_at"),
        )
    )
    minutes = (
        F.unix_seconds(F.date_trunc("minute", "_last_success_at")) - F.unix_seconds(F.date_trunc("minute", "first_attempt_at"))
    ) / F.lit(60)
    return agg.select(
        "order_id",
        F.col("_primary.id").alias("primary_payment_id"),
        F.col("_primary.method").alias("primary_payment_method"),
        F.col("_primary.status").alias("primary_payment_status"),
        F.col("_primary.amount").alias("primary_payment_amount"),
        F.col("_primary.processed_at").alias("primary_processed_at"),
        F.col("_primary.ok").alias("payment_is_successful"),
        F.col("_primary.refunded").alias("payment_is_refunded"),
        F.col("total_payment_attempts").cast("bigint").alias("total_payment_attempts"),
        F.coalesce("_collected", _zero()).cast("decimal(28,2)").alias("total_amount_collected"),
        F.coalesce("_refunded", _zero()).cast("decimal(28,2)").alias("total_amount_refunded"),
        F.col("failed_attempt_count").cast("bigint").alias("failed_attempt_count"),
        "first_attempt_at",
        "last_attempt_at",
        minutes.cast("bigint").alias("minutes_to_payment_success"),
        (F.col("total_payment_attempts") > 1).alias("had_payment_retry"),
    )


PRIMARY_PAYMENT_COLUMNS = [
    "order_id", "primary_payment_id", "primary_payment_method", "primary_payment_status",
    "total_payment_attempts", "failed_attempt_count", "first_attempt_at", "minutes_to_payment_success",
    "had_payment_retry",
]


def primary_payment(payments: DataFrame) -> DataFrame:
    """Per order id: primary attempt, attempt and failure counts, first attempt, minutes to success."""
    return payment_attempts(payments).select(*PRIMARY_PAYMENT_COLUMNS)


def payment_rollups(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row (voided included) with its primary payment and attempt summary.

    Orders without payments get false flags and NULL for every other payment column.
    """
    joined = orders.select("order_id", "order_total", "order_date", "_loaded_at").join(
        payment_attempts(payments), "order_id", "left"
    )
    has_payments = F.col("total_payment_attempts").isNotNull()
    collected = F.col("total_amount_collected")
    return joined.select(
        "order_id", "order_total", "order_date",
        "primary_payment_id", "primary_payment_method", "primary_payment_status", "primary_payment_amount",
        "primary_processed_at", "payment_is_successful", "payment_is_refunded",
        "total_payment_attempts", "total_amount_collected", "total_amount_refunded", "failed_attempt_count",
        "first_attempt_at", "last_attempt_at", "minutes_to_payment_success",
        (collected - F.col("total_amount_refunded")).alias("net_amount_collected"),
        F.coalesce(has_payments & (collected >= F.col("order_total")), F.lit(False)).alias("is_fully_paid"),
        F.coalesce(F.col("had_payment_retry"), F.lit(False)).alias("had_payment_retry"),
        "_loaded_at",
    )


# Landings of one order that tie on date, id, stamp and status are ordered by these.
SEQUENCE_TIES = ("order_total", "subtotal", "discount_amount", "tax_amount", "coupon_code")


def sequence_customer_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's non-voided order rows and carry gaps and running totals.

    Rows are ordered by order date (NULL last), order id, load stamp and status;
    NULL customer ids form one group.  Needs ``is_voided``, ``order_date``,
    ``order_id``, ``_loaded_at``, ``order_status``, ``net_revenue`` and
    ``is_completed_order``.
    """
    kept = orders.where(~F.col("is_voided"))
    ties = [F.col(c).asc_nulls_first() for c in ("_loaded_at", "order_status", *SEQUENCE_TIES) if c in orders.columns]
    seq = running_sequence(
        kept,
        "customer_id",
        "order_date",
        "order_id",
        ties,
        position="customer_order_number",
        previous_day="previous_order_date",
        running_sums={
            "running_lifetime_value": F.col("net_revenue").cast("decimal(28,2)"),
            "running_completed_order_count": F.col("is_completed_order").cast("bigint"),
        },
    )
    return seq.withColumns({
        "is_first_order": F.col("customer_order_number") == 1,
        "days_since_previous_order": F.datediff("order_date", "previous_order_date"),
        "running_lifetime_value": F.col("running_lifetime_value").cast("decimal(28,2)"),
        "running_completed_order_count": F.col("running_completed_order_count").cast("bigint"),
    })


ORDER_SEQUENCE_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "customer_order_number", "is_first_order",
    "previous_order_date", "days_since_previous_order", "running_lifetime_value", "running_completed_order_count",
]


def kept_orders(orders: DataFrame, payments: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Non-voided rows of the order payment summary, with ``more`` columns of the orders if asked for."""
    keep = ("is_voided", "is_returned", "coupon_code", "_loaded_at", *more)
    return order_payment_summary(orders, payments, keep=keep).where(~F.col("is_voided"))


def order_sequence_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Full sequenced rows of the order payment summary (non-voided orders only)."""
    return sequence_customer_orders(kept_orders(orders, payments))


def order_sequence(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The order sequence projected to its published columns."""
    return order_sequence_rows(orders, payments).select(*ORDER_SEQUENCE_COLUMNS)


def current_customers(customers: DataFrame) -> DataFrame:
    """The latest landed row of each customer id (ties broken on the other columns)."""
    from retail_engine.operators.cleaning import latest_per_key

    order = [F.col("_loaded_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("account_status", "email", "city", "full_name", "phone", "signup_date")
    ]
    return latest_per_key(customers, "customer_id", order)


def customer_order_history(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-voided enriched orders numbered per customer, with the customer's current profile.

    Customer attributes come from the customer's latest landed row, so repeated
    landings of a customer never multiply order rows.
    """
    seq = sequence_customer_orders(enriched)
    profile = current_customers(customers).select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "country_code",
        F.col("signup_date").alias("customer_signup_date"),
        F.col("account_status").alias("customer_account_status"),
    )
    # A NULL or hot customer id makes one large partition here; adaptive skew-join
    # splitting divides it across tasks (the left side of a left join can be split).
    joined = seq.join(profile, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_date", "order_status", "coupon_code",
        "subtotal", "discount_amount", "tax_amount", "order_total", "is_voided", "is_returned",
        "item_count", "total_units", "items_subtotal", "items_discount_total",
        "payment_attempt_count", "has_successfull_payment", "has_refund", "successfull_payment_method",
        "total_collected", "total_refunded", "net_revenue", "fulfilment_status", "days_to_resolution",
        "is_completed_order", "customer_order_number", "is_first_order", "previous_order_date",
        "days_since_previous_order", "running_lifetime_value", "running_completed_order_count",
        "customer_name", "customer_email", "country_code", "customer_signup_date", "customer_account_status",
        F.datediff("order_date", "customer_signup_date").alias("days_since_signup"),
        "_loaded_at",
    )
