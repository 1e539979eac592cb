"""Data-quality checks.  Each returns the offending rows or values; an empty result passes.

Row-level checks over one table share a single scan: all NULL counts of a table
are one aggregation, and unique/accepted-value checks aggregate before reporting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_engine.functions.columns import utc_timestamp
from retail_engine.functions.frames import union_all

# Declared checks on the cleaned tables, by table name.
UNIQUE_COLUMNS = {
    "customers": ["customer_id", "email"],
    "orders": ["order_id"],
    "order_items": ["order_item_id"],
    "products": ["product_id", "sku"],
    "payments": ["payment_id"],
    "sessions": ["session_id"],
    "reviews": ["review_id"],
    "marketing_events": ["event_id"],
}

REQUIRED_COLUMNS = {
    "customers": ["customer_id", "email", "account_status", "signup_date", "country_code"],
    "orders": ["order_id", "customer_id", "order_status", "order_total", "order_date"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "products": ["product_id", "sku", "retail_price", "category", "is_active"],
    "payments": ["payment_id", "order_id", "payment_method", "payment_status", "payment_amount"],
    "sessions": ["session_id", "channel", "device_type", "did_convert"],
    "reviews": ["review_id", "product_id", "customer_id", "rating", "sentiment"],
    "marketing_events": ["event_id", "event_type", "occurred_at", "event_category"],
}

# Accepted values of coded columns (NULL passes).
ACCEPTED_VALUES = {
    ("customers", "account_status"): ["active", "churned", "suspended"],
    ("orders", "order_status"): ["pending", "placed", "shipped", "delivered", "returned", "cancelled"],
    ("payments", "payment_method"): ["credit_card", "paypal", "upi", "bank_transfer"],
    ("payments", "payment_status"): ["pending", "success", "failed", "refunded"],
    ("sessions", "channel"): ["organic", "paid_search", "email", "social", "direct"],
    ("reviews", "rating"): [1, 2, 3, 4, 5],
    ("reviews", "sentiment"): ["positive", "neutral", "negative"],
    ("marketing_events", "event_type"): [
        "page_view", "add_to_cart", "checkout_started", "purchase", "email_open", "email_click", "wishlist_add",
        "search",
    ],
    ("marketing_events", "event_category"): [
        "awareness", "consideration", "intent", "conversion", "retention", "other",
    ],
}

# The same for marts and lookups.
MART_REQUIRED = {
    "dim_customers": ["customer_id", "email", "full_name", "customer_segment", "customer_tier", "churn_status",
                      "lifetime_value"],
    "dim_products": ["product_id", "sku"],
    "fact_orders": ["order_id", "customer_id", "order_date", "order_status", "net_revenue", "is_first_order",
                    "loaded_at"],
    "daily_revenue": ["order_date", "net_revenue"],
    "cohort_retention": ["cohort_month", "months_since_first_order", "retention_rate_pct"],
    "channel_funnel": ["channel"],
    "ltv_distribution": ["customer_segment"],
    "country_codes": ["country_code"],
    "tax_rates": ["country_code", "tax_rate_pct"],
}
MART_ACCEPTED = {
    ("dim_customers", "customer_segment"): ["vip", "loyal", "potential", "new"],
    ("dim_customers", "customer_tier"): ["gold", "silver", "bronze", "starter", "no_purchase"],
    ("dim_customers", "churn_status"): ["churned", "at_risk", "active", "highly_active", "never_ordered"],
    ("dim_products", "performance_tier"): ["hero", "strong", "average", "weak", "no_sales"],
    ("dim_products", "price_tier"): ["premium", "mid_range", "value", "budget"],
    ("fact_orders", "order_status"): ["pending", "placed", "shipped", "delivered", "returned", "cancelled"],
    ("fact_orders", "delivery_speed"): ["same_day", "fast", "standard", "slow"],
}

# Child key -> parent key relationships between cleaned tables.
RELATIONSHIPS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
]

# Freshness thresholds in hours: (warn above, error above).
FRESHNESS_HOURS = {"default": (24, 48), "marketing_events": (6, 24)}


# Test name, column, and what a failing row satisfies.
RowCheck = tuple[str, str | None, Column]


def row_checks() -> dict[str, list[RowCheck]]:
    """Per table the tests that look at one row at a time.

    ``sequence`` stands for the numbered orders behind the order fact.
    """
    checks: dict[str, list] = {}
    for table, cols in {**REQUIRED_COLUMNS, **MART_REQUIRED}.items():
        checks[table] = [(f"not_null_{table}_{c}", c, F.col(c).isNull()) for c in cols]
    for (table, col), values in {**ACCEPTED_VALUES, **MART_ACCEPTED}.items():
        c = F.col(col)
        checks[table].append((f"accepted_values_{table}_{col}", col, c.isNotNull() & ~c.isin(list(values))))
    checks["dim_customers"].append(("customer_lifespan_positive", None, F.col("customer_lifespan_days") < 0))
    rating = F.col("rating")
    checks["reviews"].append(("valid_ratings", None, rating.isNull() | (rating < 1) | (rating > 5)))
    checks["sequence"] = [
        ("order_total_not_negative", None, F.col("order_total") < 0),
        ("positive_net_revenue", None, F.col("is_completed_order") & (F.col("net_revenue") < 0)),
    ]
    return checks


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return union_all(frames)


def check_unique(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values of declared unique columns seen more than once, with their counts."""
    frames = []
    for table, cols in columns.items():
        for col in cols:
            frames.append(
                tables[table]
                .where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"),
                    "occurrences",
                )
            )
    return _union(frames)


def check_not_null(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """NULL counts of required columns, one aggregation per table; only failing columns are reported."""
    frames = []
    for table, cols in columns.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        long = counts.unpivot([], list(cols), "column_name", "failures")
        frames.append(long.select(F.lit(table).alias("table_name"), "column_name", "failures"))
    return _union(frames).where(F.col("failures") > 0)


def check_accepted_values(
    tables: Mapping[str, DataFrame], accepted: Mapping[tuple[str, str], Sequence] = ACCEPTED_VALUES
) -> DataFrame:
    """Non-NULL values outside each accepted list, with their counts (exact comparison)."""
    frames = []
    for (table, col), values in accepted.items():
        c = F.col(col)
        frames.append(
            tables[table]
            .where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(col)
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_relationship(tables: Mapping[str, DataFrame], relationships: Sequence[tuple] = RELATIONSHIPS) -> DataFrame:
    """Non-NULL child key values with no parent row, with the number of child rows carrying them.

    Child keys are counted first, so a hot key reaches the anti join as a single row.
    """
    frames = []
    for child, ccol, parent, pcol in relationships:
        keys = (
            tables[child]
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
        )
        parents = tables[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull())
        frames.append(
            keys.join(parents, "value", "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.col("value").cast("bigint").alias("value"),
                "child_rows",
            )
        )
    return _union(frames)


def check_customer_lifespan(sequence: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose latest order date comes before their earliest (only on corrupted marts)."""
    span = sequence.groupBy("customer_id").agg(
        F.datediff(F.max("order_date"), F.min("order_date")).alias("customer_lifespan_days")
    )
    return (
        customers.select("customer_id")
        .join(span, "customer_id")
        .where(F.col("customer_lifespan_days") < 0)
        .select("customer_id", "customer_lifespan_days")
    )


def check_mart_lifespan(dim_customers: DataFrame) -> DataFrame:
    """Rows of a stored customer mart whose lifespan is negative (catches corrupted marts)."""
    return dim_customers.where(F.col("customer_lifespan_days") < 0).select("customer_id", "customer_lifespan_days")


def check_delivered_paid(sequence: DataFrame, primary: DataFrame) -> DataFrame:
    """Delivered orders whose primary payment is not a success, or that have no payment."""
    delivered = sequence.where(F.col("order_status") == "delivered")
    joined = delivered.join(primary.select("order_id", "primary_payment_status"), "order_id", "left")
    return joined.where(~F.col("primary_payment_status").eqNullSafe(F.lit("success"))).select(
        "order_id", "customer_id", "order_date", F.col("primary_payment_status").alias("payment_status")
    )


def check_one_first_order(sequence: DataFrame) -> DataFrame:
    """Customers (NULL included) with more than one first order."""
    return (
        sequence.where(F.col("is_first_order"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("first_order_count"))
        .where(F.col("first_order_count") > 1)
    )


def check_order_total(sequence: DataFrame) -> DataFrame:
    """Sequenced orders with a negative total; NULL totals pass."""
    return sequence.where(F.col("order_total") < 0).select("order_id", "customer_id", "order_total")


def check_overpayment(sequence: DataFrame, attempts: DataFrame, tolerance: float | str = "1.00") -> DataFrame:
    """Orders whose successful payments exceed the order total plus ``tolerance``."""
    tol = F.lit(str(tolerance)).cast("decimal(18,2)")
    joined = sequence.select("order_id", "order_total").join(
        attempts.select("order_id", "primary_payment_status", "total_amount_collected"), "order_id"
    )
    return joined.where(
        (F.col("primary_payment_status") == "success") & (F.col("total_amount_collected") > F.col("order_total") + tol)
    ).select(
        "order_id",
        "order_total",
        F.col("total_amount_collected").cast("decimal(28,2)").alias("total_amount_collected"),
        (F.col("total_amount_collected") - F.col("order_total")).cast("decimal(28,2)").alias("overage"),
    )


def check_net_revenue(sequence: DataFrame) -> DataFrame:
    """Completed sequenced orders with negative net revenue."""
    return sequence.where(F.col("is_completed_order") & (F.col("net_revenue") < 0)).select(
        "order_id", "customer_id", "net_revenue"
    )


def check_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews with a missing rating or one outside 1 to 5."""
    r = F.col("rating")
    return reviews.where(r.isNull() | (r < 1) | (r > 5)).select("review_id", "product_id", "customer_id", "rating")


def check_source_freshness(raws: Mapping[str, DataFrame], now: dt.datetime | str) -> DataFrame:
    """Age of each raw table's newest load stamp against its warn and error thresholds."""
    now_col = utc_timestamp(now)
    frames = []
    for name, df in raws.items():
        stamp = "_fetched_at" if name == "marketing_events" else "_loaded_at"
        warn, error = FRESHNESS_HOURS.get(name, FRESHNESS_HOURS["default"])
        newest = df.agg(F.max(stamp).alias("max_loaded_at"))
        age_us = F.unix_micros(now_col) - F.unix_micros("max_loaded_at")
        hour_us = 3_600_000_000
        age = F.floor(age_us / F.lit(hour_us)).cast("bigint")
        status = (
            F.when(age_us.isNull(), "error")
            .when(age_us > F.lit(error * hour_us), "error")
            .when(age_us > F.lit(warn * hour_us), "warn")
            .otherwise("pass")
        )
        frames.append(
            newest.select(F.lit(name).alias("table_name"), "max_loaded_at", age.alias("age_hours"), status.alias("status"))
        )
    return _union(frames)
