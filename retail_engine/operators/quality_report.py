"""One report over every declared and hand-written data test: failure count and status per test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.functions.frames import union_all
from retail_engine.operators import orders, quality
from retail_engine.plans.build import ShopModel
from retail_engine.sources.raw import read_table

# Declared tests on marts and lookups, beside those on the cleaned tables in ``quality``.
MART_UNIQUE = {
    "dim_customers": ["customer_id", "email"],
    "dim_products": ["product_id", "sku"],
    "fact_orders": ["order_id"],
    "daily_revenue": ["order_date"],
    "channel_funnel": ["channel"],
    "country_codes": ["country_code"],
    "tax_rates": ["country_code"],
}
MART_RELATIONSHIPS = [("fact_orders", "customer_id", "dim_customers", "customer_id")]


def _rows(spark: SparkSession, rows: list[tuple[str, str, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "test_name string, table_name string, column_name string")


def _table_counts(table: str, df: DataFrame, checks: list[tuple[str, str | None, F.Column]]) -> DataFrame:
    """Failure counts of several row-level checks on one table, in a single aggregation."""
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("test_name"), F.lit(col).cast("string").alias("column_name"),
                 F.col(f"c{i}").alias("failures"))
        for i, (name, col, _) in enumerate(checks)
    ]))
    return counts.select(stacked.alias("t")).select(
        "t.test_name", F.lit(table).alias("table_name"), "t.column_name", "t.failures"
    )


def _unique_counts(spark: SparkSession, table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of repeated non-NULL values per declared unique column, one grouping pass per table."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    repeated = (
        pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    )
    names = _rows(spark, [(f"unique_{table}_{c}", table, c) for c in cols])
    return names.join(repeated, "column_name", "left").select(
        "test_name", "table_name", "column_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )


def _single(spark: SparkSession, name: str, table: str, column: str | None, failing: DataFrame,
            weight: str | None = None) -> DataFrame:
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return failing.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("test_name"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"), "failures",
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All data tests over the tables under ``root``, one row per test."""
    m = ShopModel(spark, root)
    # Every table below is read by many checks: keep them for the duration of the report.
    m.keep("customers", "orders", "order_items", "products", "payments", "sessions", "reviews", "marketing_events",
           "sequence", "dim_customers", "fact")
    try:
        return _report(spark, root, m).checkpoint(eager=True)
    finally:
        m.release()


def _report(spark: SparkSession, root: str, m: ShopModel) -> DataFrame:
    tables = {
        "customers": m.customers, "orders": m.orders, "order_items": m.order_items, "products": m.products,
        "payments": m.payments, "sessions": m.sessions, "reviews": m.reviews, "marketing_events": m.marketing_events,
        "dim_customers": m.dim_customers, "dim_products": m.dim_products, "fact_orders": m.fact,
        "daily_revenue": m.daily_revenue, "cohort_retention": m.cohort_retention, "channel_funnel": m.channel_funnel,
        "ltv_distribution": m.ltv_distribution,
        "country_codes": read_table(spark, root, "country_codes"), "tax_rates": read_table(spark, root, "tax_rates"),
    }
    seq = m.sequence
    row_checks = quality.row_checks()
    parts = []
    for table, checks in row_checks.items():
        df = seq if table == "sequence" else tables[table]
        label = "fact_orders" if table == "sequence" else table
        parts.append(_table_counts(label, df, checks))
    unique = {}
    for t, cols in {**quality.UNIQUE_COLUMNS}.items():
        unique[t] = list(cols)
    for t, cols in MART_UNIQUE.items():
        unique[t] = list(dict.fromkeys(unique.get(t, []) + cols))
    for table, cols in unique.items():
        parts.append(_unique_counts(spark, table, tables[table], cols))
    for rel in quality.RELATIONSHIPS + MART_RELATIONSHIPS:
        orphans = quality.check_relationship(tables, [rel])
        parts.append(_single(spark, f"relationship_{rel[0]}_{rel[1]}_to_{rel[2]}", rel[0], rel[1], orphans,
                             "child_rows"))
    primary = orders.primary_payment(m.payments)
    parts += [
        _single(spark, "delivered_orders_have_payment", "fact_orders", None, quality.check_delivered_paid(seq, primary)),
        _single(spark, "one_first_order_per_customer", "fact_orders", None, quality.check_one_first_order(seq)),
        _single(spark, "payment_not_exceed_order", "fact_orders", None, quality.check_overpayment(seq, m.attempts)),
    ]
    report = union_all(parts)
    return report.withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass"))
