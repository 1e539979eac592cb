"""Daily revenue kept current while orders and payments land.

A micro-batch looks up what is stored of the orders it touches, takes off what these counted for before and adds what
they count for now.  Only the days that this changes are summed up again, so a payment may come long before or
after its order.  All tables change together with the batch, and a batch that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.operators import reports
from retail_engine.operators.cleaning import clean_orders, clean_payments
from retail_engine.operators.orders import order_payment_summary
from retail_engine.plans.together import TablesTogether
from retail_engine.streaming.pipelines import file_stream

# Order ids of one stored folder; a batch reads only the folders of the orders it touches.
IDS_PER_FOLDER = 1 << 20
ORDER_DDL = "order_id BIGINT, customer_id BIGINT, order_date DATE, order_status STRING, order_total DECIMAL(18,2), ids BIGINT"
PAYMENT_DDL = "order_id BIGINT, payment_method STRING, payment_status STRING, payment_amount DECIMAL(18,2), ids BIGINT"
CHANGE_DDL = (
    "order_date DATE, customer_id BIGINT, orders BIGINT, totals BIGINT, gross_revenue DECIMAL(28,2), net_revenue DECIMAL(28,2), "
    "order_month DATE"
)
DAY_DDL = "order_date DATE, total_orders BIGINT, unique_customers BIGINT, gross_revenue DECIMAL(28,2), net_revenue DECIMAL(28,2), _totals BIGINT"
FOLDERS = {"orders": ["ids"], "payments": ["ids"], "changes": ["order_month"]}


def _columns(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(", ")]


def _counted(orders: DataFrame, payments: DataFrame, sign: int) -> DataFrame:
    """What completed orders add to their day and customer, or take off with a ``sign`` of -1."""
    done = order_payment_summary(orders, payments).where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    return done.select(
        "order_date", "customer_id", F.lit(sign).alias("orders"), (F.col("order_total").isNotNull().cast("int") * sign).alias("totals"),
        (F.coalesce("order_total", F.lit(0)) * sign).alias("gross_revenue"), (F.col("net_revenue") * sign).alias("net_revenue"),
    )


def _summed(changes: DataFrame) -> DataFrame:
    sums = {"orders": "bigint", "totals": "bigint", "gross_revenue": "decimal(28,2)", "net_revenue": "decimal(28,2)"}
    return changes.groupBy("order_date", "customer_id").agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])


class DailyRevenue:
    """The stored tables behind the daily figures, and the figures themselves."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """The published daily revenue KPIs after the last batch."""
        tables = TablesTogether(self.spark, self.path)
        kpis = tables.read("daily_revenue_kpis")
        return reports.running_revenue_kpis(tables.read("days", DAY_DDL)) if kpis is None else kpis

    def merge(self, landed: DataFrame, batch_id: int) -> None:
        """Count the orders that a batch of cleaned order and payment rows touches anew, unless it was merged before."""
        tables = TablesTogether(landed.sparkSession, self.path)
        if tables.run > batch_id:
            return
        landed.persist()
        try:
            orders = landed.where("is_order").select(*_columns(ORDER_DDL))
            payments = landed.where("not is_order").select(*_columns(PAYMENT_DDL))
            touched = landed.select("ids", "order_id").distinct()
            had_orders, had_payments = (
                tables.read(name, ddl).join(touched, ["ids", "order_id"], "left_semi") for name, ddl in (("orders", ORDER_DDL), ("payments", PAYMENT_DDL))
            )
            now = _counted(had_orders.unionByName(orders), had_payments.unionByName(payments), 1)
            changes = _summed(now.unionByName(_counted(had_orders, had_payments, -1)))
            changes = changes.where("orders != 0 or totals != 0 or gross_revenue != 0 or net_revenue != 0").withColumn("order_month", F.trunc("order_date", "month"))
            days = self._days(tables, changes.persist()).persist()
            published = {"days": days, "daily_revenue_kpis": reports.running_revenue_kpis(days)}
            tables.commit({"orders": orders, "payments": payments, "changes": changes}, published, FOLDERS, run=batch_id + 1)
            days.unpersist()
            changes.unpersist()
        finally:
            landed.unpersist()

    def _days(self, tables: TablesTogether, changes: DataFrame) -> DataFrame:
        """Sums per day, with the days in ``changes`` summed up again and those left without orders gone."""
        changed = changes.select("order_month", "order_date").distinct()
        before = tables.read("changes", CHANGE_DDL).join(changed, ["order_month", "order_date"], "left_semi")
        again = _summed(before.unionByName(changes)).groupBy("order_date").agg(
            F.sum("orders").alias("total_orders"),
            F.count_if(F.col("customer_id").isNotNull() & (F.col("orders") > 0)).alias("unique_customers"),
            F.when(F.sum("totals") > 0, F.sum("gross_revenue")).cast("decimal(28,2)").alias("gross_revenue"),
            F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
            F.sum("totals").alias("_totals"),
        )
        same = tables.read("days", DAY_DDL).join(changed, "order_date", "left_anti")
        return same.unionByName(again.where("total_orders > 0"))


def stream_daily_revenue(
    spark: SparkSession, orders_dir: str, payments_dir: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DailyRevenue:
    """Bring the daily figures up to date with all landed orders and payments, then stop."""
    table = DailyRevenue(spark, table_path)
    orders = clean_orders(file_stream(spark, orders_dir, "shop_orders", max_files)).withColumn("is_order", F.lit(True))
    payments = clean_payments(file_stream(spark, payments_dir, "shop_payments", max_files)).withColumn("is_order", F.lit(False))
    ids = F.floor(F.col("order_id") / IDS_PER_FOLDER)
    sides = [
        rows.withColumn("ids", ids).select("is_order", *_columns(ddl)) for rows, ddl in ((orders, ORDER_DDL), (payments, PAYMENT_DDL))
    ]
    landed = sides[0].unionByName(sides[1], allowMissingColumns=True)
    query = landed.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return table
