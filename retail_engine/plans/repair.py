"""Repair of the stored order fact where incremental loads missed orders or left them out of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from retail_engine.functions.columns import utc_timestamp
from retail_engine.plans.tables import read_latest, replace_partitions
from retail_engine.session import checkpoint_root

MONTH = "order_month"


def compare_orders(stored: DataFrame, correct: DataFrame) -> DataFrame:
    """Orders whose rows differ between two facts of the same columns, with the order months that differ.

    Rows agree when all columns do, NULL equal to NULL, and each stands on both sides equally often.  Equal rows are
    counted before they meet by order, so an id that very many rows share is spread over tasks.
    """
    columns = correct.columns
    sides = stored.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_c")).unionByName(
        correct.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_c"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    differs = F.col("_s") != F.col("_c")

    def revenue(side: str):
        total = F.sum(F.col("net_revenue") * F.col(side).cast("decimal(10,0)"))
        return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")

    found = rows.groupBy("order_id").agg(
        F.sum("_s").alias("stored_rows"),
        F.sum("_c").alias("correct_rows"),
        revenue("_s").alias("stored_revenue"),
        revenue("_c").alias("correct_revenue"),
        # a struct, since sets leave out NULL
        F.collect_set(F.when(differs, F.struct(MONTH))).alias("months"),
    )
    finding = F.when(F.col("stored_rows") == 0, "missing").when(F.col("correct_rows") == 0, "surplus").otherwise("outdated")
    return found.where(F.size("months") > 0).select(
        "order_id", finding.alias("finding"), "stored_rows", "correct_rows", "stored_revenue", "correct_revenue", "months"
    )


def repair_order_fact(spark: SparkSession, table_root: str, correct: DataFrame, repaired_at: dt.datetime | str) -> DataFrame:
    """Bring the stored fact at ``table_root`` in line with ``correct``; one row per order that differed.

    ``correct`` has the stored columns without ``loaded_at``.  An order is ``missing`` from the stored fact, ``surplus``
    in it, or ``outdated``.  Only order months with a difference are written; in these, orders that agree keep their
    load stamp and the others get ``repaired_at``.  The repair becomes visible when all is written, or not at all.
    """
    checkpoint_root(spark)
    schema = StructType([*correct.schema.fields, StructField("loaded_at", TimestampType())])
    stored = read_latest(spark, table_root, schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    found = compare_orders(stored, correct).checkpoint()
    months = [r[0] for r in found.select(F.explode("months").alias("m")).select(f"m.{MONTH}").distinct().collect()]
    if months:
        dated = [m for m in months if m is not None]
        changed = F.col(MONTH).isin(dated) if dated else F.lit(False)
        if None in months:
            changed = changed | F.col(MONTH).isNull()
        wrong = found.select(F.col("order_id").alias("_wrong"))
        is_wrong = F.col("order_id").eqNullSafe(F.col("_wrong"))
        kept = stored.where(changed).join(wrong, is_wrong, "left_anti")
        mended = correct.where(changed).join(wrong, is_wrong, "left_semi").withColumn("loaded_at", utc_timestamp(repaired_at))
        replace_partitions(kept.unionByName(mended), table_root, MONTH, months)
    return found.drop("months")
