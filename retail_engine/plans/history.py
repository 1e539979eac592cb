"""Type-2 customer history, versioned on account status, city and email."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_engine.functions.columns import utc_timestamp
from retail_engine.operators.cleaning import latest_per_key
from retail_engine.plans.tables import read_latest, write_version

TRACKED = ("account_status", "city", "email")
HISTORY_DDL = (
    "scd_id STRING, customer_id BIGINT, full_name STRING, email STRING, country_code STRING, city STRING, "
    "account_status STRING, is_active BOOLEAN, signup_date DATE, source_loaded_at TIMESTAMP, "
    "updated_at TIMESTAMP, valid_from TIMESTAMP, valid_to TIMESTAMP"
)
HISTORY_COLUMNS = [part.split()[0] for part in HISTORY_DDL.split(",")]
_VALUES = ["customer_id", "full_name", "email", "country_code", "city", "account_status", "is_active", "signup_date"]


def _latest_order():
    return [F.col("_loaded_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("account_status", "city", "email", "full_name", "country_code")
    ]


def _scd_id(customer_id, run_at) -> F.Column:
    return F.md5(F.concat(customer_id.cast("string"), F.lit("-"), F.date_format(run_at, "yyyy-MM-dd HH:mm:ss")))


def _version_rows(df: DataFrame, run_at) -> DataFrame:
    return df.select(
        _scd_id(F.col("customer_id"), run_at).alias("scd_id"),
        *_VALUES,
        F.col("_loaded_at").alias("source_loaded_at"),
        run_at.alias("updated_at"),
        run_at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def empty_history(spark: SparkSession) -> DataFrame:
    """An empty customer history with the declared columns."""
    return spark.createDataFrame([], HISTORY_DDL)


def snapshot_customers(history: DataFrame, customers: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """One snapshot run: open versions for new ids and for ids whose tracked values changed
    (NULL equal to NULL), closing the replaced versions at ``run_at``."""
    return snapshot_changes(history, customers, run_at)[0]


def snapshot_changes(history: DataFrame, customers: DataFrame, run_at: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """(history after the run, versions the run opens)."""
    r = utc_timestamp(run_at)
    current = latest_per_key(customers, "customer_id", _latest_order())
    open_rows = history.where(F.col("valid_to").isNull())
    opened = open_rows.select("customer_id", *[F.col(c).alias(f"_o_{c}") for c in TRACKED], F.lit(True).alias("_open"))
    cmp = current.join(opened, "customer_id", "left")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    is_new = F.col("_open").isNull()
    changed = cmp.where(is_new | ~same)
    new_versions = _version_rows(changed, r)
    closing_ids = cmp.where(~is_new & ~same).select("customer_id", F.lit(True).alias("_close"))
    still = open_rows.join(closing_ids, "customer_id", "left").select(
        *[F.when(F.col("_close"), r).otherwise(F.col("valid_to")).alias("valid_to") if c == "valid_to" else F.col(c)
          for c in HISTORY_COLUMNS]
    )
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    opened = new_versions.select(*HISTORY_COLUMNS)
    return closed.unionByName(still).unionByName(opened), opened


def snapshot_customer_status(
    spark: SparkSession, table_root: str, customers: DataFrame, run_at: dt.datetime | str
) -> DataFrame:
    """Run the snapshot against the stored history and store the result as a new version.

    A run changes the history exactly when it opens a version (closing one always
    comes with opening its successor), so nothing is written otherwise and reruns on
    unchanged input leave the stored history as it is.
    """
    stored = read_latest(spark, table_root)
    history = empty_history(spark) if stored is None else stored.select(*HISTORY_COLUMNS)
    result, opened = snapshot_changes(history, customers, run_at)
    if stored is None or not opened.isEmpty():
        write_version(result, table_root)
    return read_latest(spark, table_root).select(*HISTORY_COLUMNS)


def replay_customer_history(customers: DataFrame) -> DataFrame:
    """The history after one snapshot per load day of the append-only customer table.

    Set-based equivalent of the daily runs: the run at the end of day d sees each id's
    latest row loaded by then, so a version opens at the end of every day whose last
    row differs (NULL-safe) in a tracked column from the id's previous day-last row.
    """
    daily = latest_per_key(
        customers.withColumn("_day", F.to_date("_loaded_at")), ["customer_id", "_day"], _latest_order()
    )
    w = Window.partitionBy("customer_id").orderBy("_day")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    versions = daily.withColumn("_opens", first | ~same).where(F.col("_opens"))
    run_at = F.date_add("_day", 1).cast("timestamp")
    rows = versions.withColumn("_run_at", run_at)
    return rows.select(
        _scd_id(F.col("customer_id"), F.col("_run_at")).alias("scd_id"),
        *_VALUES,
        F.col("_loaded_at").alias("source_loaded_at"),
        F.col("_run_at").alias("updated_at"),
        F.col("_run_at").alias("valid_from"),
        F.lead("_run_at").over(Window.partitionBy("customer_id").orderBy("_run_at")).alias("valid_to"),
    )
