"""Exact global ranks and per-key running sequences that never funnel one group into one task.

A plain ``Window.orderBy(...)`` without a partition runs in a single task, and a
``Window.partitionBy(key)`` puts a hot key (one shared account can hold a third of
all orders) into one task.  The global rank range-partitions on the full sort order
and pins the partitions in the shared checkpoint folder; the running sequence works
in steps of a key's days.  Both then add what came before from a small summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.session import checkpoint_root

_PART = "_part"
_POS = "_pos"


def _pinned_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Number rows 1..n by ``order`` (which must be a total order for stable results).

    Returns the numbered rows and a one-row frame holding ``n``.
    """
    pinned = _pinned_ranges(df, order, partitions)
    counts = pinned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        _PART,
        (F.coalesce(F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .alias("_offset"),
    )
    first_pos = pinned.groupBy(_PART).agg(F.min(_POS).alias("_first_pos"))
    numbered = (
        pinned.join(F.broadcast(offsets), _PART)
        .join(F.broadcast(first_pos), _PART)
        .withColumn(name, F.col("_offset") + (F.col(_POS) - F.col("_first_pos")) + F.lit(1))
        .drop(_PART, _POS, "_offset", "_first_pos")
    )
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))
    return numbered, total


def ntile_bucket(rank: Column, n: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of rank ``r`` among ``n``, larger buckets first (as ``ntile``)."""
    q = F.floor(n / F.lit(buckets)).cast("bigint")
    m = (n - q * F.lit(buckets)).cast("bigint")
    big = m * (q + F.lit(1))
    in_big = F.floor((rank - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    in_small = m + F.floor(F.try_divide(rank - F.lit(1) - big, q)) + F.lit(1)
    return F.when(rank <= big, in_big).otherwise(in_small).cast("int")


# Order ids that one step of a running sequence covers; bounds the rows of one key and day in a task.
IDS_PER_STEP = 1 << 20


def running_sequence(
    df: DataFrame,
    key: str,
    day: str,
    number: str,
    ties: Sequence[Column],
    *,
    position: str,
    previous_day: str,
    running_sums: dict[str, Column],
    ids_per_step: int = IDS_PER_STEP,
) -> DataFrame:
    """Per-key row position, the previous row's ``day`` and running sums, ordered by day (NULL last), number and ties.

    The result equals ``row_number``, ``lag`` and running ``sum`` over one window per key, but no
    task ever holds a whole key: rows are numbered within a step (a key's rows of one day and
    a range of ``ids_per_step`` numbers), and a second window over the steps' totals
    gives what came before each.
    """
    step = F.floor(F.col(number) / ids_per_step)
    staged = df.withColumns({"_step": step, **{f"_x_{name}": expr for name, expr in running_sums.items()}})
    inside = Window.partitionBy(key, day, "_step").orderBy(F.col(number).asc(), *ties)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumns({
        "_local": F.row_number().over(inside), **{f"_run_{name}": F.sum(f"_x_{name}").over(upto) for name in running_sums},
    })
    totals = staged.groupBy(key, day, "_step").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(f"_x_{name}").alias(f"_sum_{name}") for name in running_sums]
    )
    steps = Window.partitionBy(key).orderBy(F.col(day).asc_nulls_last(), F.col("_step").asc())
    before = steps.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_key"), F.col(day).alias("_day"), F.col("_step").alias("_at"),
        F.lag(day).over(steps).alias("_last_day"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in running_sums],
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(day).eqNullSafe(F.col("_day")) & F.col("_step").eqNullSafe(F.col("_at"))
    return local.join(offsets, same).select(
        *df.columns,
        (F.col("_before") + F.col("_local")).cast("int").alias(position),
        F.when(F.col("_local") == 1, F.col("_last_day")).otherwise(F.col(day)).alias(previous_day),
        *[(F.col(f"_off_{name}") + F.col(f"_run_{name}")).alias(name) for name in running_sums],
    )
