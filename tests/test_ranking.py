"""The range-partitioned rank and sequence agree with plain single-group windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_engine.operators.ranking import global_row_number, ntile_bucket, running_sequence


@pytest.mark.parametrize("n", list(range(1, 41)) + [97, 101])
def test_bucket_formula_matches_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    out = df.select(
        ntile_bucket(F.col("r"), F.lit(n), 4).alias("mine"), F.ntile(4).over(Window.orderBy("r")).alias("spark")
    ).collect()
    assert all(row.mine == row.spark for row in out)


def _hot_rows(seed: int, n: int = 600):
    # Made-up orders: one customer holds about a third of the rows, a few have NULL ids.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 0 if rnd.random() < 0.34 else (None if rnd.random() < 0.05 else rnd.randint(1, 40))
        day = rnd.randint(1, 28) if rnd.random() > 0.05 else None
        rows.append((i, cust, day, Decimal(rnd.randint(-500, 5000)) / 100, rnd.random() < 0.5))
    return rows


@pytest.mark.parametrize("seed,ids_per_step", [(1, 3), (2, 7), (3, 1), (4, 10**9)])
def test_running_sequence_matches_window(spark, seed, ids_per_step):
    df = spark.createDataFrame(
        _hot_rows(seed), "order_id bigint, customer_id bigint, day int, net decimal(18,2), done boolean"
    )
    order = [F.col("day").asc_nulls_last(), F.col("order_id").asc()]
    mine = running_sequence(
        df, "customer_id", "day", "order_id", [], position="pos", previous_day="prev_day",
        running_sums={"run_net": F.col("net").cast("decimal(28,2)"), "run_done": F.col("done").cast("bigint")},
        ids_per_step=ids_per_step,
    )
    w = Window.partitionBy("customer_id").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select(
        "order_id", F.row_number().over(w).alias("pos"), F.lag("day").over(w).alias("prev_day"),
        F.sum("net").over(upto).alias("run_net"), F.sum(F.col("done").cast("bigint")).over(upto).alias("run_done"),
    )
    got = {r.order_id: (r.pos, r.prev_day, r.run_net, r.run_done) for r in mine.collect()}
    want = {r.order_id: (r.pos, r.prev_day, r.run_net, r.run_done) for r in expected.collect()}
    assert got == want


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = [(i, random.Random(i).randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    ranked, total = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], name="rk", partitions=9)
    got = sorted((r.rk, r.v, r.id) for r in ranked.collect())
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == sorted((v, i) for i, v in rows)
    assert total.first().n == 500


def test_keyed_left_join_equals_plain_left_join(spark):
    from retail_engine.functions.frames import left_join_keyed

    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d"), (9, "e")], "k bigint, v string")
    right = spark.createDataFrame([(1, 10), (2, 20), (2, 21)], "k bigint, w int")
    got = sorted(map(tuple, left_join_keyed(left, right, "k").select("k", "v", "w").collect()), key=repr)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "v", "w").collect()), key=repr)
    assert got == want
