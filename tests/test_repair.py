"""Repair of the stored order fact.  All orders below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_engine.plans import repair
from retail_engine.plans.tables import read_latest, write_version

COLUMNS = "order_id bigint, customer_id bigint, order_date date, order_status string, net_revenue decimal(18,2)"
JAN, FEB, MAR, APR = (dt.date(2024, m, 5) for m in (1, 2, 3, 4))
LOADED, REPAIRED = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)


def orders(spark, *rows):
    made = [(i, 1, day, status, Decimal(revenue)) for i, day, status, revenue in rows]
    return spark.createDataFrame(made, COLUMNS).withColumn("order_month", F.trunc("order_date", "month"))


def store(table, fact):
    write_version(fact.withColumn("loaded_at", F.lit(LOADED)), table, ["order_month"])


def test_repair_writes_only_months_that_differ(spark, tmp_path):
    table = str(tmp_path / "fact")
    same = [(1, JAN, "paid", 5), (2, FEB, "paid", 5), (2, FEB, "paid", 5), (3, MAR, None, 1)]
    store(table, orders(spark, *same, (4, FEB, "pending", 0), (5, APR, "paid", 9), (6, MAR, "paid", 2), (7, None, "paid", 1), (7, None, "paid", 1)))
    correct = orders(spark, *same, (4, FEB, "paid", 7), (6, MAR, "paid", 2), (7, None, "paid", 1), (None, FEB, "paid", 3))
    found = {r.order_id: tuple(r)[1:] for r in repair.repair_order_fact(spark, table, correct, REPAIRED).collect()}
    assert found == {
        4: ("outdated", 1, 1, 0, 7), 5: ("surplus", 1, 0, 9, 0), 7: ("outdated", 2, 1, 2, 1), None: ("missing", 0, 1, 0, 3),
    }
    after = read_latest(spark, table)
    assert Counter(map(tuple, after.select(correct.columns).collect())) == Counter(map(tuple, correct.collect()))
    assert {r.order_id for r in after.where(F.col("loaded_at") == F.lit(REPAIRED)).collect()} == {4, 7, None}
    written = {r.order_id for r in after.where(F.col("_metadata.file_path").contains("v=000002")).collect()}
    assert written == {2, 4, 7, None}  # January and March stay the files they were
    assert repair.repair_order_fact(spark, table, correct, REPAIRED).isEmpty()
    # a month repaired before can be repaired again, up to an empty fact
    assert repair.repair_order_fact(spark, table, correct.where("order_id = 4"), REPAIRED).count() == 6
    assert [r.order_id for r in read_latest(spark, table).collect()] == [4]
    assert repair.repair_order_fact(spark, table, correct.where("false"), REPAIRED).count() == 1
    assert repair.repair_order_fact(spark, table, correct, REPAIRED).count() == 7


def test_failed_repair_leaves_the_fact_as_it_was(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "fact")
    store(table, orders(spark, (1, JAN, "paid", 5)))
    correct = orders(spark, (1, JAN, "paid", 5), (2, JAN, "paid", 5))
    with monkeypatch.context() as broken:
        broken.setattr("retail_engine.plans.tables.write_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair.repair_order_fact(spark, table, correct, REPAIRED)
    assert read_latest(spark, table).count() == 1
    assert repair.repair_order_fact(spark, table, correct, REPAIRED).count() == 1
    assert read_latest(spark, table).count() == 2


def test_first_repair_stores_the_whole_fact(spark, tmp_path):
    correct = orders(spark, (1, JAN, "paid", 5), (2, None, "paid", 5))
    assert [r.finding for r in repair.repair_order_fact(spark, str(tmp_path / "fact"), correct, REPAIRED).collect()] == ["missing"] * 2
    assert read_latest(spark, str(tmp_path / "fact")).count() == 2
