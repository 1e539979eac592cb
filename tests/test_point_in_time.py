"""Joins over time and account links against plain loops.  All customers, orders and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from retail_engine.operators.accounts import link_customer_accounts
from retail_engine.operators.point_in_time import join_latest_before, match_orders_to_history

START = dt.datetime(2024, 1, 1)


def test_latest_before_matches_a_nested_loop(spark):
    """Customer 1 is busy; times repeat, and matches may lie many steps back."""
    rng = random.Random(7)

    def some(n, last):
        return [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [START + dt.timedelta(hours=rng.randrange(last))] * 9), i) for i in range(n)]

    rows, events = some(400, 2000), some(60, 1500)
    left = spark.createDataFrame(rows, "customer long, at timestamp, id int")
    right = spark.createDataFrame(events, "customer long, since timestamp, number int")
    found = {r.id: r.number for r in join_latest_before(left, right, "customer", "at", "since", ["number"], ["number"], step_seconds=7200).collect()}
    assert len(found) == len(rows)
    for customer, at, i in rows:
        before = [(since, n) for c, since, n in events if None not in (customer, at, since) and c == customer and since <= at]
        assert found[i] == (max(before)[1] if before else None)


def test_order_takes_the_version_in_force(spark):
    day = [START + dt.timedelta(days=i) for i in range(6)]
    history = spark.createDataFrame(
        [(1, "new", "A", "DE", day[1], day[2]), (1, "active", "B", "DE", day[2], day[3]), (1, "closed", "C", "DE", day[4], None)],
        "customer_id long, account_status string, city string, country_code string, valid_from timestamp, valid_to timestamp",
    )
    orders = spark.createDataFrame([(i, 1, t) for i, t in enumerate(day)] + [(9, None, day[5]), (10, 2, day[5]), (11, 1, None), (0, 1, day[0])],
                                   "order_id long, customer_id long, created_at timestamp")
    found = sorted((r.order_id, r.account_status or "", r.current_status or "") for r in match_orders_to_history(orders, history).collect())
    now = "closed"
    assert found == [(0, "", now), (0, "", now), (1, "new", now), (2, "active", now), (3, "", now), (4, "closed", now), (5, "closed", now),
                     (9, "", ""), (10, "", ""), (11, "", now)]


def _linked(spark, rows):
    customers = spark.createDataFrame(rows, "customer_id long, email string")
    orders = spark.createDataFrame([(c, "1.50") for c, _ in rows[::2]], "customer_id long, amount string")
    return link_customer_accounts(customers, orders.select("customer_id", F.col("amount").cast("decimal(18,2)").alias("net_revenue")))


def test_accounts_of_long_chains_and_of_one_common_email(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100, 400), 120)
    rows = [(c, f"chain{i + j}") for i, c in enumerate(chain) for j in (0, 1)]
    rows += [(c, "desk@shop") for c in range(1000, 3000)] + [(5, None), (6, ""), (7, ""), (8, "own"), (8, "own")]
    found = {r.customer_id: (r.person_id, r.accounts) for r in _linked(spark, rows).collect()}
    assert {found[c] for c in chain} == {(min(chain), len(chain))}
    assert {found[c] for c in range(1000, 3000)} == {(1000, 2000)}
    assert [found[c] for c in (5, 6, 7, 8)] == [(5, 1), (6, 1), (7, 1), (8, 1)]


def test_random_accounts(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(300), f"e{rng.randrange(330)}") for _ in range(420)]
    person = {c: c for c, _ in rows}
    for _ in range(len(person)):
        for email in {e for _, e in rows}:
            group = [c for c, e in rows if e == email]
            least = min(person[c] for c in group)
            person.update({c: least for c in group})
    value = {p: 0 for p in person.values()}
    for c, _ in rows[::2]:
        value[person[c]] += 1.5
    found = {r.customer_id: (r.person_id, float(r.person_lifetime_value)) for r in _linked(spark, rows).collect()}
    assert found == {c: (p, value[p]) for c, p in person.items()}
