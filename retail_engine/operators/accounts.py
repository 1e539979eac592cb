"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.session import checkpoint_root


def _people(held: DataFrame) -> DataFrame:
    """(customer_id, person_id) of accounts that share emails, from distinct (customer_id, email).

    Each account points to a smaller one of its person, at first to itself.  In a pass every email finds the smallest
    account that its accounts' pointers lead to, and both these accounts and those they pointed to are moved there.
    Pointers get shorter and people merge until nothing moves, which takes few passes for chains of any length.
    An email of many accounts is one group with one minimum and never makes pairs.
    """
    checkpoint_root(held.sparkSession)
    held = held.checkpoint()
    pointers = held.select("customer_id", F.col("customer_id").alias("to")).distinct().checkpoint()
    while True:
        beyond = pointers.select(F.col("customer_id").alias("to"), F.col("to").alias("beyond"))
        ahead = pointers.join(beyond, "to").select("customer_id", "to", "beyond")
        near = held.join(ahead, "customer_id")
        met = near.join(near.groupBy("email").agg(F.min("beyond").alias("least")), "email")
        moves = met.select(F.explode(F.array("customer_id", "to")).alias("customer_id"), F.col("least").alias("to"))
        moved = ahead.select("customer_id", F.col("beyond").alias("to")).unionByName(moves).groupBy("customer_id").agg(F.min("to").alias("to")).checkpoint()
        same = moved.join(pointers, ["customer_id", "to"], "left_anti").isEmpty()
        pointers = moved
        if same:
            return pointers.select("customer_id", F.col("to").alias("person_id"))


def link_customer_accounts(customers: DataFrame, kept_orders: DataFrame) -> DataFrame:
    """Per customer id: its person, that person's accounts, and the lifetime value of all of them.

    Accounts are linked when any of their rows, old or new, hold the same email, and through others without limit.
    ``person_id`` is the person's smallest customer id.
    """
    held = customers.where("email != ''").select("customer_id", "email").distinct()
    shared = held.groupBy("email").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("email")
    people = _people(held.join(shared, "email", "left_semi").select("customer_id", "email"))
    value = kept_orders.groupBy("customer_id").agg(F.sum("net_revenue").alias("value"))
    accounts = (
        customers.select("customer_id").distinct().join(people, "customer_id", "left").join(value, "customer_id", "left")
        .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), "value")
    )
    persons = accounts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("person_lifetime_value"),
    )
    return accounts.join(persons, "person_id").select("customer_id", "person_id", "accounts", "person_lifetime_value")
