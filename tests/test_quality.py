"""Each check passes on clean rows and fires on planted faults; lookups and raw reads fail loudly.

All rows below are made up for the tests, some deliberately faulty.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from retail_engine.operators import quality
from retail_engine.schemas import schema_of
from retail_engine.sources import seeds
from retail_engine.sources.raw import SchemaMismatch, read_raw


def _seq(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, order_date date, order_status string, order_total decimal(18,2), "
        "net_revenue decimal(18,2), is_completed_order boolean, is_first_order boolean",
    )


GOOD = (1, 1, dt.date(2024, 1, 1), "delivered", Decimal("10.00"), Decimal("10.00"), True, True)


def test_row_checks_fire_only_on_faults(spark):
    good = _seq(spark, [GOOD])
    bad = _seq(spark, [GOOD, (2, 1, dt.date(2024, 1, 2), "placed", Decimal("-1.00"), Decimal("-3.00"), True, True),
                       (3, 2, None, "delivered", None, Decimal("0.00"), False, False)])
    assert quality.check_order_total(good).count() == 0
    assert [r.order_id for r in quality.check_order_total(bad).collect()] == [2]
    assert quality.check_net_revenue(good).count() == 0
    assert [r.order_id for r in quality.check_net_revenue(bad).collect()] == [2]
    assert quality.check_one_first_order(good).count() == 0
    assert [(r.customer_id, r.first_order_count) for r in quality.check_one_first_order(bad).collect()] == [(1, 2)]
    primary = spark.createDataFrame([(1, "success"), (3, "failed")], "order_id bigint, primary_payment_status string")
    assert quality.check_delivered_paid(good, primary).count() == 0
    assert [(r.order_id, r.payment_status) for r in quality.check_delivered_paid(bad, primary).collect()] == [
        (3, "failed")]


def test_overpayment_tolerance_is_one_unit(spark):
    seq = _seq(spark, [GOOD, (2,) + GOOD[1:]])
    attempts = spark.createDataFrame(
        [(1, "success", Decimal("11.00")), (2, "success", Decimal("11.01"))],
        "order_id bigint, primary_payment_status string, total_amount_collected decimal(28,2)")
    out = quality.check_overpayment(seq, attempts).collect()
    assert [(r.order_id, r.overage) for r in out] == [(2, Decimal("1.01"))]


def test_lifespan_check_catches_corrupted_history(spark):
    cust = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    ok = _seq(spark, [GOOD])
    assert quality.check_customer_lifespan(ok, cust).count() == 0
    dim = spark.createDataFrame([(1, 5), (2, 0)], "customer_id bigint, customer_lifespan_days int")
    assert quality.check_mart_lifespan(dim).count() == 0
    # A corrupted mart: the lifespan was written with its dates swapped.
    corrupted = spark.createDataFrame([(1, -5), (2, 0)], "customer_id bigint, customer_lifespan_days int")
    assert [(r.customer_id, r.customer_lifespan_days) for r in quality.check_mart_lifespan(corrupted).collect()] == [
        (1, -5)]


def test_declared_checks(spark):
    tables = {
        "customers": spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "customer_id bigint, email string"),
        "orders": spark.createDataFrame([(10, 1, "placed"), (11, 9, "lost")],
                                        "order_id bigint, customer_id bigint, order_status string"),
    }
    unique = quality.check_unique(tables, {"customers": ["customer_id", "email"]}).collect()
    assert [(r.column_name, r.value, r.occurrences) for r in unique] == [("customer_id", "1", 2)]
    nulls = quality.check_not_null(tables, {"customers": ["customer_id", "email"]}).collect()
    assert [(r.column_name, r.failures) for r in nulls] == [("email", 1)]
    bad = quality.check_accepted_values(tables, {("orders", "order_status"): ["placed"]}).collect()
    assert [(r.value, r.occurrences) for r in bad] == [("lost", 1)]
    orphans = quality.check_relationship(tables, [("orders", "customer_id", "customers", "customer_id")]).collect()
    assert [(r.value, r.child_rows) for r in orphans] == [(9, 1)]


def test_ratings_check(spark):
    reviews = spark.createDataFrame([(1, 1, 1, None), (2, 1, 1, 0), (3, 1, 1, 6), (4, 1, 1, 5)],
                                    "review_id bigint, product_id bigint, customer_id bigint, rating int")
    assert sorted(r.review_id for r in quality.check_ratings(reviews).collect()) == [1, 2, 3]


def test_freshness_thresholds(spark):
    now = dt.datetime(2024, 1, 3, 1, 0, 0)
    stamp = now - dt.timedelta(hours=25)
    orders = spark.createDataFrame([(stamp,)], "_loaded_at timestamp")
    events = spark.createDataFrame([(stamp,)], "_fetched_at timestamp")
    empty = spark.createDataFrame([], "_loaded_at timestamp")
    out = {r.table_name: (r.age_hours, r.status) for r in
           quality.check_source_freshness({"shop_orders": orders, "marketing_events": events, "shop_reviews": empty},
                                          now).collect()}
    assert out == {"shop_orders": (25, "warn"), "marketing_events": (25, "error"), "shop_reviews": (None, "error")}


def test_seed_load_rejects_bad_keys(spark):
    countries = spark.createDataFrame(
        [("IN", "India", "Asia", "Southern Asia", "INR", "Rupee"), ("SG", "Singapore", "Asia", "SE Asia", "SGD", "$")],
        schema_of("country_codes"))
    taxes = spark.createDataFrame([("IN", Decimal("18.00"), "GST", True)], schema_of("tax_rates"))
    out = {r.country_code: r.tax_rate_pct for r in seeds.load_seed_tables(countries, taxes).collect()}
    assert out == {"IN": Decimal("18.00"), "SG": None}
    with pytest.raises(seeds.SeedError):
        seeds.load_seed_tables(countries.unionByName(countries), taxes)
    with pytest.raises(seeds.SeedError):
        seeds.load_seed_tables(countries, spark.createDataFrame([("SG", None, "x", False)], schema_of("tax_rates")))


def test_raw_read_fails_on_missing_or_mistyped_column(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(os.path.join(root, "shop_products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, root, "shop_products")
    spark.createDataFrame([("1",)], "id string").write.parquet(os.path.join(root, "shop_reviews.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, root, "shop_reviews")


def test_small_daily_visitor_counts_are_exact(spark):
    from retail_engine.operators.events import approx_daily_unique_visitors

    # Made-up events: day one has 99 known visitors and one anonymous; day two 3000 known.
    rows = [(i, None, "2024-01-01 10:00:00") for i in range(99)] + [(None, "z", "2024-01-01 11:00:00")]
    rows += [(i, None, "2024-01-02 10:00:00") for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id bigint, anonymous_id string, t string").selectExpr(
        "customer_id", "anonymous_id", "cast(t as timestamp) AS occurred_at")
    out = {r.event_date.day: r for r in approx_daily_unique_visitors(df).collect()}
    assert (out[1].visitors, out[1].known_customers, out[1].events) == (100, 99, 100)
    assert abs(out[2].visitors - 3000) <= 150 and out[2].events == 3000


def test_seed_publish_writes_typed_tables(spark):
    out_root = tempfile.mkdtemp(prefix="seeds-")
    countries = spark.createDataFrame(
        [("IN", "India", "Asia", "Southern Asia", "INR", "Rupee")], schema_of("country_codes"))
    taxes = spark.createDataFrame([("IN", Decimal("18.00"), "GST", True)], schema_of("tax_rates"))
    seeds.publish_seed_tables(countries, taxes, out_root)
    assert spark.read.parquet(f"{out_root}/tax_rates").schema == schema_of("tax_rates")
    failed_root = tempfile.mkdtemp(prefix="seeds-")
    with pytest.raises(seeds.SeedError):
        seeds.publish_seed_tables(countries.unionByName(countries), taxes, failed_root)
    assert os.listdir(failed_root) == []


def test_lookup_csv_read_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="seed-csv-")
    with open(f"{folder}/tax_rates.csv", "w") as fh:
        fh.write("country_code,tax_rate_pct,tax_name,applies_to_digital_goods\nIN,18.00,GST,true\nSG,9.00,GST,false\n")
    df = seeds.read_seed_csv(spark, f"{folder}/tax_rates.csv", "tax_rates")
    assert df.schema == schema_of("tax_rates")
    assert {r.country_code: r.tax_rate_pct for r in df.collect()} == {"IN": Decimal("18.00"), "SG": Decimal("9.00")}
