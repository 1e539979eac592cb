"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls.  Each reads what it needs from
``root`` (``<root>/<table>.parquet``) and returns a DataFrame; jobs that keep state
(incremental fact, customer history, ingest state, streams) store it under a fresh
folder of the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.functions import money
from retail_engine.functions.keys import add_surrogate_key
from retail_engine.operators import accounts, checkouts, customers, events, facts, orders, point_in_time, products, quality, quarantine, reports
from retail_engine.plans import build, catch_up, history, incremental, ingest, refresh, repair
from retail_engine.plans.build import DEFAULT_AS_OF, DEFAULT_LOADED_AT, ShopModel
from retail_engine.plans.tables import write_version
from retail_engine.plans.together import TablesTogether
from retail_engine.session import job, scratch_dir
from retail_engine.sources import feed, seeds
from retail_engine.sources.raw import read_raw, read_table

# Clock used by the freshness report when no check time is given.
DEFAULT_CHECK_TIME = dt.datetime(2025, 5, 1, 0, 0, 0)
# Run start used for the watermark window when none is given.
DEFAULT_RUN_START = dt.datetime(2025, 1, 1, 0, 0, 0)

# Runs of the regular refresh when none are given.
REFRESH_TIMES = ("2024-04-01 00:00:00", "2024-10-01 00:00:00", "2026-01-01 00:00:00")

RAW_SHOP_TABLES = (
    "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments", "shop_sessions",
    "shop_reviews", "marketing_events",
)


def _model(spark: SparkSession, root: str) -> ShopModel:
    return ShopModel(spark, root)


def _clean_tables(m: ShopModel) -> dict[str, DataFrame]:
    return {
        "customers": m.customers, "orders": m.orders, "order_items": m.order_items, "products": m.products,
        "payments": m.payments, "sessions": m.sessions, "reviews": m.reviews, "marketing_events": m.marketing_events,
    }


# Cleaning -----------------------------------------------------------------------

@job
def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers typed and normalised, one row per landed row."""
    return _model(spark, root).customers


@job
def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with dates in four layouts parsed, statuses normalised, amounts and void flags; repeats kept."""
    return _model(spark, root).orders


@job
def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, latest landing per line id, with amounts and the line total."""
    return _model(spark, root).order_items


@job
def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts with normalised method, status and currency, amount and outcome flags."""
    return _model(spark, root).payments


@job
def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue with normalised names and categories, prices, margin and active flag."""
    return _model(spark, root).products


@job
def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with trimmed text, sentiment from the rating, parsed date and verified flag."""
    return _model(spark, root).reviews


@job
def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions with parsed times, duration, normalised channel and device, and conversion flag."""
    return _model(spark, root).sessions


@job
def clean_marketing_events(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events, latest delivery per event id, typed with month, customer type and category."""
    return _model(spark, root).marketing_events


ORDER_CENT_COLUMNS = {
    "subtotal_cents": "subtotal", "discount_cents": "discount_amount", "tax_cents": "tax_amount",
    "total_cents": "order_total",
}


@job
def convert_cents(spark: SparkSession, root: str, precision: int = 2) -> DataFrame:
    """The order cent columns as decimal amounts rounded to ``precision`` places."""
    converted = money.convert_cents(read_raw(spark, root, "shop_orders"), ORDER_CENT_COLUMNS, precision)
    return converted.select("id", *ORDER_CENT_COLUMNS.values())


@job
def order_item_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with an MD5 surrogate key built from order id and product id."""
    raw = read_raw(spark, root, "shop_order_items").select("id", "order_id", "product_id")
    return add_surrogate_key(raw, ["order_id", "product_id"], "item_key")


@job
def read_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders exactly as stored, read with the declared schema (fails on a schema mismatch)."""
    return read_raw(spark, root, "shop_orders")


@job
def load_seed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Check and publish the country and tax lookups; returns countries with their tax rate."""
    countries, taxes = seeds.read_seeds(spark, root)
    return seeds.publish_seed_tables(countries, taxes, scratch_dir(spark, "seeds"))


# Order, customer and product marts ----------------------------------------------

@job
def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with item totals, payment outcome, net revenue, fulfilment and completion."""
    return _model(spark, root).enriched


@job
def payment_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its primary payment attempt and a summary of all attempts."""
    return _model(spark, root).rollups


@job
def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Non-voided orders numbered per customer, with gaps, running value and customer profile."""
    return _model(spark, root).history


@job
def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: lifetime value, quartile segment, preferred payment method and review habits."""
    return _model(spark, root).lifetime


@job
def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension: lifetime figures plus tenure, value tier, churn status and reviewer flag."""
    return _model(spark, root).dim_customers


@job
def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: sales, profit, price and performance tiers, review score and quality alert."""
    return _model(spark, root).dim_products


@job
def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The wide order fact: calendar, customer, payment and delivery-speed attributes and a load stamp."""
    return _model(spark, root).fact


@job
def order_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order row: payment attempts, collected and refunded amounts, net revenue, completion."""
    m = _model(spark, root)
    return orders.order_payment_summary(m.orders, m.payments)


@job
def primary_payment(spark: SparkSession, root: str) -> DataFrame:
    """Per order id: the primary payment attempt, attempt and failure counts, minutes to success."""
    return orders.primary_payment(_model(spark, root).payments)


@job
def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Non-voided order rows numbered per customer with previous date, gap and running totals."""
    return _model(spark, root).sequence.select(*orders.ORDER_SEQUENCE_COLUMNS)


@job
def customer_value_tiers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer row: lifetime value, exact quartile, segment, tier and churn status."""
    m = _model(spark, root)
    return customers.customer_value_tiers(m.kept_orders, m.customers, as_of)



@job
def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: orders, units, revenue, gross profit and tiers over every order line."""
    m = _model(spark, root)
    return products.product_sales_summary(m.products, m.order_items)


@job
def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten products with the highest line revenue, with units sold."""
    return products.top_products(product_sales_summary(spark, root), k)


@job
def ltv_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact lifetime-value quartile of every customer id that has orders."""
    return customers.ltv_quartiles(_model(spark, root).kept_orders)


# Reports --------------------------------------------------------------------------

@job
def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs of completed orders with payment mix, month-to-date totals and a 7-row average."""
    m = _model(spark, root)
    return reports.daily_revenue(facts.with_payments(orders.customer_order_history(m.enriched, m.customers), m.attempts))


@job
def daily_revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per day: completed orders, customers, revenue, average order value, month-to-date, 7-row average."""
    return reports.daily_revenue_kpis(_model(spark, root).kept_orders)


@job
def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first completed order."""
    return reports.cohort_retention(_model(spark, root).kept_orders)


@job
def ltv_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customer value, churn and revenue share per segment, tier and country."""
    return _model(spark, root).ltv_distribution


@job
def channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion and revenue per channel, with campaign funnel counts matched by name."""
    m = _model(spark, root)
    return reports.channel_funnel(m.sessions, m.sequence, m.campaign_funnel)


@job
def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel step counts, revenue and step rates per campaign and event month."""
    return _model(spark, root).campaign_funnel


@job
def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per session channel: sessions, conversions, rate, revenue of completed orders, mobile share."""
    m = _model(spark, root)
    return reports.channel_conversion(m.sessions, m.kept_orders)


@job
def utm_campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion per UTM source, medium and campaign."""
    return reports.utm_campaign_conversion(_model(spark, root).sessions)


@job
def revenue_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed net revenue, orders and customers per world region and order month."""
    m = _model(spark, root)
    return reports.revenue_by_region_month(m.kept_orders, m.customers, read_table(spark, root, "country_codes"))


@job
def payment_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per first-attempt month and primary method: retries, failures, paid share, minutes to success."""
    return reports.payment_retry_outcomes(_model(spark, root).attempts)


@job
def review_sentiment_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per product category and review month: reviews, average rating and sentiment shares."""
    m = _model(spark, root)
    return reports.review_sentiment_by_category(m.reviews, m.products)


@job
def restate_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per day: completed orders and revenue over every landed row, and with each order in its newest state only."""
    m = _model(spark, root)
    return reports.restate_daily_revenue(m.orders, m.payments)


@job
def tax_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Per country and month: tax charged on completed orders beside what the country's rate gives."""
    m = _model(spark, root)
    kept = orders.kept_orders(m.orders, m.payments, ("subtotal", "discount_amount", "tax_amount"))
    return reports.tax_by_country_month(kept, m.customers, read_table(spark, root, "tax_rates"))


@job
def attribute_revenue_to_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: completed orders whose customer it reached last before the order, and their revenue."""
    m = _model(spark, root)
    sequence = orders.sequence_customer_orders(orders.kept_orders(m.orders, m.payments, ("created_at",)))
    return point_in_time.attribute_revenue(sequence, m.marketing_events)


@job
def match_orders_to_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with the customer's status, city and country when it was placed, and the status today."""
    m = _model(spark, root)
    return point_in_time.match_orders_to_history(m.orders, history.replay_customer_history(m.customers))


@job
def link_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: the person it belongs to by shared emails, and that person's accounts and lifetime value."""
    m = _model(spark, root)
    return accounts.link_customer_accounts(m.customers, m.kept_orders)


@job
def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance would give."""
    return products.products_bought_together(_model(spark, root).order_items)


@job
def find_abandoned_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts of known customers that no purchase followed within a day, with the cart and the address to write to."""
    m = _model(spark, root)
    latest = m.customers.groupBy("customer_id").agg(F.max(F.struct("_loaded_at", "email")).alias("last"))
    return checkouts.find_abandoned_checkouts(m.marketing_events, latest.select("customer_id", "last.email"))


# Quality checks -------------------------------------------------------------------

@job
def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the declared unique columns of the cleaned tables."""
    return quality.check_unique(_clean_tables(_model(spark, root)))


@job
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared required columns of the cleaned tables."""
    return quality.check_not_null(_clean_tables(_model(spark, root)))


@job
def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists of coded columns, with their counts."""
    return quality.check_accepted_values(_clean_tables(_model(spark, root)))


@job
def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent row, with the number of child rows."""
    return quality.check_relationship(_clean_tables(_model(spark, root)))


@job
def check_customer_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest order date comes before their earliest."""
    m = _model(spark, root)
    return quality.check_customer_lifespan(m.kept_orders, m.customers)


@job
def check_delivered_paid(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose primary payment is not a success or that have none."""
    m = _model(spark, root)
    return quality.check_delivered_paid(m.kept_orders, orders.primary_payment(m.payments))


@job
def check_one_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than one first order."""
    return quality.check_one_first_order(_model(spark, root).sequence)


@job
def check_order_total(spark: SparkSession, root: str) -> DataFrame:
    """Non-voided orders with a negative total."""
    return quality.check_order_total(_model(spark, root).kept_orders)


@job
def check_overpayment(spark: SparkSession, root: str) -> DataFrame:
    """Orders that collected more than their total plus one unit, with the overage."""
    m = _model(spark, root)
    return quality.check_overpayment(m.kept_orders, m.attempts)


@job
def check_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders with negative net revenue."""
    return quality.check_net_revenue(_model(spark, root).kept_orders)


@job
def check_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose rating is missing or outside 1 to 5."""
    return quality.check_ratings(_model(spark, root).reviews)


@job
def check_source_freshness(spark: SparkSession, root: str, now=DEFAULT_CHECK_TIME) -> DataFrame:
    """Age of each raw table's newest load stamp against its warn and error thresholds."""
    return quality.check_source_freshness({n: read_raw(spark, root, n) for n in RAW_SHOP_TABLES}, now)


@job
def quarantine_invalid_rows(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Store cleaned rows fit for the marts apart from the others; returns the others' ids and faults."""
    stored = TablesTogether(spark, state or scratch_dir(spark, "quarantine"))
    return quarantine.quarantine_invalid_rows(_clean_tables(_model(spark, root)), stored)


@job
def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every declared and hand-written data test with its failure count and status."""
    from retail_engine.operators.quality_report import quality_report

    return quality_report(spark, root)


# Approximate reports ----------------------------------------------------------------

@job
def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors and known customers per day (exact when small)."""
    return events.approx_daily_unique_visitors(_model(spark, root).marketing_events)


@job
def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and sessions reached per campaign."""
    return events.approx_campaign_reach(_model(spark, root).marketing_events)


@job
def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per month."""
    return events.approx_order_total_quantiles(_model(spark, root).kept_orders)


@job
def approx_ltv_quartile_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lifetime-value boundaries between the four value quartiles."""
    return customers.ltv_quartile_cutoffs(_model(spark, root).kept_orders)


# Event feed ----------------------------------------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


@job
def explode_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed pages as one row per event, tagged with the page cursor."""
    return feed.explode_event_pages(_pages(spark, root))


def _first_run(pages: DataFrame) -> tuple[str, str]:
    """The earliest poll run of the landed pages and its first landing time."""
    row = pages.groupBy("run_id").agg(F.min("landed_at").cast("string").alias("t")).orderBy("t", "run_id").first()
    return row["run_id"], row["t"]


def _latest_run(pages: DataFrame) -> tuple[str, str]:
    """The latest poll run and the time its last page landed."""
    row = pages.groupBy("run_id").agg(F.max("landed_at").cast("string").alias("t")).orderBy(F.desc("t"), F.desc("run_id")).first()
    return row["run_id"], row["t"]


@job
def flatten_events(spark: SparkSession, root: str, batch_id: str = "batch-flatten",
                   fetched_at=DEFAULT_RUN_START) -> DataFrame:
    """Feed events with five properties lifted into columns, stamped with a batch id and fetch time."""
    return feed.flatten_events(explode_event_pages(spark, root), batch_id, fetched_at)


@job
def parse_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """Event properties as a semi-structured value, with device and country extracted."""
    return feed.parse_event_properties(read_raw(spark, root, "marketing_events"))


@job
def append_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event table with the earliest run's pages appended as new files beside it."""
    pages = _pages(spark, root)
    run_id, landed = _first_run(pages)
    stored = f"{scratch_dir(spark, 'raw-events')}/marketing_events"
    batch = feed.flatten_events(
        feed.explode_event_pages(pages.where(F.col("run_id") == run_id)), F.col("run_id"), F.col("landed_at")
    )
    raw = read_raw(spark, root, "marketing_events")
    landed = feed.append_events(batch, stored)
    return raw.unionByName(spark.read.schema(raw.schema).parquet(stored)) if landed else raw


@job
def events_since_watermark(spark: SparkSession, root: str, source: str = "marketing_events",
                           until=DEFAULT_RUN_START) -> DataFrame:
    """Raw events inside the source's watermark window, up to the run start."""
    return ingest.events_since_watermark(
        read_raw(spark, root, "marketing_events"), read_table(spark, root, "api_watermarks"), source, until
    )


@job
def advance_watermark(spark: SparkSession, root: str, source: str = "marketing_events",
                      run_start=DEFAULT_RUN_START) -> DataFrame:
    """Advance the source's state by the batch of events inside its watermark window."""
    state = read_table(spark, root, "api_watermarks")
    batch = ingest.events_since_watermark(read_raw(spark, root, "marketing_events"), state, source, run_start)
    return ingest.advance_watermark(state, batch, source, run_start, None, run_start)


@job
def page_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per landed page: events and event ids repeated within the page."""
    return events.page_duplicates(_pages(spark, root))


@job
def dedupe_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, with delivery counts and the batch that wins."""
    return events.dedupe_event_batches(read_raw(spark, root, "marketing_events"))


@job
def ingest_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the latest poll run as new files of the raw event table and return the appended rows."""
    pages = _pages(spark, root)
    run_id, landed = _latest_run(pages)
    work = scratch_dir(spark, "ingest")
    events_path = f"{work}/marketing_events"
    state = read_table(spark, root, "api_watermarks")
    batch_id = f"batch-{run_id}"
    appended, new_state = ingest.ingest_event_pages(
        pages, state, run_id, "marketing_events", landed, batch_id, events_path
    )
    new_state.write.parquet(f"{work}/api_watermarks")
    return appended


# Loads and history ---------------------------------------------------------------------

@job
def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild and publish of cleaned views, marts and reports; one row count per relation."""
    return build.build_marts(spark, root, scratch_dir(spark, "marts"))


@job
def load_fact_orders_incremental(spark: SparkSession, root: str) -> DataFrame:
    """First load of the stored fact, then a rerun on the same input (which changes nothing)."""
    table = f"{scratch_dir(spark, 'fact')}/fact_orders"

    def fresh(after: dt.date | None) -> DataFrame:
        return ShopModel(spark, root, after=after).fact

    incremental.load_fact_orders_incremental(spark, table, fresh, DEFAULT_LOADED_AT)
    rerun_at = DEFAULT_LOADED_AT + dt.timedelta(days=1)
    stored = incremental.load_fact_orders_incremental(spark, table, fresh, rerun_at)
    return stored.select(*incremental.FACT_LOAD_COLUMNS)


@job
def replay_incremental_fact_loads(spark: SparkSession, root: str) -> DataFrame:
    """What the stored fact holds after one incremental load per load day of raw orders."""
    m = _model(spark, root)
    return incremental.replay_incremental_fact_loads(m.orders, m.payments)


@job
def repair_order_fact(spark: SparkSession, root: str, repaired_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Store the fact that daily loads leave behind and repair it; one row per order they missed or left out of date."""
    m = _model(spark, root)
    month = F.trunc("order_date", "month").alias(repair.MONTH)
    table = f"{scratch_dir(spark, 'fact')}/fact_orders"
    loaded = incremental.replay_incremental_fact_loads(m.orders, m.payments)
    write_version(loaded.select("*", month), table, partition_by=[repair.MONTH])
    correct = m.kept_orders.select("order_id", "customer_id", "order_date", "order_status", "net_revenue", month)
    return repair.repair_order_fact(spark, table, correct, repaired_at)


def _end_of_last_load_day(df: DataFrame) -> dt.datetime:
    last = df.agg(F.to_date(F.max("_loaded_at"))).first()[0]
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time())


@job
def snapshot_customer_status(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot at the end of the last load day, then a rerun a day later (which adds nothing)."""
    m = _model(spark, root)
    table = f"{scratch_dir(spark, 'history')}/customer_status"
    run_at = _end_of_last_load_day(m.customers)
    history.snapshot_customer_status(spark, table, m.customers, run_at)
    return history.snapshot_customer_status(spark, table, m.customers, run_at + dt.timedelta(days=1))


@job
def replay_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """The customer history after one status snapshot per load day of raw customers."""
    return history.replay_customer_history(_model(spark, root).customers)


@job
def refresh_shop_tables(spark: SparkSession, root: str, state: str | None = None, run_times=REFRESH_TIMES) -> DataFrame:
    """Refresh the order fact and the customer history at each run time; one row per run on what it changed and missed.

    ``state`` is the shared folder that keeps the tables for later starts; without one they start anew.
    """
    tables = TablesTogether(spark, state or scratch_dir(spark, "refresh"))
    for run_at in run_times:
        tables = refresh.refresh_shop_tables(tables, refresh.landed_before(spark, root, run_at), run_at)
    return tables.read("refresh_runs")


@job
def catch_up_event_feed(spark: SparkSession, pages_root: str, state: str | None = None) -> DataFrame:
    """Land all new poll runs of JSON feed pages below ``pages_root``, a folder for each run; one log row per run landed so far."""
    return catch_up.catch_up_event_feed(spark, pages_root, state or scratch_dir(spark, "feed")).read("run_log", catch_up.RUN_LOG_DDL).drop("folder")
