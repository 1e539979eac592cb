"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments", "shop_reviews",
    "shop_sessions", "marketing_events", "feed_pages", "api_watermarks", "country_codes", "tax_rates",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, str) and json_cols:
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, con, sql: str, json_columns: tuple[str, ...] = ()) -> None:
    cols, drows = rows_of_duck(con, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    srows = spark_df.select(*cols).collect()
    js = [c in json_columns for c in cols]
    left = Counter(tuple(_norm(v, j) for v, j in zip(r, js)) for r in srows)
    right = Counter(tuple(_norm(v, j) for v, j in zip(r, js)) for r in drows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
