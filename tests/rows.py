"""Build small raw tables for tests: every declared column, NULL unless given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_engine.schemas import schema_of

DEFAULT_STAMP = dt.datetime(2024, 1, 1, 0, 0, 0)


def raw(spark: SparkSession, table: str, rows: list[dict], stamp_col: str | None = "_loaded_at") -> DataFrame:
    schema = schema_of(table)
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    data = []
    for r in rows:
        full = {n: None for n in names}
        if stamp_col in full:
            full[stamp_col] = DEFAULT_STAMP
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schema)
