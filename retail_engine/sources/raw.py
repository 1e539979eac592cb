"""Scans of the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_engine.schemas import ALL_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise when a declared column is missing from the stored schema or has another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, failing on a missing or mistyped column.

    The footer schema check costs no data scan; the declared schema then keeps
    column pruning and filter pushdown at the Parquet reader.
    """
    if name not in ALL_TABLES:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(root, name)
    declared = schema_of(name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the eight raw shop tables, every stored row as stored."""
    return read_table(spark, root, name)
