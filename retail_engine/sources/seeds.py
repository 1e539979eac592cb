"""The country and tax lookups: typed loads and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.sources.raw import read_table


class SeedError(ValueError):
    """A lookup has a NULL or repeated key, or a NULL required value."""


def _check_key(df: DataFrame, name: str, key: str, required: tuple[str, ...] = ()) -> None:
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
    ).first()
    if counts["null_keys"]:
        raise SeedError(f"{name}: {counts['null_keys']} NULL {key}")
    if counts["keys"] != counts["rows"]:
        raise SeedError(f"{name}: repeated {key}")
    for c in required:
        if counts[f"null_{c}"]:
            raise SeedError(f"{name}: NULL {c}")


def load_seed_tables(countries: DataFrame, taxes: DataFrame) -> DataFrame:
    """Validate both lookups, then give one row per country with its tax rate (NULL when none)."""
    _check_key(countries, "country_codes", "country_code")
    _check_key(taxes, "tax_rates", "country_code", required=("tax_rate_pct",))
    return countries.join(
        taxes.select("country_code", "tax_rate_pct", "tax_name"), "country_code", "left"
    ).select("country_code", "country_name", "region", "currency_code", "tax_rate_pct", "tax_name")


def publish_seed_tables(countries: DataFrame, taxes: DataFrame, out_root: str) -> DataFrame:
    """Validate both lookups, write them as typed tables under ``out_root`` and return the joined view.

    Nothing is written when a check fails.
    """
    from retail_engine.schemas import schema_of

    joined = load_seed_tables(countries, taxes)
    for name, df in (("country_codes", countries), ("tax_rates", taxes)):
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])
        typed.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
    return joined


def read_seeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The country and tax lookups under ``root``, with declared types."""
    return read_table(spark, root, "country_codes"), read_table(spark, root, "tax_rates")


def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup delivered as CSV with a header, read with its declared types."""
    from retail_engine.schemas import schema_of

    return spark.read.csv(path, header=True, schema=schema_of(name), mode="FAILFAST")
