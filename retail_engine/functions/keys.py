"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_surrogate_key(df: DataFrame, fields: Sequence[str], name: str) -> DataFrame:
    """Add the lower-case hex MD5 of the fields as text joined by '-' (NULL when any field is NULL).

    Values are joined as text, so ('1-2', '3') and ('1', '2-3') give the same key.
    """
    parts = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.col(f).cast("string"))
    return df.withColumn(name, F.md5(F.concat(*parts)))
