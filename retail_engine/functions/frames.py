"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union frames by column name as a balanced tree.

    Each union call analyses both inputs, so folding a long list left to right
    costs quadratic planning time; pairing them up keeps it at n log n.
    """
    level = list(frames)
    if not level:
        raise ValueError("nothing to union")
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)
        ]
    return level[0]


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` with left rows whose key is NULL kept out of the join.

    NULL keys never match, but a shuffle join would still send all of them to one
    task; here they skip the join and get NULL right-hand columns instead.
    """
    from pyspark.sql import functions as F

    k = F.col(key)
    matched = left.where(k.isNotNull()).join(right, key, "left")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = left.where(k.isNull()).select("*", *fill)
    return matched.unionByName(unmatched.select(*matched.columns))
