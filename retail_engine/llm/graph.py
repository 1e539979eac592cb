"""Connected components of links, on Spark for whole tables and in numpy inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node that u or its neighbours ``v`` hold."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest.select(F.col("u"), F.least("u", "m").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(u, v)`` to the smallest node of its component: (node, component).

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones.  Links stay as many as they were at
    most, and the number of passes grows with the logarithm of a component's width.
    Links with a null end and links of a node to itself are ignored.
    """
    u, v = F.greatest("u", "v"), F.least("u", "v")
    whole = F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    stars = cut_lineage(links.where(whole).select(u.alias("u"), v.alias("v")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        handed = F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        stars = cut_lineage(small.select(handed.alias("x")).select("x.*").where("u != v").distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i]: the smallest node reachable from each."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != (jumped := root[root])).any():
            root = jumped
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
