"""Near-duplicate embeddings: random-hyperplane hashing finds candidates, exact cosine decides."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.blocks import bucket_cells, whole_cells
from retail_engine.llm.executors import ship_library
from retail_engine.llm.graph import connected_components, cut_lineage, local_roots

#: Rows of a bucket that one task compares at once.
BLOCK_ROWS = 1024
#: Unrelated vectors that may share a bucket; sets the bits of a key.
BUCKET_ROWS = 256


def is_direction(vector: str):
    """Whether a vector has a direction: not null or zero, every component a finite number."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def plan_tables(total: int, threshold: float, recall: float) -> tuple[int, int]:
    """Key bits and number of hash tables: a pair at the threshold shares a bucket somewhere with chance ``recall``.

    The chance of one table is measured on random pairs at the threshold.
    """
    bits = max(6, math.ceil(math.log2(max(1, total) / BUCKET_ROWS)) + 1)
    rng = np.random.default_rng(0)
    one, other = rng.standard_normal((2, 1 << 16, bits))
    other = threshold * one + math.sqrt(1 - threshold * threshold) * other
    agree = (one > 0) == (other > 0)
    for sides in (one, other):
        np.put_along_axis(agree, np.abs(sides).argmin(axis=1)[:, None], True, axis=1)
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree.all(axis=1).mean()))


class Hyperplanes:
    """Random hyperplanes of several hash tables, the same ones in every task.

    A vector's key in a table has one bit for each plane, its side.  The side of the plane nearest to it is the least
    certain, so the vector stands in the buckets of both.  Components and planes are rounded to whole numbers whose sums
    a float holds exactly: a vector has the same keys wherever they are computed.
    """

    def __init__(self, bits: int, tables: int, size: int, seed: int) -> None:
        self.bits, self.tables = bits, tables
        self.unit = 2.0 ** ((50 - size.bit_length()) // 2)
        self.planes = np.rint(np.random.default_rng(seed).standard_normal((size, tables * bits)) * self.unit / 8)

    def keys(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of rows with components from -1 to 1, and the least certain bit of each: two arrays (rows, tables)."""
        keys, unsure = np.empty((2, len(x), self.tables), np.int64)
        for lo in range(0, len(x), 512):
            sides = (np.rint(x[lo : lo + 512] * self.unit) @ self.planes).reshape(-1, self.tables, self.bits)
            keys[lo : lo + 512] = (sides > 0) @ (1 << np.arange(self.bits, dtype=np.int64))
            unsure[lo : lo + 512] = 1 << np.abs(sides).argmin(axis=2)
        return keys, unsure


def _matrix(vectors: Iterable, size: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros and scaled to a largest component of 1."""
    x = np.zeros((len(vectors), size))
    for row, v in zip(x, vectors):
        row[: len(v)] = v
    return x / np.abs(x).max(axis=1, keepdims=True)


def _bucket_keys(bits: int, tables: int, size: int, kind: str, seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = Hyperplanes(bits, tables, size, seed)
        for f in frames:
            keys, unsure = planes.keys(_matrix(f["vector"], size))
            f["vector"] = [np.asarray(v, kind).tobytes() for v in f["vector"]]
            yield f.assign(keys=list(np.concatenate([keys, keys ^ unsure], axis=1)))

    return run


def _first_meetings(a: np.ndarray, b: np.ndarray, keys: np.ndarray, unsure: np.ndarray, table: int, key: int) -> np.ndarray:
    """Which pairs of rows (a[i], b[i]) share no bucket before that of ``key`` in ``table``."""
    first = np.flatnonzero((unsure[a, table] & unsure[b, table] & key) == 0)
    for t in range(table):
        i, j = a[first], b[first]
        first = first[((keys[i, t] ^ keys[j, t]) & ~(unsure[i, t] | unsure[j, t])) != 0]
    return first


def _cell_links(bits: int, tables: int, size: int, kind: str, seed: int, threshold: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = Hyperplanes(bits, tables, size, seed)
        for many in whole_cells(frames):
            cells = many["cell"].to_numpy()
            edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
            x = _matrix([np.frombuffer(v, kind) for v in many["vector"]], size)
            norm = np.sqrt((x * x).sum(axis=1))
            table, key, block, crossing, copies = (many[c].to_numpy() for c in ("table", "key", "block", "crossing", "copies"))
            links, left, right = np.zeros(len(many), np.int64), [], []
            for lo, hi in zip(edges[:-1], edges[1:]):
                keys = None
                for top in range(lo, hi, 256):
                    part = x[top : min(top + 256, hi)] @ x[top:hi].T
                    part /= norm[top : min(top + 256, hi), None] * norm[None, top:hi]
                    a, b = np.nonzero(part >= threshold)
                    a, b = a[a < b] + top, b[a < b] + top
                    # rows of one block meet in a cell of their own
                    own = ~(crossing[a] & (block[a] == block[b]))
                    a, b = a[own], b[own]
                    if len(a):
                        if keys is None:
                            keys, unsure = planes.keys(x[lo:hi])
                        new = _first_meetings(a - lo, b - lo, keys, unsure, table[lo], key[lo])
                        a, b = a[new], b[new]
                        np.add.at(links, a, copies[b])
                        np.add.at(links, b, copies[a])
                        left.append(a)
                        right.append(b)
            if left:
                ids = many["id"].to_numpy()
                root = local_roots(len(many), np.concatenate(left), np.concatenate(right))
                found = links > 0
                yield pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.998, seed: int = 7) -> DataFrame:
    """Link vectors of cosine ``threshold`` or more: (vec_id, n_links, component_id, kept).

    ``vectors`` needs ``vec_id`` and ``embedding``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` marks that vector.
    Vectors that are null, zero or hold a null or non-finite component link with nothing.
    A vec_id that occurs more than once counts as one vector (its smallest embedding); rows
    without vec_id are left out.  A shorter vector compares as if filled up with zeros.

    Equal vectors are one item before hashing.  A pair at the threshold shares a bucket in at
    least one table with chance ``recall``, closer pairs nearly always; no pair below it is linked.
    """
    ship_library(vectors)
    ids = cut_lineage(vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("vector")))
    usable = ids.where(is_direction("vector"))
    items = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    total, size = usable.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"
    bits, tables = plan_tables(total, threshold, recall)
    hashing = (bits, tables, size or 1, kind, seed)
    signed = cut_lineage(items.mapInPandas(_bucket_keys(*hashing), "vector binary, id long, copies long, keys array<long>"))
    keyed = signed.select("id", "copies", "vector", F.posexplode("keys").alias("table", "key"))
    keyed = keyed.withColumn("table", F.col("table") % tables)
    cells = bucket_cells(keyed.withColumn("bucket", F.xxhash64("table", "key")), "id", BLOCK_ROWS)
    found = cut_lineage(cells.drop("bucket").mapInPandas(_cell_links(*hashing, threshold), "id long, links long, root long"))
    components = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    linked = (
        signed.select("id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    same = items.select("vector", "id").join(linked, "id").drop("id")
    members = usable.join(same, "vector").select("vec_id", "n_links", "component_id")
    alone = ids.where(~is_direction("vector")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
