"""SimHash near-duplicates: documents whose 64-bit word-shingle fingerprints differ in few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.blocks import bucket_cells, whole_cells
from retail_engine.llm.executors import ship_library
from retail_engine.llm.graph import connected_components, cut_lineage, local_roots

BITS = 64
HASH_SEED = 42
#: Distinct fingerprints that the choice of partitions and thresholds looks at; every one is compared later.
PLAN_SAMPLE = 4096
#: Rows of a bucket that one task compares at once.
BLOCK_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of UTF-8 text; 0 if it has no words.

    A bit is set if more than half of the shingles' XXH64 values have it set.  Words are what
    stands between ASCII white space, A-Z lower-cased; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 15):
        part = words[start : start + (1 << 15) + shingle_words - 1]
        spans = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``; a null text counts as empty."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_text(F.col("text").cast("binary")).alias("fp"))


def bit_partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits to ``parts`` groups of even size, correlated bits to the same group.

    Correlated bits tell little more together than one alone, so keeping them together leaves
    the other groups selective.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    tie = np.abs(centred.T @ centred) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(sorted(left), key=lambda b: tie[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            group.append(max(sorted(left), key=lambda b: tie[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_probes(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Bit groups and the distance to probe in each, at the lowest estimated cost.

    By the generalised pigeonhole principle, two fingerprints within ``max_bits`` are within t_i on
    some group i whenever the t_i + 1 add up to ``max_bits`` + 1; t_i = -1 leaves a group out.
    A dynamic programme over the groups picks the t_i by what they cost: one key for each row
    and choice of t_i masked bits, and the candidate pairs that share a key, as estimated
    from the pairs of ``sample`` and scaled to ``total`` fingerprints.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    for parts in range(1, max_bits + 2):
        groups = bit_partitions(sample, parts)
        chosen = {0: (0.0, [])}
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            near = np.zeros(max_bits + 1)
            for k in range(1, min(len(sample), 257)):
                apart = np.bitwise_count((sample[k:] ^ sample[:-k]) & mask)
                near += np.bincount(apart, minlength=BITS + 1)[: max_bits + 1]
            seen = sum(len(sample) - k for k in range(1, min(len(sample), 257))) or 1
            step = {}
            for used, (cost, picks) in chosen.items():
                for t in range(-1, max_bits - used + 1):
                    keys = math.comb(len(group), t) if t >= 0 else 0
                    # even bits give a floor where the sample is too small to show any close pair
                    chance = max(near[: t + 1].sum() / seen if pairs > 1 else 0, sum(math.comb(len(group), i) for i in range(t + 1)) / 2.0 ** len(group))
                    now = cost + (20.0 * keys * total + chance * total * total / 2 if t >= 0 else 0)
                    if now < step.get(used + t + 1, (math.inf,))[0]:
                        step[used + t + 1] = (now, [*picks, (group, t)] if t >= 0 else picks)
            chosen = step
        if max_bits + 1 in chosen and chosen[max_bits + 1][0] < best[0]:
            best = chosen[max_bits + 1]
    return best[1]


def _keys(probes: list[tuple[list[int], int]]):
    """Bucket keys of ``fp``: for each group the group's bits with every choice of t_i bits masked."""
    masks = [sum(1 << b for b in group if b not in free) for group, t in probes for free in combinations(group, t)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    table = F.array(*(F.lit(m).cast("long") for m in signed))
    return F.posexplode(F.transform(table, lambda m: F.col("fp").bitwiseAND(m)))


def _links(max_bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_cells(frames):
            cell, fp = f["cell"].to_numpy(), f["fp"].to_numpy().view(np.uint64)
            left, right, at = [], [], np.arange(len(fp))
            step = 1
            while len(at := at[at + step < len(fp)]) and len(at := at[cell[at] == cell[at + step]]):
                close = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
                left.append(close)
                right.append(close + step)
                step += 1
            if left:
                root = local_roots(len(fp), np.concatenate(left), np.concatenate(right))
                moved = root != np.arange(len(fp))
                yield pd.DataFrame({"u": fp[moved].view(np.int64), "v": fp[root[moved]].view(np.int64)})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents by fingerprints at most ``max_bits`` apart: (doc_id, fp, component_id).

    ``docs`` needs ``doc_id`` and ``text``; each row gives one row.  ``component_id`` is the smallest
    doc_id that links lead to.  Documents of equal fingerprint, those without words (fingerprint
    0) included, are one group before any comparing, so mass copies cost no pairs.
    A null doc_id is grouped like others but names a group only if all its ids are null.
    """
    ship_library(docs)
    prints = cut_lineage(add_fingerprints(docs, shingle_words))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("fp")).limit(PLAN_SAMPLE).select("fp").toPandas()["fp"].to_numpy(np.int64)
    if total > 1:
        probes = plan_probes(sample.view(np.uint64), total, max_bits)
        keyed = nodes.select("fp", _keys(probes)).select("fp", F.xxhash64("pos", "col").alias("bucket"))
        links = bucket_cells(keyed, "fp", BLOCK_ROWS).select("cell", "fp").mapInPandas(_links(max_bits), "u long, v long")
        joined = nodes.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
        labelled = joined.select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
        first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
        nodes = labelled.join(first, "component").select("fp", "component_id")
    else:
        nodes = nodes.withColumnRenamed("first_id", "component_id")
    return prints.join(nodes, "fp").select("doc_id", "fp", "component_id")
