"""Exact top-k inner products by best-first search in paged metric trees.

Inner products have no triangle inequality, so vectors get one more coordinate that gives all of
them the same norm.  The nearest vectors in that space are those of the highest inner product, and
distances to page centres bound what a page can hold.
"""

from __future__ import annotations

import heapq
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import ship_library

#: Entries of a page, and rows and queries that one task searches.
PAGE = 512
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
#: Distances are rounded; bounds give way by this share so that no tie is lost.
SLACK = 1e-7
#: Whole numbers that a float holds exactly, and the highest long.
EXACT, LONGEST = 2.0**53, 2**63 - 1


class MetricTree:
    """An M-tree over the rows of ``vectors``.

    A page holds up to PAGE entries: vectors on the lowest level, else pages with a centre and covering
    radius.  Each entry keeps its distance to the centre of the page that holds it.  ``vectors`` are whole numbers.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.whole, real = vectors, vectors.astype(float)
        norms = (real * real).sum(axis=1)
        self.size, self.reach = vectors.shape[1], float(norms.max(initial=0))
        self.points = np.c_[real, np.sqrt(np.maximum(self.reach - norms, 0))]
        self.pages: list[tuple[bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.root = self._page(np.arange(len(vectors)), self.points.mean(axis=0)) if len(vectors) else -1

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> int:
        """Store a page for ``rows``: (is leaf, entries, centres, radii, distances to the page's centre)."""
        if len(rows) <= PAGE:
            points = self.points[rows]
            away = np.linalg.norm(points - centre, axis=1)
            page = (True, rows, np.ascontiguousarray(points[:, : self.size]), np.zeros(len(rows)), away)
        else:
            # centres are rows spread over the page; each row goes to its nearest
            parts = min(PAGE, -(-len(rows) // (PAGE // 2)))
            centres = self.points[rows[np.linspace(0, len(rows) - 1, parts).astype(int)]]
            near = (self.points[rows] @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
            groups = [(rows[near == k], centres[k]) for k in range(parts)]
            groups = [g for g in groups if len(g[0])]
            if len(groups) == 1:  # equal vectors: no centre parts them
                groups = [(part, centres[0]) for part in np.array_split(rows, parts)]
            entries = np.array([self._page(part, c) for part, c in groups])
            radii = np.array([np.linalg.norm(self.points[part] - c, axis=1).max() for part, c in groups])
            held = np.stack([c for _, c in groups])
            page = (False, entries, held, radii, np.linalg.norm(held - centre, axis=1))
        self.pages.append(page)
        return len(self.pages) - 1

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> list[tuple[int, int]]:
        """The ``k`` rows of highest inner product with ``query``, without id ``own``: (score, -id), best first.

        Pages are opened by the least distance they may hold.  Before an entry's distance is computed,
        the one stored to its page's centre must leave it a chance (triangle inequality).
        """
        best: list[tuple[int, int]] = []
        if self.root < 0:
            return best
        whole, query = query.tolist(), query.astype(float)
        squared = float(query @ query)
        lengths, highest = squared + self.reach, np.sqrt(squared) * np.sqrt(self.reach)
        # products of floats are exact up to EXACT; beyond it a score may be off by this much, and counts in whole numbers
        off = 0.0 if highest < EXACT else highest / EXACT * 2 * (self.size + 2)
        limit, todo = np.inf, [(0.0, self.root, None)]
        while todo and todo[0][0] <= limit:
            _, page, to_centre = heapq.heappop(todo)
            leaf, entries, centres, radii, stored = self.pages[page]
            if to_centre is not None and limit < np.inf:
                chance = np.abs(to_centre - stored) - radii <= limit
                if (count := np.count_nonzero(chance)) == 0:
                    continue
                if 2 * count < len(entries):
                    entries, centres, radii = entries[chance], centres[chance], radii[chance]
            if leaf:
                scores = centres @ query
                if len(best) == k:
                    least = best[-1][0]
                    if scores.max() < least - off:
                        continue
                else:
                    least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                good = scores >= least - 2 * off
                entries, scores = entries[good], scores[good]
                if off:
                    scores = [sum(map(mul, whole, self.whole[entry].tolist())) for entry in entries]
                if len(entries):
                    found = [(int(s), -int(i)) for s, i in zip(scores, ids[entries]) if i != own]
                    best = sorted([*best, *found], reverse=True)[:k]
                    if len(best) == k:
                        limit = np.sqrt(max(lengths - 2 * best[-1][0], 0)) * (1 + SLACK) + SLACK * np.sqrt(lengths)
            else:
                norms = (centres * centres).sum(axis=1)
                away = np.sqrt(np.maximum(norms + query @ query - 2 * (centres[:, : self.size] @ query), 0))
                for entry, distance, radius in zip(entries.tolist(), away.tolist(), radii.tolist()):
                    if distance - radius <= limit:
                        heapq.heappush(todo, (max(distance - radius, 0.0), entry, distance))
        return best


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For every query the ``k`` rows of highest inner product: (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` and ``vector`` (array<long>, no nulls inside; a shorter one counts as filled up with
    zeros).  A row never answers the query of its own id; ties go to the smaller vec_id.  Fewer than
    ``k`` rows are all returned; null vectors take no part.  Scores are exact for vectors of any length, and one beyond
    the range of a long is returned as that range's end.

    Each block of queries meets each block of rows in a task that builds the block's tree; the
    best of each are then ranked.
    """
    ship_library(rows)
    rows, queries = (t.where("vec_id is not null and vector is not null").select("vec_id", "vector") for t in (rows, queries))
    total, size = rows.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    asked, width = queries.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    size = max(size or 1, width or 1)
    row_blocks, query_blocks = -(-max(total, 1) // BLOCK_ROWS), -(-max(asked, 1) // BLOCK_QUERIES)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
        return table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def run(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        near = near.sort_values("vec_id", ignore_index=True)
        tree, ids = MetricTree(_matrix(near["vector"], size)), near["vec_id"].to_numpy()
        found = [
            (q, -i, max(-LONGEST - 1, min(LONGEST, s)))
            for q, v in zip(asking["vec_id"], _matrix(asking["vector"], size))
            for s, i in tree.search(v, k, ids, q)
        ]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    left = dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("r", "q")
    right = dealt(queries, "q", query_blocks, "r", row_blocks).groupBy("r", "q")
    found = left.cogroup(right).applyInPandas(run, "query_id long, vec_id long, score long")
    order = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
