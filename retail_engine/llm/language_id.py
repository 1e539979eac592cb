"""Language identification by the length of a text under each language's byte statistics.

Prediction by partial matching: a tree of byte contexts is counted for every language, the chance
of a byte comes from the longest context seen, and an escape hands what was not seen there to the
next shorter one.  The statistics are frozen after training, so a text's exact code length is a
sum of table entries, looked up for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share, ship_library

#: Bytes of context.
DEPTH = 3
#: Labelled documents per language that training reads, on average.
TRAIN_DOCS = 2000
#: A context needs this many bytes in the training texts to have a node of its own.
MIN_CONTEXT = 24
UNKNOWN = "und"
#: Bits per byte of text that no statistics help with.
PLAIN_BITS = 8.0


@dataclass
class ContextTrees:
    """One tree of contexts with the code lengths of all languages.

    ``symbol`` maps bytes to columns (0: bytes never seen), ``child[node, symbol]`` goes to the context one byte
    longer, or to the node's end state (node + number of nodes) where that was not seen, and
    ``bits[node * columns + symbol]`` holds the code length for each language.
    """

    languages: list[str] = field(default_factory=list)
    symbol: np.ndarray = field(default_factory=lambda: np.zeros(256, np.int32))
    child: np.ndarray = field(default_factory=lambda: np.array([[1], [1]], np.int32))
    bits: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))


def _grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count each run of DEPTH + 1 bytes per language; zero bytes stand before a text's first."""
    for f in frames:
        for lang, texts in f.groupby("lang")["text"]:
            data = np.frombuffer(b"".join(bytes(DEPTH) + t for t in texts), np.uint8).astype(np.int64)
            ends = np.cumsum([len(t) + DEPTH for t in texts])
            code = sum(data[DEPTH - k : len(data) - k] << (8 * k) for k in range(DEPTH + 1))
            real = np.ones(len(data), bool)
            for k in range(DEPTH):
                real[np.r_[0, ends[:-1]] + k] = False
            gram, count = np.unique(code[real[DEPTH:]], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": count})


def train(docs: DataFrame, docs_per_language: int = TRAIN_DOCS, min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Count byte contexts of labelled ``docs`` (doc_id, text, lang) and fix all code lengths.

    Reads a sample of about ``docs_per_language`` whole documents of each language, chosen by a hash
    of doc_id; rows without text or lang are left out.  No labelled rows give trees without languages.
    """
    ship_library(docs)
    labelled = docs.where("text is not null and lang is not null and text != ''")
    sizes = labelled.groupBy("lang").count().toPandas()
    if sizes.empty:
        return ContextTrees()
    part = F.create_map(*(F.lit(x) for lang, n in zip(sizes["lang"], sizes["count"]) for x in (lang, min(1.0, docs_per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = labelled.where(chance < part[F.col("lang")]).select("lang", F.col("text").cast("binary").alias("text"))
    counted = sample.mapInPandas(_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return build_trees(counted.toPandas(), min_context)


def build_trees(grams: pd.DataFrame, min_context: int) -> ContextTrees:
    """Trees and code lengths from counts of (lang, gram, n), a gram being DEPTH context bytes and the next one."""
    if grams.empty:
        return ContextTrees()
    languages = sorted(grams["lang"].unique())
    lang = grams["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    code, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(float)
    back = np.stack([(code >> (8 * k)) & 255 for k in range(DEPTH + 1)])
    seen = np.unique(back)
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    back, columns = symbol[back], len(seen) + 1
    alike = np.r_[max(1, 256 - len(seen)), np.ones(len(seen))]  # bytes that share a column

    at = np.zeros(len(code), np.int64)
    child = [np.full((1, columns), -1, np.int64)]
    bits = [_chances(at, 1, back[0], lang, n, np.full((1, len(languages), columns), 1 / 256), alike)]
    first = 0
    for k in range(1, DEPTH + 1):
        old, new = np.unique(at * columns + back[k], return_inverse=True)
        frequent = np.bincount(new, n) >= min_context
        name = np.where(frequent, np.cumsum(frequent) - 1, -1)
        old, nodes = old[frequent], int(frequent.sum())
        keep = name[new] >= 0
        at, back, lang, n = name[new][keep], back[:, keep], lang[keep], n[keep]
        above = len(child[-1])
        child[-1][old // columns, old % columns] = np.arange(nodes) + first + above
        bits.append(_chances(at, nodes, back[0], lang, n, bits[-1][old // columns], alike))
        child.append(np.full((nodes, columns), -1, np.int64))
        first += above
    table, chance = np.concatenate(child), np.concatenate(bits)
    ends = np.arange(len(table))[:, None] + len(table)
    table = np.concatenate([np.where(table < 0, ends, table), np.broadcast_to(ends, table.shape)]).astype(np.int32)
    return ContextTrees(languages, symbol, table, -np.log2(chance.transpose(0, 2, 1)).reshape(-1, len(languages)).astype(np.float32))


def _chances(node, nodes, byte, lang, n, shorter, alike) -> np.ndarray:
    """Chance of each byte after each context, (node, language, symbol).

    A byte seen c times among N of u kinds gets c / (N + u); u / (N + u) is the escape, shared among the other
    bytes as the shorter context has them.
    """
    shape = shorter.shape
    count = np.bincount((node * shape[1] + lang) * shape[2] + byte, n, minlength=int(np.prod(shape))).reshape(shape)
    total, kinds = count.sum(axis=2, keepdims=True), (count > 0).sum(axis=2, keepdims=True)
    rest = (shorter * alike * (count == 0)).sum(axis=2, keepdims=True)
    kinds = np.where(rest > 0, kinds, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        novel = shorter * kinds / (total + kinds) / np.where(rest > 0, rest, 1)
        return np.where(total == 0, shorter, np.where(count > 0, count / (total + kinds), novel))


def code_lengths(texts: list[bytes], trees: ContextTrees) -> np.ndarray:
    """Bits of each non-empty text under each language."""
    out, columns = np.zeros((len(texts), len(trees.languages))), trees.child.shape[1]
    for i, text in enumerate(texts):
        for top in range(0, len(text), 1 << 20):
            before = text[max(0, top - DEPTH) : top].rjust(DEPTH, b"\0")
            s = trees.symbol[np.frombuffer(before + text[top : top + (1 << 20)], np.uint8)]
            node = trees.child[0, s[DEPTH - 1 : -1]]
            for k in range(2, DEPTH + 1):
                node = trees.child[node, s[DEPTH - k : -k]]
            node %= len(trees.child) // 2
            out[i] += trees.bits[node * columns + s[DEPTH:]].sum(axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, trees: ContextTrees, into: str = "language") -> DataFrame:
    """Add column ``into`` to ``docs``: a struct of lang, score (0 to 1) and known.

    ``lang`` is the language with the shortest code for the whole text, ``und`` if the text is null or has no
    letter.  ``score`` is its share of the likelihood, against the other languages and plain bytes.
    ``known`` tells whether its statistics describe the text better than plain bytes do.
    """
    shared = share(docs, trees)

    @F.pandas_udf("lang string, score double, known boolean")
    def of_text(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        texts = [t or b"" for t in texts]
        if not model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "known": False})
        bits, plain = code_lengths(texts, model), np.array([PLAIN_BITS * len(t) for t in texts])
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        others = np.exp2(np.clip(least[:, None] - np.c_[bits, plain], -1000, 1000)).sum(axis=1)
        spoken = np.array([len(t) > 0 for t in texts])
        lang = np.where(spoken, np.array(model.languages, object)[best], UNKNOWN)
        return pd.DataFrame({"lang": lang, "score": np.where(spoken, 1 / others, 0.0), "known": spoken & (least < plain)})

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    return docs.withColumn(into, of_text(letters))
