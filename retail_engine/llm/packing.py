"""Pack tokenised documents into training sequences by best fit under several capacities."""

from __future__ import annotations

import base64
import json
import re
import zlib

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share
from retail_engine.llm.graph import cut_lineage

#: How byte-level BPE vocabularies split text before merging, and what tells runs of white space from the next word.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|%s\s+"""
BEFORE_WORD = r"\s+(?!\S)|"
#: Pieces packed together by one task; more fill sequences better, fewer spread the work wider.
GROUP_PIECES = 16_384


class Tokenizer:
    """Byte-level BPE over a rank file's contents (a base64 token and its rank on each line), and special tokens by name."""

    def __init__(self, ranks: bytes, special: dict[str, int]) -> None:
        import tiktoken

        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        # looking ahead makes splitting slow, and only texts with white space in a row need it
        self.full, self.plain = (
            tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN % ahead, mergeable_ranks=tokens, special_tokens=special) for ahead in (BEFORE_WORD, "")
        )

    def ids(self, text: str) -> np.ndarray:
        """Token ids of ``text``; the name of a special token is that token."""
        encoding = self.full if _SPACES.search(text) else self.plain
        return encoding.encode_to_numpy(text, allowed_special="all")


_SPACES = re.compile(r"\s\s")


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes, special: tuple[tuple[str, int], ...]) -> Tokenizer:
    return Tokenizer(ranks, dict(special))


def read_special_tokens(path: str) -> dict[str, int]:
    """Ids of the special tokens that a tokenizer's ``.json`` file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def cut_pieces(ids: bytes, most: int, keep_ids: bool) -> list[dict]:
    """Pieces of at most ``most`` ids each; only the first may be shorter than the others."""
    total, pieces = len(ids) // 4, []
    start, end = 0, total % most or min(total, most)
    while start < total:
        part = ids[4 * start : 4 * end]
        piece = {"piece": len(pieces), "start": start, "length": end - start, "ids_crc32": zlib.crc32(part)}
        pieces.append(piece | ({"ids": np.frombuffer(part, "<u4").astype(np.int32)} if keep_ids else {}))
        start, end = end, end + most
    return pieces


def token_pieces(
    docs: DataFrame, rank_file: str, sequence_tokens: int, end_id: int, keep_ids: bool = False, special: dict[str, int] | None = None
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them: (doc_id, piece, start, length, ids_crc32) and, if asked for, ids.

    ``rank_file`` is a byte-level BPE vocabulary with a base64 token and its rank on each line.  ``end_id`` follows
    every document, so a null or empty text is one piece of one id.  Names in ``special`` take their id wherever a text
    has them; without it they are ordinary text.
    """
    with open(rank_file, "rb") as file:
        shared = share(docs, (file.read(), tuple((special or {}).items())))
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long" + ",ids:array<int>" * keep_ids + ">>")
    def of_text(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(*shared.value)
        return pd.Series([cut_pieces(tokenizer.ids(t or "").astype("<u4").tobytes() + last, sequence_tokens, keep_ids) for t in texts])

    return docs.select("doc_id", F.explode(of_text("text")).alias("p")).select("doc_id", "p.*")


def best_fit(demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bins and offsets for items with several ``demands`` each; no bin exceeds any ``capacity``.

    Items go largest first into an open bin that has room for every demand: by ``norm`` the one whose weighted
    residual is smallest afterwards, by ``dot`` the one whose residual fits the item's shape best.
    Offsets add up the first demand within a bin.
    """
    share = demands / capacity
    bins, offsets = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    room, filled, names = np.zeros((len(demands) + 1, len(capacity))), np.zeros(len(demands) + 1, np.int64), np.zeros(len(demands) + 1, np.int64)
    opened, used = 0, 0
    for i in np.lexsort((*share.T[::-1],))[::-1] if len(share) else ():
        need, at = share[i], -1
        if opened:
            left = room[:opened] - need
            fits = (left >= -1e-12).all(axis=1)
            if fits.any():
                score = -(left * left * weights).sum(axis=1) if rule == "norm" else (room[:opened] * need * weights).sum(axis=1)
                at = int(np.where(fits, score, -np.inf).argmax())
        if at < 0:
            at, names[opened], filled[opened], room[opened] = opened, used, 0, 1
            opened, used = opened + 1, used + 1
        bins[i], offsets[i] = names[at], filled[at]
        room[at] -= need
        filled[at] += demands[i, 0]
        if (room[at] <= 1e-12).any():  # full: the last open bin takes its place
            opened -= 1
            names[at], filled[at], room[at] = names[opened], filled[opened], room[opened]
    return bins, offsets


def pack(
    pieces: DataFrame,
    sequence_tokens: int,
    most_pieces: int | None = None,
    most_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (with a ``length`` in tokens, each row packed once).

    A sequence holds at most ``sequence_tokens`` tokens, ``most_pieces`` pieces and an attention cost, the sum of
    squared lengths, of ``most_attention``; without the last two only tokens bind.  Pieces lie gapless from 0.
    Pieces are dealt evenly to groups that are packed apart, which leaves at most a few
    partly filled sequences in each.
    """
    stored = cut_lineage(pieces)
    groups = max(1, round(stored.count() / GROUP_PIECES))
    numbered = stored.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    capacity = np.array([sequence_tokens, most_pieces or sequence_tokens, most_attention or sequence_tokens**2], float)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        length = rows["length"].to_numpy(np.int64)
        bins, offsets = best_fit(np.stack([length, np.ones_like(length), length**2], axis=1), capacity, np.array(weights), rule)
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": bins * groups + key[0], "offset": offsets})

    placed = dealt.select("_group", "_row", "length").groupBy("_group").applyInPandas(run, "_row long, sequence_id long, offset long")
    return numbered.join(placed, "_row").drop("_row")


