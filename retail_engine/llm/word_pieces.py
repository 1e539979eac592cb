"""Greedy word-piece lengths of texts, counted by an automaton that never builds the pieces."""

from __future__ import annotations

import base64
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share

#: Words whose counts a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def read_vocabulary(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 token and rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        return tuple(base64.b64decode(line.split()[0]) for line in lines if line.strip())


class PieceCounter:
    """Longest-match piece counts of words in one pass over their bytes.

    The tokens form a trie.  A node that cannot go on with the next byte has matched some whole
    tokens already: ``popped`` has their number and ``link`` the node of what is left over, so each
    byte is read once.  The tokens themselves are never cut out.
    """

    def __init__(self, tokens) -> None:
        self.step: dict[int, int] = {}  # node << 8 | byte -> node; 0 is the root
        self.link, self.popped = [-1], [0]
        order, whole = [(0, 0, 0)], [False]
        for token in tokens:
            node = 0
            for byte in token:
                key = node << 8 | byte
                if (after := self.step.get(key)) is None:
                    after = self.step[key] = len(whole)
                    order.append((after, node, byte))
                    whole.append(False)
                node = after
            whole[node] = True
        depth = [0] * len(whole)
        for node, parent, _ in order[1:]:
            depth[node] = depth[parent] + 1
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        for node, parent, byte in sorted(order[1:], key=lambda x: depth[x[0]]):
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            at, count = self.link[parent], self.popped[parent]
            while at >= 0 and (at << 8 | byte) not in self.step:
                count += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.step[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 if the vocabulary cannot spell it (it is then one unknown piece)."""
        step, link, popped, node, pieces = self.step, self.link, self.popped, 0, 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            pieces += popped[node]
            node = link[node]
        return pieces if node == 0 else 1


class WordCounts(dict):
    """Piece counts by word, filled on first use and emptied when full."""

    def __init__(self, tokens) -> None:
        super().__init__()
        self.counter = PieceCounter(tokens)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = pieces = self.counter.count(b" " + word)
        return pieces


@lru_cache(maxsize=2)
def _counts(tokens: tuple[bytes, ...]) -> WordCounts:
    return WordCounts(tokens)


def count_pieces(docs: DataFrame, vocabulary: tuple[bytes, ...]) -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` to ``docs``: words between ASCII white space and their greedy pieces.

    Each word is matched with a space before it, as vocabularies mark word starts; the longest token
    that fits is taken each time.  Null and empty texts have 0 of both.
    """
    shared = share(docs, vocabulary)

    @F.pandas_udf("n_words long, n_pieces long")
    def of_text(texts: pd.Series) -> pd.DataFrame:
        counts, out = _counts(shared.value), []
        for text in texts:
            words = (text or b"").split()
            out.append((len(words), sum(map(counts.__getitem__, words))))
        return pd.DataFrame(out, columns=["n_words", "n_pieces"], dtype="int64")

    counted = docs.withColumn("_pieces", of_text(F.col("text").cast("binary")))
    return counted.withColumns({c: F.col(f"_pieces.{c}") for c in ("n_words", "n_pieces")}).drop("_pieces")
