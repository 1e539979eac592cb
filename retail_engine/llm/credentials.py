"""Find credentials in texts: fixed patterns, and formats learned from the credentials they match.

The values that the patterns match are labelled credentials.  From each kind's values a
probabilistic automaton is inferred: a prefix tree whose states are merged wherever their
continuations are statistically alike.  Every other long token is then scored by how likely each
format is to have written it, against an automaton of ordinary tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share, ship_library

KINDS = ("assign", "access", "hex")
#: A name, a sign and a value of 12 or more characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Documents that training looks at, on average, and values it keeps of each kind.
TRAIN_DOCS = 20_000
TRAIN_VALUES = 1_000
#: Bits by which a format must beat ordinary tokens, and what a symbol new to a state costs these.
MARGIN_BITS = 16.0
NOVEL_BITS = 12.0

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end) in code points, ordered by start and kind."""
    spans = []
    if any(name in (low := text.lower()) for name in ASSIGN_NAMES) or not low.isascii():
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _symbols(value: str) -> str:
    """Characters by class: a to f, other small letters, capitals and digits; the rest stand for themselves."""
    return value.translate(_CLASSES)


_CLASSES = str.maketrans({c: k for k, chars in {"a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}.items() for c in chars})


@dataclass
class Format:
    """A probabilistic automaton: per state, the next state and cost in bits of each symbol ('' ends)."""

    moves: list[dict[str, tuple[int, float]]]

    def bits(self, symbols: str, novel: float = math.inf) -> float:
        """Code length of a value.  A symbol that a state never saw costs ``novel`` and stays there."""
        state, total = 0, 0.0
        for s in (*symbols, ""):
            state, cost = self.moves[state].get(s, (state, novel))
            total += cost
        return total


class _State:
    """How often values ended here, and for each symbol the next state and how often it was taken."""

    def __init__(self) -> None:
        self.ends, self.next, self.taken = 0, {}, {}

    @property
    def seen(self) -> int:
        return self.ends + sum(self.taken.values())


def _alike(a: _State, b: _State, bound: float) -> bool:
    """Whether both states, and all that follows them, go on with shares that chance alone could set apart."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        n, m = a.seen, b.seen
        most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        if abs(a.ends / n - b.ends / m) > most:
            return False
        if any(abs(a.taken.get(s, 0) / n - b.taken.get(s, 0) / m) > most for s in a.taken.keys() | b.taken.keys()):
            return False
        todo += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys() if a.next[s] is not b.next[s]]
    return True


def _fold(a: _State, b: _State) -> None:
    """Add the counts of ``b`` and of the tree below it to ``a``."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        a.ends += b.ends
        for s, after in b.next.items():
            if s in a.next:
                todo.append((a.next[s], after))
            else:
                a.next[s] = after
            a.taken[s] = a.taken.get(s, 0) + b.taken[s]


def infer_format(values: Iterable[str], confidence: float = 0.3) -> Format:
    """Infer an automaton from the symbols of ``values`` by merging the states of their prefix tree.

    States are visited outwards from the root.  One merges into an earlier state if the two are
    alike by Hoeffding's bound at ``confidence``; else it becomes a state of its own.
    """
    root = _State()
    for value in sorted(values):
        state = root
        for s in value:
            state.taken[s] = state.taken.get(s, 0) + 1
            state = state.next.setdefault(s, _State())
        state.ends += 1
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    kept, waiting = [root], [(root, s) for s in sorted(root.next)]
    while waiting:
        parent, s = waiting.pop(0)
        state = parent.next[s]
        if any(state is k for k in kept):
            continue
        same = next((k for k in kept if _alike(k, state, bound)), None)
        if same is None:
            kept.append(state)
            waiting += [(state, c) for c in sorted(state.next)]
        else:
            parent.next[s] = same
            _fold(same, state)
            waiting = [(k, c) for k in kept for c in sorted(k.next) if not any(k.next[c] is x for x in kept)]
    name = {id(k): i for i, k in enumerate(kept)}
    moves = []
    for k in kept:
        total = k.seen or 1
        ways = {s: (name[id(k.next[s])], -math.log2(n / total)) for s, n in k.taken.items()}
        moves.append(ways | ({"": (name[id(k)], -math.log2(k.ends / total))} if k.ends else {}))
    return Format(moves)


@dataclass
class Formats:
    """The inferred automaton of each kind, and that of ordinary tokens."""

    kinds: dict[str, Format]
    ordinary: Format

    def kind_of(self, token: str) -> str | None:
        """The likeliest kind of credential, or None for an ordinary token."""
        if not self.kinds:
            return None
        symbols = _symbols(token)
        bits, kind = min((f.bits(symbols), k) for k, f in self.kinds.items())
        return f"like_{kind}" if bits + MARGIN_BITS <= self.ordinary.bits(symbols, NOVEL_BITS) else None


def _tokens_apart(text: str, spans: list[Span]) -> Iterable[tuple[int, int]]:
    """Long tokens that no span touches, without the full stop of a sentence."""
    busy, at = sorted((s[1], s[2]) for s in spans), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".=-"))
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if end - start >= ASSIGN_CHARS and not any(a < end and start < b for a, b in busy[at : at + len(KINDS)]):
            yield start, end


def labelled_tokens(docs: DataFrame, sample_docs: int = TRAIN_DOCS, values: int = TRAIN_VALUES) -> pd.DataFrame:
    """Credentials by kind from all documents, and ordinary long tokens (kind null) from a sample of them.

    The sample is about ``sample_docs`` documents by a hash of doc_id.  Of what is found about ``values`` of each kind
    stay, by a hash of the value, so a kind is learned however rare it is among all documents.
    """
    ship_library(docs)
    part = sample_docs / max(1, docs.count())
    sampled = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) < part * (1 << 30)

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def of_text(texts: pd.Series, sampled: pd.Series) -> pd.Series:
        out = []
        for text, more in zip(texts, sampled):
            spans = pattern_spans(text)
            found = [{"kind": k, "value": ASSIGN.match(text, a)[2] if k == "assign" else text[a:b]} for k, a, b in spans]
            out.append(found + [{"kind": None, "value": text[a:b]} for a, b in (_tokens_apart(text, spans) if more else ())])
        return pd.Series(out)

    found = docs.where("text is not null").select(F.explode(of_text("text", sampled)).alias("x")).select("x.*").distinct()
    ranked = found.groupBy("kind").agg(F.count("*").alias("n")).withColumnRenamed("kind", "of")
    near = found.join(F.broadcast(ranked), F.col("kind").eqNullSafe(F.col("of")))
    chance = F.pmod(F.xxhash64("value"), F.lit(1 << 30)) / F.lit(1 << 30)
    return near.where(chance < F.lit(values) / F.col("n")).select("kind", "value").toPandas()


def learn_formats(tokens: pd.DataFrame) -> Formats:
    """One automaton for each kind of ``tokens`` (kind, value), and one for those without a kind.

    Ordinary tokens are also learned in capitals, as headings write them.
    """
    values = {k: v["value"] for k, v in tokens.groupby(tokens["kind"].fillna(""))}
    ordinary = values.pop("", pd.Series(dtype=object))
    kinds = {str(k): infer_format(map(_symbols, v)) for k, v in values.items()}
    return Formats(kinds, infer_format(map(_symbols, [*ordinary, *ordinary.str.upper()])))


def all_spans(text: str, formats: Formats, known: dict[str, str | None]) -> list[Span]:
    """The patterns' spans and those of tokens written in a learned format, by start."""
    spans = pattern_spans(text)
    more = []
    for a, b in _tokens_apart(text, spans):
        token = text[a:b]
        if token not in known:
            if len(known) >= 200_000:
                known.clear()
            known[token] = formats.kind_of(token)
        if known[token]:
            more.append((known[token], a, b))
    return sorted(spans + more, key=lambda s: s[1]) if more else spans


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (kind, start, end), in code points, end exclusive.

    Kinds are those of the patterns (assign, access, hex) and ``like_`` with the kind whose learned format a token
    has.  Spans of different patterns may overlap; learned ones touch no other.  Null and empty
    texts have none.
    """
    shared = share(docs, formats)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of_text(texts: pd.Series) -> pd.Series:
        known: dict[str, str | None] = {}
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", shared.value, known)] for t in texts])

    return docs.withColumn("secrets", of_text("text"))


def mask_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """Replace every secret in ``text`` by its kind in square brackets; overlapping ones become one."""
    shared = share(docs, formats)

    @F.pandas_udf("string")
    def of_text(texts: pd.Series) -> pd.Series:
        known: dict[str, str | None] = {}
        return pd.Series([None if t is None else mask(t, all_spans(t, shared.value, known)) for t in texts], dtype=object)

    return docs.withColumn("text", of_text("text"))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans, ordered by start, replaced by the first one's kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
