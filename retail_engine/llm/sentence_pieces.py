"""SentencePiece encoding and decoding of texts by a Viterbi search over whole batches of words.

Distinct words of equal length advance together, one character at a time.  Substring hashes probe the
sorted hashes of the pieces, and vectorised maxima keep the best way to each position.

For models built by merging, the right segmentation is the one that merging pieces by priority
leads to.  It is the only one in which every two neighbours could not have merged differently, so
words whose best-scoring path fails that test are searched again among neighbours that pass it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share

SPACE = "▁"
#: Multiplier of the rolling hash, modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Marks a substring that is no piece, and a single character that is none.
NO_PIECE, UNKNOWN_CHAR = -1, -2
NEVER = 1 << 30
#: Leaves the top 20 bits of a hash.
MAYBE_SHIFT = np.uint64(44)
#: Characters searched at once and bytes of text split at once; they bound the memory of a step.
CHARS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 4 << 20
#: Words whose ids a process remembers before it starts anew.
REMEMBERED_WORDS = 400_000


def merge(symbols: list[str], priority: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge neighbours by priority, leftmost first, until none form a piece; also the last pair merged."""
    last = None
    while len(symbols) > 1:
        rank, at = min((priority.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if rank == NEVER:
            break
        last = (symbols[at], symbols[at + 1])
        symbols = [*symbols[:at], "".join(last), *symbols[at + 2 :]]
    return symbols, last


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) & (1 << 64) - 1
    return value


@dataclass
class Pieces:
    """A model's pieces as arrays over their ids, with their sorted hashes."""

    text: list[str]
    keys: np.ndarray  # sorted hashes of the pieces
    ids: np.ndarray  # their ids
    maybe: np.ndarray  # which values the top bits of a piece's hash take
    hash: np.ndarray
    power: np.ndarray  # BASE to the length of the piece
    rank: np.ndarray  # order of merging; single characters come before all
    left: np.ndarray  # what the piece was merged from, itself for a character
    right: np.ndarray
    bytes: np.ndarray  # ids of the 256 byte pieces
    longest: int
    cost: np.ndarray  # of using a piece: few pieces first, then those merged early; the last two are for what is none

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        some = np.flatnonzero(self.maybe[hashes >> MAYBE_SHIFT])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        same = self.keys[at] == hashes[some]
        found[some[same]] = self.ids[at[same]]
        return found


def read_model(path: str) -> Pieces:
    """Load a merge-based model with byte fallback from a ``.model`` file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    text = [model.id_to_piece(i) for i in range(size)]
    byte = np.array([i for i in range(size) if model.is_byte(i)], np.int32)
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    order = {-s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
    priority = {text[i]: order[-model.get_score(i)] for i in plain}
    rank, left, right = np.full(size, -1, np.int64), np.arange(size, dtype=np.int32), np.arange(size, dtype=np.int32)
    name, usable = {text[i]: i for i in plain}, []
    for i in plain:
        if len(text[i]) > 1:
            symbols, last = merge(list(text[i]), priority)
            if len(symbols) > 1 or any(part not in name for part in last):
                continue  # merging never leads to this piece
            rank[i], left[i], right[i] = priority[text[i]], name[last[0]], name[last[1]]
        usable.append(i)
    hashes = np.zeros(size, np.uint64)
    hashes[usable] = [_hash(text[i]) for i in usable]
    ids = np.array(usable, np.int32)[np.argsort(hashes[usable])]
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes[ids] >> MAYBE_SHIFT] = True
    power = np.array([pow(int(BASE), len(t), 1 << 64) for t in text], np.uint64)
    longest = max(len(text[i]) for i in usable)
    # multiples of longest + 1 leave room to add the length of a piece
    cost = np.append(10**6 + np.maximum(rank, 0), [10**7, 10**12]) * (longest + 1)
    return Pieces(text, hashes[ids], ids, maybe, hashes, power, rank, left, right, byte, longest, cost)


def neighbours(a: np.ndarray, b: np.ndarray, p: Pieces) -> np.ndarray:
    """Whether merging leaves pieces ``a`` and ``b`` side by side.

    Undoes the merges of both, latest first.  If what then touches could have merged earlier than
    what was undone, merging would have gone another way.
    """
    good = np.ones(len(a), bool)
    at = np.flatnonzero((a >= 0) & (b >= 0))
    a, b, limit = a[at], b[at], np.full(len(at), NEVER)
    while len(at):
        joined = p.find(p.hash[a] * p.power[b] + p.hash[b])
        crossed = (joined >= 0) & (p.rank[joined] < limit)
        good[at[crossed]] = False
        late_a, late_b = p.rank[a], p.rank[b]
        on = ~crossed & (np.maximum(late_a, late_b) >= 0)
        undo_a = late_a > late_b
        limit = np.where(undo_a, late_a, late_b + 1)[on]
        a, b, at = np.where(undo_a, p.right[a], a)[on], np.where(undo_a, b, p.left[b])[on], at[on]
    return good


def _substrings(chars: np.ndarray, p: Pieces) -> np.ndarray:
    """Pieces by where they end, their length less one, and the word (a row of ``chars``)."""
    count, size = chars.shape
    symbol, power = chars.T.astype(np.uint64) + np.uint64(1), np.uint64(1)
    hashes, pieces = np.zeros((size, count), np.uint64), np.full((size, min(size, p.longest), count), NO_PIECE, np.int32)
    for more in range(pieces.shape[1]):
        hashes[more:] += symbol[: size - more] * power
        pieces[more:, more] = p.find(hashes[more:].ravel()).reshape(-1, count)
        with np.errstate(over="ignore"):
            power = power * BASE
    single = pieces[:, 0]
    single[single == NO_PIECE] = UNKNOWN_CHAR
    return pieces


def _search(chars: np.ndarray, p: Pieces, strict: bool) -> np.ndarray:
    """Best path of each row of ``chars`` (words of one length): the piece that ends at each position, or NO_PIECE.

    ``strict`` only lets pieces follow each other that merging leaves side by side.
    """
    count, size = chars.shape
    pieces, rows = _substrings(chars, p), np.arange(count)
    score = np.zeros((size + 1, count), np.int64)
    last, length = np.full((size + 1, count), UNKNOWN_CHAR, np.int32), np.zeros((size + 1, count), np.int64)
    for end in range(1, size + 1):
        ways = pieces[end - 1, :end]
        if strict:
            less, row = np.nonzero(ways[: end - 1] != NO_PIECE)
            apart = ~neighbours(last[end - 1 - less, row], ways[less, row], p)
            ways[less[apart], row[apart]] = NO_PIECE
        lengths = np.arange(1, len(ways) + 1)
        best = (score[end - lengths] - p.cost[ways] - lengths[:, None]).max(axis=0)
        length[end] = -best % (p.longest + 1)
        score[end], last[end] = best + length[end], ways[length[end] - 1, rows]
    path, at = np.full((count, size), NO_PIECE, np.int32), np.full(count, size)
    while len(rows):
        path[rows, at[rows] - 1] = last[at[rows], rows]
        at[rows] -= length[at[rows], rows]
        rows = rows[at[rows] > 0]
    return path


def _encode_equal(words: list[str], p: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that have the same length, one after the other, and how many each has."""
    size = len(words[0])
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size)
    path = _search(chars, p, strict=False)
    row, end = np.nonzero(path != NO_PIECE)
    piece = path[row, end]
    pair = np.flatnonzero(row[1:] == row[:-1])
    wrong = np.unique(row[pair[~neighbours(piece[pair], piece[pair + 1], p)]])
    if len(wrong):
        path[wrong] = _search(chars[wrong], p, strict=True)
        row, end = np.nonzero(path != NO_PIECE)
        piece = path[row, end]
    if len(bare := np.flatnonzero(piece < 0)):  # characters without a piece are spelled in bytes
        spelled = [chr(c).encode("utf-8", "replace") for c in chars[row[bare], end[bare]].tolist()]
        size = np.ones(len(piece), np.int64)
        size[bare] = [len(s) for s in spelled]
        row, piece, inside = np.repeat(row, size), np.repeat(piece, size), np.repeat(piece < 0, size)
        piece[inside] = p.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return piece, np.bincount(row, minlength=len(words))


def encode_words(words: list[str], p: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of non-empty ``words`` in one array, and where in it each word's begin and how many they are."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    flat, first, size, filled = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else ():
        for part in np.array_split(same, 1 + len(same) * lengths[same[0]] // CHARS_AT_ONCE):
            ids, size[part] = _encode_equal([words[i] for i in part.tolist()], p)
            flat.append(ids)
            first[part] = filled + np.cumsum(size[part]) - size[part]
            filled += len(ids)
    return np.concatenate(flat), first, size


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all ``texts``, each with the marked spaces before it, and how many words each text has."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parts = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
    words, ends = parts.flatten(), np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    # an empty part is one more space before what follows; the last part of a text ends a word in any case
    whole = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    whole[ends - 1] = True
    at = np.flatnonzero(whole)
    spaces = np.diff(at, prepend=-1)
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    if len(empty := np.flatnonzero(pc.equal(texts, "").to_numpy(zero_copy_only=False))):
        kept = np.repeat(~np.isin(np.arange(len(counts)), empty), counts)
        at, spaces, counts[empty] = at[kept], spaces[kept], 0
    marks = pc.binary_repeat(pa.scalar(SPACE, pa.large_string()), pa.array(spaces))
    return pc.binary_join_element_wise(marks, words.take(pa.array(at)), pa.scalar("", pa.large_string())), counts


class Encoder:
    """Encodes texts and remembers the ids of their words, in a few arrays that stay small in memory."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.place: defaultdict[str, int] = defaultdict()
        self.place.default_factory = self.place.__len__  # a new word takes the next place
        self.clear()

    def clear(self) -> None:
        self.place.clear()  # a new dictionary would leave the old one, which refers to itself, in memory
        self.flat, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def places(self, words: list[str]) -> np.ndarray:
        """Where ``first`` and ``size`` have distinct ``words``; new ones are searched together."""
        place = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        new = np.flatnonzero(place >= len(self.first))
        flat, first, size = encode_words([words[i] for i in new.tolist()], self.pieces)
        self.first = np.concatenate([self.first, first + len(self.flat)])
        self.size = np.concatenate([self.size, size.astype(np.int32)])
        self.flat = np.concatenate([self.flat, flat])
        return place

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as lists."""
        if len(self.place) > REMEMBERED_WORDS:
            self.clear()
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        word = self.places(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        first, size = self.first[word], self.size[word]
        upto = np.cumsum(size, dtype=np.int64)
        ids = self.flat[np.arange(size.sum()) + np.repeat(first - upto + size, size)]
        ends = np.concatenate([[0], upto])[np.cumsum(np.concatenate([[0], counts]))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about BYTES_AT_ONCE, each of one text at least."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


_encoders: dict[bytes, Encoder] = {}


def remembered(pieces: Pieces) -> Encoder:
    """This process's encoder for a model; tasks that follow each other share it."""
    model = pieces.keys.tobytes()
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = Encoder(pieces)
    return _encoders[model]


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``ids`` (array<int>) to ``docs``: the piece ids of ``text``.  Null and empty texts have none."""
    shared = share(docs, pieces)

    @F.arrow_udf("array<int>")
    def of_text(texts: pa.Array) -> pa.Array:
        encoder = remembered(shared.value)
        return pa.concat_arrays([encoder.encode(part) for part in in_parts(texts)])

    # else Spark would encode again for each later column that reads the ids
    return docs.withColumn("ids", of_text.asNondeterministic()("text"))


def decode(coded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded`` to a table with ``ids``: the text they stand for, an empty one for null or no ids."""
    spelled = [t.replace(SPACE, " ").encode() for t in pieces.text]
    for value, i in enumerate(pieces.bytes):
        spelled[i] = bytes([value])
    shared = share(coded, spelled)

    @F.arrow_udf("string")
    def of_ids(ids: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        parts = pa.array(shared.value, pa.binary()).take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")
        try:
            text = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text has
            text = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(text, 1)

    return coded.withColumn("decoded", of_ids("ids"))
