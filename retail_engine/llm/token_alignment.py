"""Align the tokens that two tokenizers cut from the same texts, and count which tokens end together.

Tasks work on whole Arrow batches: token lists are flattened with the index of their text, byte lengths are summed
within each text, and a hash join on (text, byte offset) finds where tokens of both end.  What is counted per text
in Arrow is merged over the corpus by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_engine.llm.executors import share
from retail_engine.llm.packing import Tokenizer
from retail_engine.llm.sentence_pieces import SPACE, in_parts
from retail_engine.session import scratch_dir

#: What follows a token in the text form of groups: another of its side, the other side, a new group, or nothing.
SEPARATORS = (",", "|", ";", "")
ALIGNED = "n_a long, n_b long, groups string, links array<struct<a:int,b:int,n:int>>"


class Side:
    """One tokenizer: how it encodes a list of texts, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, pa.array(tokens, pa.large_binary())

    def lists(self, texts: pa.Array) -> pa.LargeListArray:
        """Ids of each text."""
        ids = self.encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat))


@lru_cache(maxsize=1)
def _sides(ranks: bytes, model: bytes) -> tuple[Side, Side]:
    import sentencepiece

    bpe = Tokenizer(ranks, {})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = pieces.get_piece_size()
    spelled = [bytes([int(t[3:-1], 16)]) if pieces.is_byte(i) else t.replace(SPACE, " ").encode() for i in range(size) for t in [pieces.id_to_piece(i)]]
    return (
        Side(lambda texts: [bpe.ids(" " + t).tolist() for t in texts], [bpe.full.decode_single_token_bytes(i) for i in range(bpe.full.n_vocab)]),
        Side(lambda texts: pieces.encode(texts, num_threads=1), spelled),
    )


@lru_cache(maxsize=1)
def _numbers(most: int) -> pa.Array:
    """Every id below ``most`` in decimal, once before each separator."""
    return pa.array([f"{i}{s}" for s in SEPARATORS for i in range(most)], pa.large_string())


def _contents(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an array of strings that starts at offset 0."""
    if not len(array):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = array.buffers()
    return np.frombuffer(offsets, np.int64, len(array) + 1), np.frombuffer(data or b"", np.uint8)


def _spells(lists: pa.LargeListArray, tokens: pa.Array, texts: pa.Array) -> np.ndarray:
    """Whether the joined tokens of each list are its text."""
    ends, found = _contents(tokens.take(lists.flatten()))
    at, wanted = _contents(pa.concat_arrays([texts]).cast(pa.large_binary()))
    first = ends[lists.offsets.to_numpy()]
    same = np.diff(first) == np.diff(at)
    if same.all() and np.array_equal(found[: first[-1]], wanted[: at[-1]]):
        return same
    return np.array([s and np.array_equal(found[a:b], wanted[c:d]) for s, a, b, c, d in zip(same, first, first[1:], at, at[1:])], bool)


def _ends(lists: pa.LargeListArray, tokens: pa.Array) -> pa.Table:
    """Each token's place among all, and as one key its text and the byte of that text where it ends."""
    text = pc.list_parent_indices(lists).to_numpy()
    upto = np.cumsum(pc.binary_length(tokens).take(lists.flatten()).to_numpy(), dtype=np.int64)
    before = np.concatenate([[0], upto])[lists.offsets.to_numpy()]
    return pa.table({"end": text << 32 | upto - before[text], "at": np.arange(len(upto))})


def align_batch(texts: pa.Array, a: Side, b: Side) -> list[pa.Array]:
    """The columns of ALIGNED for an array of strings."""
    told = pa.array(np.arange(len(texts))).filter(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0))
    some = texts.take(told).cast(pa.large_string())
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), some, pa.scalar(" ", pa.large_string()))
    lists = [side.lists(some) for side in (a, b)]
    good = pa.array(np.logical_and(*(_spells(ids, side.tokens, spaced) for ids, side in zip(lists, (a, b)))))
    place = told.filter(good).to_numpy()  # texts that have tokens
    (a_lists, b_lists) = (pa.concat_arrays([ids.filter(good)]) for ids in lists)
    a_ids, b_ids = a_lists.flatten().to_numpy(), b_lists.flatten().to_numpy()

    met = _ends(a_lists, a.tokens).join(_ends(b_lists, b.tokens), "end", join_type="inner", right_suffix="_b", use_threads=False)
    order = np.argsort(met["at"].to_numpy())
    a_at, b_at = met["at"].to_numpy()[order], met["at_b"].to_numpy()[order]

    # groups as text: A's tokens of a group stand after all of B's before it, B's after all of A's up to it
    a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_last[a_at], b_last[b_at] = 1, 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_size, b_size = (np.diff(ids.offsets.to_numpy()) for ids in (a_lists, b_lists))
    b_last *= 2
    b_last[np.cumsum(b_size) - 1] = 3
    most = max(len(a.tokens), len(b.tokens))
    merged = np.zeros(len(a_ids) + len(b_ids), np.int64)
    merged[np.arange(len(a_ids)) + np.concatenate([[0], b_at + 1])[a_group]] = a_last * most + a_ids
    merged[np.arange(len(b_ids)) + (a_at + 1)[b_group]] = b_last * most + b_ids
    offsets, written = _contents(_numbers(most).take(pa.array(merged)))
    ends = np.zeros(len(texts), np.int64)
    ends[place] = np.diff(offsets[np.concatenate([[0], np.cumsum(a_size + b_size)])])
    groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends)])), pa.py_buffer(written))

    pairs = pa.table({"text": pc.list_parent_indices(a_lists).to_numpy()[a_at], "a": a_ids[a_at], "b": b_ids[b_at]})
    counted = pairs.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    found = np.bincount(place[counted["text"].to_numpy()], minlength=len(texts))
    fields = [counted[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")]
    links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(found)]), pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))

    sizes = np.zeros((2, len(texts)), np.int64)
    sizes[:, place] = a_size, b_size
    return [pa.array(sizes[0]), pa.array(sizes[1]), groups.cast(pa.string()), links]


def align_tokens(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Tokens of ``text`` under a byte-level BPE vocabulary (A) and a SentencePiece model (B), and where they meet.

    Adds to ``docs``, replacing columns of these names: ``n_a`` and ``n_b`` tokens; ``groups``, the token ids between two
    offsets where both end, as ``a1,a2|b1;a3|b2,b3``; and ``links``, each pair of ids that end together and how often.
    A is given the text with a space before it, as B adds one itself.  Null and empty texts have no tokens, nor has a text
    that the tokens of either side do not spell.
    """
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        shared = share(docs, (ranks.read(), model.read()))
    added = StructType.fromDDL(ALIGNED)
    kept = [name for name in docs.columns if name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*shared.value)
        for batch in batches:
            first = 0
            for part in in_parts(batch["text"]):  # small parts, as groups take several times the room of their text
                rows = batch.slice(first, len(part)).select(kept)
                yield pa.RecordBatch.from_arrays([*rows.columns, *align_batch(part, *sides)], [*kept, *added.names])
                first += len(part)

    return docs.mapInArrow(run, StructType([*docs.select(*kept).schema, *added]))


def corpus_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all of ``aligned``, and whether no other A id is linked more often to its B id."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add to rows with ``links`` how common these are in the whole table: ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` are the links whose pair is its B id's most frequent one, ties included; ``count_sum`` adds up each link's
    count over the table.  Replaces columns of these names.  The rows are stored once in the shared scratch folder.  The
    counts are stored too, so that Spark knows their size when it chooses how to join them.
    """
    spark, folder = aligned.sparkSession, scratch_dir(aligned.sparkSession, "links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    corpus_links(rows).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    links = rows.select("_row", F.explode("links").alias("l")).select("_row", "l.*").join(counts, ["a", "b"])
    weights = {"n_links": F.sum("n"), "n_best": F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)), "count_sum": F.sum(F.col("n") * F.col("count"))}
    weighed = links.groupBy("_row").agg(*(total.alias(f"_{name}") for name, total in weights.items()))
    found = rows.join(weighed, "_row", "left").withColumns({name: F.coalesce(f"_{name}", F.lit(0)).cast("long") for name in weights})
    return found.drop("_row", *(f"_{name}" for name in weights))
