"""Trie of the turns that conversations have in common from their start.

Conversations are first grouped by digests of whole blocks of turns.  Only where different blocks follow the same
beginning are these compared turn by turn, and then each distinct block once, however many conversations hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.llm.graph import cut_lineage

#: Turns of a block.
BLOCK_TURNS = 4
#: Conversation ids written out together for the digest of those that end at a node.
IDS_AT_ONCE = 1 << 16
#: A node's key is two independent 64-bit digests, so that different beginnings never share one.
KEY = ("key1", "key2")
KEY_ENDS = "key1 long, key2 long, ends_sha256 string"


def _key(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{name}").alias(name) for name in KEY]


def turn_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's beginnings: (conv_id, depth, bytes, is_end, key1, key2), from depth 0 without a turn.

    Turns are ordered by ``turn``, null first; those of one number have a fixed order by content.  A key is an exclusive or over digests of each turn
    and its depth, so Spark computes all keys of a conversation in one running pass.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digests = [F.xxhash64(F.lit(salt), role, text).alias(f"turn{salt}") for salt in (1, 2)]
    real = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(1).alias("part"), "turn", *digests, F.octet_length(text).cast("long").alias("bytes"))
    start = [F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *(F.lit(0).cast("long").alias(c) for c in ("turn1", "turn2", "bytes"))]
    rows = real.unionByName(ids.where(F.col("conv_id").isNotNull()).distinct().select("conv_id", *start))
    ordered = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "turn1", "turn2")
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumns({"depth": (F.row_number().over(ordered) - 1).cast("long"), "is_end": F.lead("part").over(ordered).isNull()})
    keys = {f"key{salt}": F.bit_xor(F.xxhash64("depth", f"turn{salt}")).over(upto) for salt in (1, 2)}
    return numbered.withColumns(keys).select("conv_id", "depth", "bytes", "is_end", *KEY)


def _block_groups(keys: DataFrame) -> DataFrame:
    """Distinct blocks after each beginning: (before1, before2, key1, key2, n_convs, conv_id, block, parted).

    ``conv_id`` is the smallest conversation that holds the block; ``parted`` tells that others follow the same beginning.
    """
    block = F.ceil(F.col("depth") / BLOCK_TURNS)
    ends = keys.where(F.col("is_end") | (F.col("depth") % BLOCK_TURNS == 0)).withColumn("block", block)
    along = Window.partitionBy("conv_id").orderBy("depth")
    follow = ends.withColumns({f"before{i}": F.lag(f"key{i}").over(along) for i in (1, 2)})
    groups = follow.groupBy("before1", "before2", *KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("block").alias("block"))
    parted = groups.groupBy("before1", "before2").agg(F.count("*").alias("n")).where("n > 1").select("before1", "before2", F.lit(True).alias("parted"))
    return groups.join(parted, ["before1", "before2"], "left")


def _nodes(keys: DataFrame) -> DataFrame:
    """One row per node: (key1, key2, depth, n_convs, conv_id, bytes)."""
    groups = _block_groups(keys).select("conv_id", "block", "n_convs", "parted")
    turns = keys.withColumn("block", F.ceil(F.col("depth") / BLOCK_TURNS)).join(groups, ["conv_id", "block"])
    columns = [*KEY, "depth", "n_convs", "conv_id", "bytes"]
    counted = [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("bytes").alias("bytes")]
    compared = turns.where("parted").groupBy(*KEY, "depth").agg(*counted)
    return turns.where("parted is null").select(*columns).unionByName(compared.select(*columns))


def _ends(keys: DataFrame) -> DataFrame:
    """Per node where conversations end: how many, and the SHA-256 of their ids in order, joined by commas.

    Ids are joined in ranges first; a task then reads a node's ranges one after the other and holds none of them.
    """
    import hashlib

    import pandas as pd

    last = keys.where("is_end")
    ranges = last.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(frames):
        key, sha = None, None
        for frame in frames:
            done = []
            for key1, key2, ids in zip(frame["key1"], frame["key2"], frame["ids"]):
                if (key1, key2) == key:
                    sha.update(f",{ids}".encode())
                    continue
                if key:
                    done.append((*key, sha.hexdigest()))
                key, sha = (key1, key2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, sha.hexdigest())], columns=[*KEY, "ends_sha256"])

    digests = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").mapInPandas(digest, KEY_ENDS)
    return last.groupBy(*KEY).agg(F.count("*").alias("n_ends")).join(digests, list(KEY))


def _subtrees(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: its children, and leaves and saved tokens of its subtree.

    Every node counts once, for the smallest conversation through it.  What that conversation's nodes hold from a depth
    on is added to its beginning of that depth, so one pass over conversations serves tries of any depth.
    """
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("n_convs") == F.coalesce("n_ends", F.lit(0))).cast("long").alias("leaf"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    rest = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    owned = keys.join(own, ["conv_id", "depth"], "left").withColumn("child", F.lead(F.when(F.col("leaf").isNotNull(), 1).otherwise(0), 1, 0).over(along))
    sums = owned.withColumns({"saved": F.sum("saved").over(rest), "leaf": F.sum("leaf").over(rest)}).where("leaf is not null or child > 0")
    return sums.groupBy(*KEY).agg(
        F.sum("child").alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie over ``turns`` (conv_id, turn, role, text), each a sequence of turns that conversations begin with.

    Per node: ``conv_id``, its smallest conversation; ``depth`` in turns, 0 for the root, which all begin with;
    ``parent_conv_id``, that of the node one turn shorter; ``n_convs``; ``n_children``; ``n_leaves`` of its subtree;
    ``saved_tokens``, the UTF-8 bytes of its subtree's last turns that need no second copy; and ``ends_sha256`` of
    the ids of conversations that end here.  A node is known by conv_id and depth.

    ``conversations`` may name ids without any turn.  Null roles and texts count as empty, a repeated row is one more turn,
    and rows without a conv_id belong to no conversation.  Without conversations there is no node.  Other columns are ignored.
    """
    keys = cut_lineage(turn_keys(turns, conversations))
    ends = _ends(keys)
    nodes = cut_lineage(_nodes(keys).join(ends, list(KEY), "left"))
    whole = cut_lineage(nodes.join(_subtrees(keys, nodes), list(KEY)))
    # only the first node that a conversation has to itself hangs below another conversation's
    first = Window.partitionBy("conv_id").orderBy("depth")
    above = keys.select("conv_id", (F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"up_{c}") for c in KEY))
    tops = whole.select("conv_id", "depth").withColumn("at", F.row_number().over(first)).where("at = 1 and depth > 0").join(above, ["conv_id", "depth"])
    root = whole.where("depth = 0").agg(F.min("conv_id")).scalar()
    deep = whole.where("depth > 0").select(F.col("conv_id").alias("parent"), *(F.col(c).alias(f"up_{c}") for c in KEY))
    hung = tops.where("depth > 1").join(deep, [f"up_{c}" for c in KEY]).select("conv_id", "depth", "parent")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", F.when(F.col("depth") == 1, root).otherwise(F.col("conv_id"))))
    empty = F.sha2(F.lit(""), 256)
    return whole.join(hung, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
