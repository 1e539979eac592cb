"""Remove passages that repeat across or within documents, found by windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.graph import cut_lineage

WINDOW_LINES = 3


def _windows(docs: DataFrame) -> DataFrame:
    """Every window of consecutive lines with a hash and its position; windows of blank lines only are left out.

    A text shorter than a window is one window of its own.
    """
    lines = docs.select("doc_id", "version", F.transform(F.split("text", "\n"), lambda line: F.trim(line)).alias("lines"))
    starts = F.sequence(F.lit(0), F.greatest(F.array_size("lines") - WINDOW_LINES, F.lit(0)))
    at = lines.select("doc_id", "version", F.transform(starts, lambda i: F.struct(i.alias("pos"), F.slice("lines", i + 1, WINDOW_LINES).alias("w"))).alias("x"))
    each = at.select("doc_id", "version", F.explode("x").alias("x")).where(F.exists("x.w", lambda line: line != ""))
    # two hashes of 64 bits: one alone would collide among the windows of a very large corpus
    return each.select("doc_id", "version", "x.pos", F.xxhash64("x.w").alias("h1"), F.xxhash64(F.lit("second"), "x.w").alias("h2"))


def remove_repeated_lines(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """Drop lines of ``docs`` (doc_id, text) covered by a window of three lines that occurred before.

    A window's first occurrence, by doc_id and then position, stays; the lines of all later ones go,
    overlapping windows as one run, also where they begin inside the first.  So every line that
    goes still stands where it came first.  Lines compare without the spaces around them.  Adds
    their number as column ``removed`` (int), in place of any of that name; every row and other column stays, also where no line is left (empty text).

    A text of one or two lines goes as a whole where an earlier text consists of the same lines.  Null texts
    stay as they are.  Rows that repeat both doc_id and text are one document and come out alike.
    """
    windows = cut_lineage(_windows(docs.select("doc_id", "text", F.xxhash64("text").alias("version"))))
    place = F.struct("doc_id", "pos", "version")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = windows.join(repeated, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = later.select("doc_id", "version", F.explode(F.sequence("pos", F.col("pos") + WINDOW_LINES - 1)).alias("line"))
    gone = covered.groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))
    found = gone.select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_version")), "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    kept = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    # a window may reach past the end of a short text
    return joined.select(*kept, F.coalesce(F.array_size(lines) - F.array_size(left), F.lit(0)).alias(removed))
