"""Stored tables that change together: all of a run's writes become visible at once, or none does.

Every run writes Parquet folders of its own.  One marker, written last, lists the folders that each table
consists of from then on.  A run that stops earlier leaves all tables as they were, and the next start goes on
from the last marker.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from retail_engine.functions.frames import union_all
from retail_engine.session import list_dirs, path_exists, read_marker, write_marker

# Folders that a table may consist of before an append writes it anew as one.
MOST_PARTS = 64

_RUN = "run="
_DONE = "_COMMITTED"


class TablesTogether:
    """The tables below ``root`` as the last committed run left them, or the last one before number ``before``."""

    def __init__(self, spark: SparkSession, root: str, before: int | None = None) -> None:
        self.spark, self.root = spark, root
        numbers = sorted((int(name[len(_RUN):]) for name in list_dirs(spark, root) if name.startswith(_RUN)), reverse=True)
        done = (n for n in numbers if (before is None or n < before) and path_exists(spark, self._marker(n)))
        self.run = next(done, 0)
        self.parts: dict[str, list[str]] = json.loads(read_marker(spark, self._marker(self.run))) if self.run else {}

    def _folder(self, run: int) -> str:
        return f"{_RUN}{run:06d}"

    def _marker(self, run: int) -> str:
        return f"{self.root}/{self._folder(run)}/{_DONE}"

    def read(self, name: str, schema=None) -> DataFrame | None:
        """A table, or None before its first rows.  With ``schema`` an absent table is an empty one."""
        if name not in self.parts:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return union_all(reader.parquet(f"{self.root}/{part}") for part in self.parts[name])

    def commit(
        self,
        append: Mapping[str, DataFrame] = {},
        replace: Mapping[str, DataFrame] = {},
        partition_by: Mapping[str, Sequence[str]] = {},
        run: int | None = None,
        after: Mapping[str, Callable[[], DataFrame]] = {},
    ) -> TablesTogether:
        """Add rows to some tables and write others anew, as the next run or the given one; returns the tables after it.

        Rows may be computed from the tables as they are, since nothing is overwritten.  The tables of ``after`` are
        written anew too, made once all others are written.
        """
        run = run or self.run + 1
        parts = dict(self.parts)
        full = [name for name in append if len(parts.get(name, ())) >= MOST_PARTS]
        replace = {**replace, **{name: self.read(name).unionByName(append[name]) for name in full}}
        for name, rows in {**append, **replace, **after}.items():
            part = f"{self._folder(run)}/{name}"
            rows = rows() if name in after else rows
            rows.write.mode("overwrite").partitionBy(*partition_by.get(name, ())).parquet(f"{self.root}/{part}")
            parts[name] = [part] if name in replace or name in after else [*parts.get(name, []), part]
        write_marker(self.spark, self._marker(run), json.dumps(parts))
        return TablesTogether(self.spark, self.root)
