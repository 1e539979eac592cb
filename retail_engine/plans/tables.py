"""Versioned Parquet tables: each write goes to a new version folder, readers see the latest complete one.

Parquet has no in-place upsert, and overwriting a table that the same job reads
fails, so state-carrying jobs (incremental fact, customer history, ingest state)
write the new state as a new version and then mark it complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from retail_engine.session import list_dirs, path_exists, read_marker, write_marker

_PREFIX = "v="
_DONE = "_COMMITTED"
# What Spark names the partition folder of NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def versions_of(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if path_exists(spark, f"{root}/{name}/{_DONE}"):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _latest_parts(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that make up the latest committed version."""
    versions = versions_of(spark, root)
    if not versions:
        return []
    name = f"{_PREFIX}{versions[-1]:06d}"
    return read_marker(spark, f"{root}/{name}/{_DONE}").split() or [name]


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version, or None when the table has never been written."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [f"{root}/{name}" for name in _latest_parts(spark, root)]
    # One scan over all folders; the version folder would else show up as a partition column.
    return reader.option("basePath", root).parquet(*parts).drop(_PREFIX[:-1]) if parts else None


def write_version(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    version: int | None = None,
    marker: Callable[[str], str] = str,
) -> str:
    """Write ``df`` as the next version of the table at ``root``, or the given one, and commit it."""
    spark = df.sparkSession
    versions = versions_of(spark, root)
    path = f"{root}/{_PREFIX}{version or (versions[-1] + 1 if versions else 1):06d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_marker(spark, f"{path}/{_DONE}", marker(path.rpartition("/")[2]))
    return path


def append_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Commit a version that adds the rows of ``df`` to the latest one.

    Only the new rows are written, to a folder of their own.  The marker names it and the folders
    that the version before consists of, so a stopped append shows no row.
    """
    earlier = _latest_parts(df.sparkSession, root)
    return write_version(df, root, partition_by, marker=lambda name: "\n".join([*earlier, name]))


def replace_partitions(df: DataFrame, root: str, column: str, values: Iterable[object]) -> str:
    """Commit a version in which ``df`` takes the place of the partitions where ``column`` is one of ``values``.

    All other partitions stay the files they are.  The table must be partitioned by ``column`` alone.
    """
    spark = df.sparkSession
    replaced = {f"{column}={_NULL_PARTITION if v is None else v}" for v in values}
    kept = []
    for part in _latest_parts(spark, root):
        folders = [part] if "/" in part else [f"{part}/{name}" for name in list_dirs(spark, f"{root}/{part}")]
        kept += [name for name in folders if name.rpartition("/")[2] not in replaced]
    return write_version(df, root, [column], marker=lambda name: "\n".join([*kept, name]))
