"""Compare the rows of a bucket pairwise without ever holding a large bucket in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_cells(rows: DataFrame, item: str, most_rows: int) -> DataFrame:
    """Deal the rows of each ``bucket`` to cells, so that every two of its rows meet in one cell.

    A bucket of up to ``most_rows`` rows is one cell.  A larger one is cut into blocks by
    a hash of ``item``, and each two blocks make a cell; ``block`` tells a row's own.
    Rows come out partitioned and sorted by ``cell``; ``crossing`` marks cells of two blocks,
    where only rows of different blocks need comparing.
    """
    large = rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > most_rows)
    blocks = F.coalesce(F.ceil(F.col("n") / most_rows), F.lit(1)).cast("int")
    met = (
        rows.join(large, "bucket", "left")
        .withColumn("block", F.pmod(F.xxhash64(F.col(item), F.lit("block")), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    dealt = met.withColumn("cell", cell).withColumn("crossing", F.col("block") != F.col("other"))
    return dealt.drop("n", "other").repartition("cell").sortWithinPartitions("cell")


def whole_cells(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``cell`` so that no cell is spread over two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        cells = frame["cell"].to_numpy()
        start = len(cells) - int(np.argmax(cells[::-1] != cells[-1])) if cells[0] != cells[-1] else 0
        if held and (start or held[-1]["cell"].iloc[-1] != cells[0]):
            first = int(np.argmax(cells != held[-1]["cell"].iloc[-1]))
            yield pd.concat([*held, frame.iloc[:first]], ignore_index=True)
            held, frame, start = [], frame.iloc[first:], start - first
        if start:
            yield frame.iloc[:start].reset_index(drop=True)
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
