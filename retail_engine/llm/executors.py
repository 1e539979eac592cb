"""What Python functions on executors need: this package, and values they all read."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame

import retail_engine

_ARCHIVE = "retail_engine_package"


def ship_library(df: DataFrame) -> None:
    """Send this package to the executors of ``df``'s session once; they may not have it installed."""
    context = df.sparkSession.sparkContext
    if not any(_ARCHIVE in path for path in context.listFiles):
        source = Path(retail_engine.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{_ARCHIVE}", "zip", source.parent, source.name))


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a model or vocabulary whose size does not depend on the data."""
    ship_library(df)
    return df.sparkSession.sparkContext.broadcast(value)
