"""Streaming pipelines over landed files, resumable from their checkpoints.

* Feed pages stream statelessly into the raw event table (append sink).
* Raw events are merged into a deduplicated event table in ``foreachBatch``; the latest
  delivery wins even when it arrives much later.  A micro-batch only adds its own deliveries
  and then commits them, so what is written follows the batch; readers pick the latest.  A stop
  at any point loses nothing and a replayed micro-batch that was committed changes nothing.
* Reports over the events change with the table in each micro-batch, and so are current and exact
  after every batch and any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.operators.cleaning import event_delivery_order, latest_per_key, type_marketing_events
from retail_engine.plans.together import MOST_PARTS, TablesTogether
from retail_engine.schemas import schema_of
from retail_engine.streaming.event_reports import updated_reports
from retail_engine.sources.feed import as_raw_events, explode_event_pages, flatten_events


def file_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Rows of a raw table's files as they land, at most ``max_files`` new files in a batch."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def stream_event_pages(
    spark: SparkSession,
    pages_dir: str,
    events_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Land every newly arrived feed page into the raw event table, then stop.

    Progress lives in ``checkpoint``: a restart resumes after the last committed
    micro-batch, and the file sink's log keeps a replayed batch from landing twice.
    """
    pages = file_stream(spark, pages_dir, "feed_pages", max_files)
    flat = flatten_events(explode_event_pages(pages), F.col("run_id"), F.col("landed_at"))
    query = (
        as_raw_events(flat)
        .writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class DedupedEvents:
    """The deduplicated raw event table (one winning delivery per event id)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema = schema_of("marketing_events")

    def read(self) -> DataFrame:
        return self._latest(TablesTogether(self.spark, self.path).read("events", self.schema))

    def _latest(self, deliveries: DataFrame) -> DataFrame:
        return latest_per_key(deliveries, "event_id", event_delivery_order())

    def report(self, name: str, schema: str) -> DataFrame:
        """A report after the last micro-batch: ``campaign_funnel`` or ``hourly_events``."""
        return TablesTogether(self.spark, self.path).read(name, schema)

    def read_clean(self) -> DataFrame:
        return type_marketing_events(self.read())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's raw rows and bring the reports up to date, unless that was done before.

        Once the table consists of many small parts, it is written anew with only the latest deliveries.
        """
        tables = TablesTogether(batch.sparkSession, self.path)
        if tables.run > batch_id:
            return
        added = self._latest(batch.select(*self.schema.fieldNames())).persist()
        stored = tables.read("events", self.schema)
        had = self._latest(stored.join(added.select("event_id"), "event_id", "left_semi").select(*added.columns)).persist()
        append, replace = updated_reports(tables, had, self._latest(had.unionByName(added)))
        if len(tables.parts.get("events", ())) < MOST_PARTS:
            append["events"] = added
        else:
            replace["events"] = self._latest(stored.unionByName(added))
        tables.commit(append, replace, run=batch_id + 1)
        had.unpersist()
        added.unpersist()


def stream_deduped_events(
    spark: SparkSession, events_dir: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DedupedEvents:
    """Keep the deduplicated event table current as raw event files arrive, then stop."""
    table = DedupedEvents(spark, table_path)
    events = file_stream(spark, events_dir, "marketing_events", max_files)
    query = (
        events.writeStream.foreachBatch(table.merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
