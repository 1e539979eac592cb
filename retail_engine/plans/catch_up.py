"""Land the event feed's JSON pages run after run, each from where the one before it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from retail_engine.plans.ingest import advance_watermark, events_between, records_so_far, watermark_since
from retail_engine.plans.together import TablesTogether
from retail_engine.schemas import RAW_EVENT_COLUMNS, schema_of
from retail_engine.session import checkpoint_root, list_dirs
from retail_engine.sources.feed import as_raw_events, explode_event_pages, flatten_events, read_event_pages

SOURCE = "marketing_events"
RUN_LOG_DDL = (
    "folder STRING, run_id STRING, since TIMESTAMP, until TIMESTAMP, pages BIGINT, received BIGINT, landed BIGINT, "
    "repeated BIGINT, revenue_cents BIGINT, records_fetched BIGINT"
)
RUN_LOG_COLUMNS = [part.split()[0] for part in RUN_LOG_DDL.split(", ")]
# The source's state after each run, in the columns of api_watermarks, which holds the state after the last one.
STATES = "source_states"


def read_runs(spark: SparkSession, pages_root: str, folders: list[str]) -> DataFrame:
    return read_event_pages(spark, [f"{pages_root}/{folder}" for folder in folders], "json")


def runs_in_order(pages: DataFrame) -> list[Row]:
    """One row for each folder of pages: its run, when that started, its pages, their events and its last cursor."""
    by_run = pages.groupBy("folder", "run_id").agg(
        F.min("landed_at").alias("start"), F.count(F.lit(1)).alias("pages"), F.sum(F.size("data")).alias("received"), F.max("meta.page").alias("page")
    )
    runs = by_run.groupBy("folder").agg(
        F.min(F.struct("run_id", "page")).alias("run"), F.min("start").cast("string").alias("start"),
        F.sum("pages").alias("pages"), F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
    )
    found = runs.select("folder", "run.run_id", "start", "pages", "received", F.col("run.page").cast("string").alias("last_cursor")).collect()
    return sorted(found, key=lambda run: (run.start, run.run_id, run.folder))


def land_runs(tables: TablesTogether, pages_root: str, runs: list[Row]) -> TablesTogether:
    """Land poll runs that follow one another: their events, log rows and the source's state after each, together.

    A run's events begin where the run before it started, so the intervals of all runs are known
    beforehand and one pass over the pages lands them all.
    """
    spark = tables.spark
    checkpoint_root(spark)
    state = tables.read("api_watermarks", schema_of("api_watermarks"))
    starts = [None, *(run.start for run in runs)]
    numbered = [(n, starts[n], *run) for n, run in enumerate(runs)]
    known = spark.createDataFrame(numbered, "n INT, since STRING, folder STRING, run_id STRING, until STRING, pages BIGINT, received BIGINT, last_cursor STRING")
    since = F.coalesce(F.col("since").cast("timestamp"), watermark_since(state, SOURCE).scalar())
    known = known.withColumns({"since": since, "until": F.col("until").cast("timestamp")})

    pages = read_runs(spark, pages_root, [run.folder for run in runs])
    pages = pages.join(F.broadcast(known.select("folder", "run_id", "since", "until")), ["folder", "run_id"])
    events = events_between(explode_event_pages(pages), F.col("since"), F.col("until"))
    batch = flatten_events(events, F.col("run_id"), F.col("until")).select("folder", *RAW_EVENT_COLUMNS).checkpoint()

    landed = F.count(F.lit(1))
    sums = batch.groupBy("folder").agg(
        landed.alias("landed"), (landed - F.count_distinct("event_id")).alias("repeated"), F.sum("revenue_cents").alias("revenue_cents")
    )
    log = known.join(sums, "folder", "left").fillna(0, ["landed", "repeated", "revenue_cents"])
    fetched = records_so_far(state, SOURCE).scalar() + F.sum("landed").over(Window.orderBy("n"))
    log = log.withColumn("records_fetched", fetched)
    started = F.col("until")
    states = log.select(
        F.lit(SOURCE).alias("source_name"), started.alias("last_fetched_at"), "last_cursor", "records_fetched", started.alias("updated_at")
    )
    last = runs[-1]
    after = advance_watermark(state, batch, SOURCE, last.start, last.last_cursor, last.start)
    new_events = {} if batch.isEmpty() else {SOURCE: as_raw_events(batch)}
    added = {**new_events, "run_log": log.select(*RUN_LOG_COLUMNS), STATES: states}
    # Commits are numbered by the runs landed so far.
    return tables.commit(append=added, replace={"api_watermarks": after}, run=tables.run + len(runs))


def catch_up_event_feed(spark: SparkSession, pages_root: str, store_root: str) -> TablesTogether:
    """Land every run below ``pages_root`` that the tables at ``store_root`` don't hold yet, and return these tables.

    Each run's pages are JSON files in a folder of its own, which is landed once and so must be complete.  Runs go by their
    first landing time, which is also where a run's events end and the next one's begin.  All waiting runs land at once;
    if that fails, ever fewer do, so that only the failing run and those after it are left.  A run that fails changes
    nothing, and the next start tries it again.
    """
    tables = TablesTogether(spark, store_root)
    done = {row.folder for row in tables.read("run_log", RUN_LOG_DDL).select("folder").collect()}
    folders = [folder for folder in list_dirs(spark, pages_root) if folder not in done and not folder.startswith(("_", "."))]
    waiting = runs_in_order(read_runs(spark, pages_root, folders)) if folders else []
    most = len(waiting)
    while waiting:
        runs = waiting[:most]
        try:
            tables = land_runs(tables, pages_root, runs)
        except Exception:
            # A commit that took place in spite of the error must not be made again.
            if len(runs) == 1 or TablesTogether(spark, store_root).run > tables.run:
                raise
            most = len(runs) // 2
        else:
            waiting = waiting[most:]
    return tables
