"""Visits of users, kept up to date while their events stream in.

A visit is a run of one user's events with no pause longer than ``GAP``.  Events may
arrive in any order and however late: a late one can extend a visit that was written
long ago, or join two.

* Copies of an event are told apart in the stream's state store, across batches and
  restarts.  It keeps every event's values, since a copy may come at any time, so run
  large streams with the RocksDB state store.
* Each batch is reduced to visits of its own and merged with the stored visits that it
  touches.  The table is a log: a batch adds the visits that it changed, and a mark for
  each that it replaced.  A batch that is run again after a failure writes its own
  partition again, so nothing counts twice.  :func:`current_visits` reads the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lagoa.sources.tables import write_partitions
from lagoa.storage import save, work_folder

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
VISIT = ["user_id", "inicio", "fim", "eventos", "compras", "valor_compras"]
GAP = dt.timedelta(minutes=30)
_BATCH = "lote"
_LOG_SCHEMA = (
    "user_id long, inicio timestamp_ntz, fim timestamp_ntz, eventos long, compras long, valor_compras double, substituida boolean, lote long"
)


def _with_start(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Visits or parts of visits with ``_comeco``, the start of the visit that each
    belongs to when those without a pause between them are put together, within groups of
    equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy("inicio", "fim")
    last = F.max("fim").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(last.isNull() | (F.col("inicio") > last + F.lit(GAP)), F.col("inicio"))
    return parts.withColumn("_inicia", begins).withColumn("_comeco", F.max("_inicia").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _put_together(parts: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """One row for each visit in parts that have its start; ``more`` are further aggregates."""
    sums = (F.sum(c).alias(c) for c in VISIT[3:])
    return parts.groupBy(*keys, F.col("_comeco").alias("inicio")).agg(F.max("fim").alias("fim"), *sums, *more)


def visits(events: DataFrame) -> DataFrame:
    """Visits in a table of events without copies.  Events without user or time are left
    out.  They are put together per user and day first, so a user with very many events
    is spread over tasks and few parts remain to be joined."""
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    single = events.filter("user_id is not null and ts is not null").select(
        "user_id",
        F.col("ts").alias("inicio"),
        F.col("ts").alias("fim"),
        F.lit(1).cast("long").alias("eventos"),
        bought.cast("long").alias("compras"),
        F.when(bought, F.coalesce("value", F.lit(0.0))).otherwise(0.0).alias("valor_compras"),
        F.to_date("ts").alias("_dia"),
    )
    daily = _put_together(_with_start(single, ["user_id", "_dia"]), ["user_id", "_dia"])
    return _put_together(_with_start(daily, ["user_id"]), ["user_id"]).select(*VISIT)


def current_visits(log: DataFrame) -> DataFrame:
    """The visits that a log of batches amounts to: of each start the latest state, if
    it was not replaced."""
    state = F.max_by(F.struct(*VISIT[2:], "substituida"), _BATCH).alias("_s")
    return log.groupBy("user_id", "inicio").agg(state).select("user_id", "inicio", "_s.*").filter("not substituida").select(*VISIT)


def create_log(spark: SparkSession, table: str) -> None:
    """Create the log ``table`` without visits, unless it is there already."""
    if not spark.catalog.tableExists(table):
        write_partitions(spark.createDataFrame([], _LOG_SCHEMA), table, _BATCH)


def merge_events(spark: SparkSession, table: str, events: DataFrame, batch_id: int) -> None:
    """Add a batch of new events to the log ``table``."""
    create_log(spark, table)
    folder = work_folder(spark, "visits")
    new = save(visits(events), folder, "new")
    first, last = new.agg(F.min("inicio"), F.max("fim")).first()
    if first is None:
        return
    # Only visits near the batch's time can change; files of other times are skipped.
    earliest, latest = (F.lit(str(t)).cast("timestamp_ntz") for t in (first - GAP, last + GAP))
    near = spark.table(table).filter(F.col(_BATCH) < batch_id).filter((F.col("fim") >= earliest) & (F.col("inicio") <= latest))
    # Users and visits of a batch can be very many, so none are broadcast.
    users = new.select("user_id").distinct().hint("merge")
    stored = current_visits(near.join(users, "user_id", "left_semi"))
    both = stored.withColumn("_nova", F.lit(False)).unionByName(new.withColumn("_nova", F.lit(True)))
    parts = save(_with_start(both, ["user_id"]), folder, "parts")
    # Stored visits lie apart, so one changes only with a new part, and is replaced if its visit now starts earlier.
    changed = _put_together(parts, ["user_id"], F.max("_nova").alias("_nova")).filter("_nova").select(*VISIT, F.lit(False).alias("substituida"))
    replaced = parts.filter("not _nova and inicio > _comeco").select(*VISIT, F.lit(True).alias("substituida"))
    write_partitions(changed.unionByName(replaced).withColumn(_BATCH, F.lit(batch_id).cast("long")), table, _BATCH)


def start_visits_stream(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, max_files_per_batch: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Start adding landed event files to the log ``table``, which belongs to this
    ``checkpoint``.  With ``available_now`` the stream stops once all files are in.
    The table is there from the start, also while no event has arrived."""
    create_log(spark, table)
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_events(batch.sparkSession, table, batch, batch_id)

    writer = events.dropDuplicates().writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS nova FROM e),
s AS (SELECT *, count_if(nova) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visita FROM n)
SELECT user_id, min(ts) AS inicio, max(ts) AS fim, count(*) AS eventos, count(*) FILTER (event_type = 'purchase') AS compras,
       coalesce(sum(coalesce(value, 0)) FILTER (event_type = 'purchase'), 0) AS valor_compras
FROM s GROUP BY user_id, visita
"""
