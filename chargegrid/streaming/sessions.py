"""Structured Streaming jobs over arriving charging sessions.

Sessions arrive as files in a folder and are read with the declared schema.
Every micro-batch is handled by ``foreachBatch`` and written so that
replaying a batch after a failure rewrites exactly what it wrote before:

* accepted sessions go to a store partitioned by (session_day, batch_id);
  a replayed batch overwrites its own partitions (dynamic partition
  overwrite), so nothing is written twice;
* a session_id counts once: copies always share their session_date, so the
  duplicate check only reads the store partitions of the batch's own days
  (partition pruning), never the whole store;
* daily counts and 7-day windows are recomputed from the store for the days
  the batch touched and overwrite just those partitions, so late sessions
  update the day they belong to;
* station totals are the totals of the batch before plus this batch's own
  sums, so their cost does not grow with the sessions already stored.

Progress is recorded in the query's checkpoint folder, so a restarted query
resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargegrid import schemas
from chargegrid.functions.money import EXACT, exact, round_half_up
from chargegrid.sources.snapshots import read_if_written

STATION_SLOTS = 3  # station tables kept: a replayed batch still finds the one before it


def session_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SESSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows of.

    ``df`` comes dealt out by the first of the columns, or each task would write a small file into every partition.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _by_day(rows: DataFrame, days: list) -> DataFrame:
    """``rows`` dealt out by day, and each day over several tasks if there are fewer days than tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "session_day", F.pmod(F.hash("session_id"), F.lit(max(1, tasks // max(1, len(days))))))


class SessionStore:
    """Folder layout of one streaming session pipeline."""

    def __init__(self, root: str):
        self.root = root
        self.sessions = os.path.join(root, "charging_sessions")
        self.quarantine = os.path.join(root, "quarantine")
        self.daily = os.path.join(root, "station_daily")
        self.stations = os.path.join(root, "stations")
        self.windows = os.path.join(root, "trailing_week")
        self.checkpoint = os.path.join(root, "_checkpoint")


def _unseen(spark: SparkSession, rows: DataFrame, days: list, batch_id: int, path: str) -> DataFrame:
    """``rows`` whose session_id no earlier batch stored under ``path``; reads only the partitions of ``days``."""
    prior = read_if_written(spark, path)
    if prior is None:
        return rows
    seen = prior.where(_on_days(days) & (F.col("batch_id") < batch_id)).select("session_id")
    return rows.join(seen, "session_id", "left_anti")


def _on_days(days: list) -> Column:
    known = F.col("session_day").isin([d for d in days if d is not None])
    return known | F.col("session_day").isNull() if None in days else known


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: SessionStore,
                 stations: DataFrame | None = None) -> DataFrame:
    """Store this batch's new sessions (and quarantine unknown stations); return the new accepted rows."""
    distinct = batch.dropDuplicates(["session_id"]).withColumn("session_day", F.to_date("session_date")).persist()
    days = _touched_days(distinct)
    accepted = _unseen(spark, distinct, days, batch_id, store.sessions)
    if stations is not None:
        known = stations.select("station_id").distinct()
        accepted = accepted.join(known, "station_id", "left_semi")
        rejected = _unseen(spark, distinct.join(known, "station_id", "left_anti"), days, batch_id, store.quarantine)
        _overwrite_partitions(_by_day(rejected, days).withColumns({"reason": F.lit("unknown_station"), "batch_id": F.lit(batch_id)}),
                              store.quarantine, ["session_day", "batch_id"])
    _overwrite_partitions(_by_day(accepted, days).withColumn("batch_id", F.lit(batch_id)), store.sessions, ["session_day", "batch_id"])
    distinct.unpersist()
    # With a declared schema a store that holds nothing yet reads as empty.
    return spark.read.schema(T.StructType([*accepted.schema.fields, T.StructField("batch_id", T.LongType())])) \
        .parquet(store.sessions).where(F.col("batch_id") == batch_id)


def _touched_days(new_rows: DataFrame) -> list:
    return [r[0] for r in new_rows.select("session_day").distinct().collect()]


def update_daily(spark: SparkSession, store: SessionStore, days: list) -> None:
    """Recompute (station_id, session_day) counts and energy for the touched days from the store."""
    days = [d for d in days if d is not None]
    if not days:
        return
    rows = spark.read.parquet(store.sessions).where(F.col("session_day").isin(days))
    daily = rows.groupBy("station_id", "session_day").agg(
        F.count(F.lit(1)).alias("daily_sessions"),
        F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("daily_energy"))
    _overwrite_partitions(daily.repartition("session_day"), store.daily, ["session_day"])


def update_windows(spark: SparkSession, store: SessionStore, days: list, window_days: int = 7) -> None:
    """Recompute every 7-day window that contains a touched day, from the daily table."""
    days = [d for d in days if d is not None]
    if not days:
        return
    daily = spark.read.parquet(store.daily)
    starts = spark.createDataFrame([(d,) for d in days], "d date").select(
        F.explode(F.sequence(F.date_sub("d", window_days - 1), F.col("d"))).alias("window_day")).distinct()
    lo = min(days)
    hi = max(days)
    near = daily.where(F.col("session_day").between(F.date_sub(F.lit(lo), window_days - 1),
                                                    F.date_add(F.lit(hi), window_days - 1)))
    # ``starts`` holds at most 7 window days per touched calendar day, so broadcasting it is bounded
    # by the time span of one batch, not by the data volume.
    per_start = near.select("station_id", "daily_sessions", "daily_energy",
                            F.explode(F.sequence(F.date_sub("session_day", window_days - 1), F.col("session_day")))
                            .alias("window_day")).join(F.broadcast(starts), "window_day")
    windows = per_start.groupBy("station_id", "window_day").agg(
        F.sum("daily_sessions").alias("sessions"), F.sum("daily_energy").alias("energy"))
    out = windows.select("station_id", "window_day",
                         F.col("window_day").cast("timestamp_ntz").alias("window_start"),
                         F.date_add("window_day", window_days).cast("timestamp_ntz").alias("window_end"),
                         "sessions", "energy")
    _overwrite_partitions(out.repartition("window_day"), store.windows, ["window_day"])


def _newest_stations(spark: SparkSession, store: SessionStore, before: int | None = None) -> DataFrame | None:
    """The station table that the latest batch (before batch ``before``) wrote."""
    written = read_if_written(spark, store.stations)
    if written is None:
        return None
    if before is not None:
        written = written.where(F.col("batch_id") < before)
    return written.where(F.col("batch_id") == F.lit(written.agg(F.max("batch_id")).first()[0]))


def update_totals(spark: SparkSession, store: SessionStore, new_rows: DataFrame, batch_id: int, stations: DataFrame) -> None:
    """Write the station table with this batch's sessions added to the totals of the batch before.

    ``streamed`` keeps the exact sums from which the next batch goes on. The
    work depends on the batch and on the number of stations, not on history.
    """
    sums = new_rows.groupBy("station_id").agg(F.struct(
        F.count(F.lit(1)).alias("sessions"), F.sum(exact("energy_consumed_kwh")).alias("energy"),
        F.sum(exact("cost")).alias("revenue")).alias("streamed"))
    previous = _newest_stations(spark, store, batch_id)
    if previous is not None:
        sums = sums.unionByName(previous.select("station_id", "streamed").distinct())
    totals = sums.groupBy("station_id").agg(F.struct(
        F.sum("streamed.sessions").alias("sessions"), F.sum("streamed.energy").cast(EXACT).alias("energy"),
        F.sum("streamed.revenue").cast(EXACT).alias("revenue")).alias("streamed"))
    merged = stations.drop("session_count", "total_energy", "total_revenue").join(totals, "station_id", "left").withColumns({
        "session_count": F.coalesce("streamed.sessions", F.lit(0)).cast("long"),
        "total_energy": F.coalesce(round_half_up(F.col("streamed.energy")), F.lit(0.0)),
        "total_revenue": F.coalesce(round_half_up(F.col("streamed.revenue")), F.lit(0.0)),
        "batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % STATION_SLOTS)})
    _overwrite_partitions(merged, store.stations, ["slot"])  # a batch has one slot


def start_session_pipeline(spark: SparkSession, source: str, root: str, stations: DataFrame | None = None,
                           daily: bool = False, windows: bool = False, totals: bool = False,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest; optional derived tables are refreshed after each batch.

    ``totals`` keeps a station table with merged totals and needs ``stations``.
    """
    if totals and stations is None:
        raise ValueError("totals need the station table")
    store = SessionStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows = ingest_batch(spark, batch, batch_id, store, stations)
        days = _touched_days(new_rows) if daily or windows else []  # reads folder names, not rows
        if daily or windows:
            update_daily(spark, store, days)
        if windows:
            update_windows(spark, store, days)
        if totals:
            update_totals(spark, store, new_rows, batch_id, stations)

    writer = session_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle) \
        .option("checkpointLocation", store.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def session_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(SessionStore(root).sessions).select(*schemas.SESSIONS.fieldNames())


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(SessionStore(root).daily).select(
        "station_id", "session_day", "daily_sessions", "daily_energy")


def window_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(SessionStore(root).windows).select(
        "station_id", "window_start", "window_end", "sessions", "energy")


def station_table(spark: SparkSession, root: str) -> DataFrame:
    """The station table with the totals of all sessions streamed so far."""
    return _newest_stations(spark, SessionStore(root)).drop("streamed", "batch_id", "slot")
