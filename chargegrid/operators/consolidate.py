"""Clean station and session tables: re-registered stations merged, sessions loaded twice removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.money import exact_sum, round_half_up
from chargegrid.operators.stations import station_duplicates
from chargegrid.sources.snapshots import read_snapshot, write_snapshot
from chargegrid.sources.tables import distinct_sessions


def network_consolidate(stations: DataFrame, sessions: DataFrame, folder: str) -> DataFrame:
    """Write the clean tables under ``folder`` and return one row of totals per remaining station.

    Stations with the same content are one station: the lowest id stays and
    takes over the others' sessions. Accepted sessions that then have the same
    content and a start time are one charge loaded again: the lowest id stays.
    A session is nothing but its id and its content, so the clean sessions come
    straight out of an aggregate and many copies of one charge never meet.

    Writes ``merged_stations`` and ``removed_sessions`` (each id with the id
    kept), ``quarantine`` (sessions of unknown stations, with the reason),
    ``charging_sessions`` (with ``reloads``, the copies removed for each) and
    ``stations`` with the new totals. ``keyed_sessions`` is what all of them start
    from: every session once, with the station that takes it over.
    """
    spark = stations.sparkSession
    merged = read_snapshot(spark, write_snapshot(
        station_duplicates(stations).withColumnRenamed("original_station_id", "kept_station_id"), folder, "merged_stations"))
    known = stations.select("station_id").join(merged, "station_id", "left").select(
        F.col("station_id").alias("_known"), F.coalesce("kept_station_id", "station_id").alias("_kept"))
    keyed = read_snapshot(spark, write_snapshot(
        distinct_sessions(sessions).join(known, F.col("station_id") == F.col("_known"), "left").drop("_known"), folder, "keyed_sessions"))
    reason = F.when(F.col("station_id").isNull(), F.lit("null_station_id")).otherwise(F.lit("unknown_station_id"))
    write_snapshot(keyed.where(F.col("_kept").isNull()).select(*sessions.columns, reason.alias("reason")), folder, "quarantine")

    # Without a start time nothing shows that two sessions are one charge: such a session is a group of its own.
    accepted = keyed.where(F.col("_kept").isNotNull()).select(
        *[F.col("_kept").alias(c) if c == "station_id" else F.col(c) for c in sessions.columns],
        F.when(F.col("session_date").isNull(), F.col("session_id")).alias("_alone"))
    content = [c for c in accepted.columns if c != "session_id"]
    clean = read_snapshot(spark, write_snapshot(
        accepted.groupBy(*content).agg(F.min("session_id").alias("session_id"), (F.count(F.lit(1)) - 1).alias("reloads"))
        .select(*sessions.columns, "reloads"), folder, "charging_sessions"))
    again = clean.where("reloads > 0").select(*[F.col(c).alias(f"_{c}") for c in sessions.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sessions.columns if c != "session_id"])
    write_snapshot(accepted.join(again, same).where(F.col("session_id") != F.col("_session_id"))
                   .select("session_id", F.col("_session_id").alias("kept_session_id")), folder, "removed_sessions")

    totals = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reloads").alias("_reloads"), exact_sum("energy_consumed_kwh").alias("_energy"), exact_sum("cost").alias("_cost"))
    counts = merged.groupBy(F.col("kept_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("_merged"))
    new = {"session_count": F.coalesce("_n", F.lit(0)), "total_energy": F.coalesce(round_half_up(F.col("_energy")), F.lit(0.0)),
           "total_revenue": F.coalesce(round_half_up(F.col("_cost")), F.lit(0.0))}
    remaining = (stations.join(merged, "station_id", "left_anti").join(totals, "station_id", "left").join(counts, "station_id", "left"))
    kept = read_snapshot(spark, write_snapshot(remaining.select(
        *[new.get(c, F.col(c)).alias(c) for c in stations.columns],
        F.coalesce("_merged", F.lit(0)).alias("merged_stations"), F.coalesce("_reloads", F.lit(0)).alias("reloads_removed")), folder, "stations"))
    return kept.select("station_id", "merged_stations", "reloads_removed", "session_count", "total_energy", "total_revenue")


NETWORK_CONSOLIDATE_SQL = """
WITH s AS (
  SELECT station_id, min(station_id) OVER (PARTITION BY name, latitude, longitude, street_address, city, state, zip_code, charger_type,
    usage_cost, status, cluster_id, session_count, total_energy, total_revenue, traffic_score) AS kept FROM stations
),
a AS (
  SELECT s.kept, c.*, count(*) OVER same AS times, row_number() OVER (same ORDER BY session_id) AS place
  FROM (SELECT DISTINCT * FROM charging_sessions) c JOIN s ON c.station_id = s.station_id
  WINDOW same AS (PARTITION BY s.kept, energy_consumed_kwh, duration_min, cost, session_date, CASE WHEN session_date IS NULL THEN session_id END)
)
SELECT k.kept AS station_id, k.n AS merged_stations, count(*) FILTER (place > 1) AS reloads_removed, count(*) FILTER (place = 1) AS session_count,
       CAST(round(coalesce(sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))) FILTER (place = 1), 0), 2) AS DOUBLE) AS total_energy,
       CAST(round(coalesce(sum(CAST(cost AS DECIMAL(38,10))) FILTER (place = 1), 0), 2) AS DOUBLE) AS total_revenue
FROM (SELECT kept, count(*) - 1 AS n FROM s GROUP BY kept) k LEFT JOIN a ON a.kept = k.kept GROUP BY k.kept, k.n
"""
