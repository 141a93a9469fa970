"""How busy stations are: time in use, sessions charging at once, and hourly load.

A session is under way from its start until its clipped duration is over. Spans
are cut at midnight or at full hours first, so the work is grouped by station
and day or hour, and a station with very many sessions spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.operators.stations import session_clamp


def _seconds(start: str, end: str) -> Column:
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6))")


def _spans(stations: DataFrame, sessions: DataFrame, unit: str) -> DataFrame:
    """The sessions' time under way, cut at each full ``unit`` (DAY or HOUR): ``part`` and the span from ``a`` to ``b``."""
    def floor(t: str) -> str:
        day = f"CAST(CAST({t} AS DATE) AS TIMESTAMP_NTZ)"
        return day if unit == "DAY" else f"{day} + make_dt_interval(0, hour({t}))"

    timed = session_clamp(sessions, stations).where("session_date IS NOT NULL AND duration_min IS NOT NULL").select(
        "station_id", "session_id", "energy_consumed_kwh", F.col("session_date").alias("start"),
        F.expr("session_date + make_dt_interval(0, 0, 0, CAST(duration_min * 60 AS DECIMAL(18, 6)))").alias("stop"))
    last = floor("(stop - INTERVAL '0.000001' SECOND)")
    return (timed.withColumn("part", F.explode(F.expr(f"sequence({floor('start')}, {last}, INTERVAL '1' {unit})")))
            .withColumn("a", F.greatest("start", "part")).withColumn("b", F.least("stop", F.expr(f"part + INTERVAL '1' {unit}"))))


def station_occupancy(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per station: sessions, minutes in use, most sessions at once and when that first happened.

    A session that starts as another ends does not overlap it. What is under way
    at midnight was so just before, so cutting there never hides an earlier peak.
    """
    spans = _spans(stations, sessions, "DAY")
    begins = (F.col("start") == F.col("a")).cast("long")
    events = spans.select("station_id", "part", F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("change"), begins.alias("begins")),
        F.struct(F.col("b").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("begins")))))
    day = Window.partitionBy("station_id", "part").orderBy("at", "change")
    steps = (events.withColumn("active", F.sum("change").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("next", F.lead("at").over(day)))
    busy = steps.groupBy("station_id").agg(
        F.sum("begins").alias("sessions"), F.sum(F.when(F.col("active") > 0, _seconds("at", "next"))).alias("seconds"),
        F.min(F.struct((-F.col("active")).alias("low"), "at")).alias("peak"))
    return stations.select("station_id").join(busy, "station_id", "left").select(
        "station_id", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce(F.col("seconds").cast("double") / 60, F.lit(0.0)).alias("busy_min"),
        F.coalesce(-F.col("peak.low"), F.lit(0)).cast("long").alias("peak_sessions"), F.col("peak.at").alias("peak_start"))


def station_hourly_load(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per station and clock hour in use: sessions under way and the energy delivered, spread evenly over each session."""
    share = _seconds("a", "b").cast("double") / _seconds("start", "stop").cast("double")
    return _spans(stations, sessions, "HOUR").groupBy("station_id", F.col("part").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum(F.col("energy_consumed_kwh") * share), F.lit(0.0)).alias("energy_kwh"))
