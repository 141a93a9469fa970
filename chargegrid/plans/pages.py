"""Dashboard pages as single long tables: one row per figure shown.

Each page reads the station table (and sessions where needed) once per
section and returns rows (section, rank, key, metric, value) so a page is
one result set whatever its layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import kpis
from chargegrid.operators import stations as st_ops
from chargegrid.sources import tables

PAGE_SCHEMA = "section string, rank int, key string, metric string, value double"


def _long(df: DataFrame, section: str, key_col: str | None, metrics: list[str], rank_col: str | None = None) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    rank = F.col(rank_col).cast("int") if rank_col else F.lit(None).cast("int")
    return df.select(F.lit(section).alias("section"), rank.alias("rank"), key.alias("key"),
                     F.explode(entries).alias("e")).select("section", "rank", "key", "e.metric", "e.value")


def usage_page(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fleet rollup, per-charger summary, top stations by revenue and energy, best type, cost-energy fit."""
    parts = [
        _long(st_ops.fleet_rollup(stations), "fleet_rollup", None,
              ["total_sessions", "total_energy_kwh", "total_revenue", "energy_per_session", "revenue_per_session",
               "revenue_per_kwh"]),
        _long(st_ops.charger_summary(stations), "charger_summary", "charger_type",
              ["sessions", "energy_kwh", "revenue", "session_share_pct"]),
        _long(st_ops.top_stations_by_revenue(stations), "top_by_revenue", "station_id", ["total_revenue"], "rank"),
        _long(st_ops.top_stations_by_energy(stations), "top_by_energy", "station_id", ["total_energy"], "rank"),
        _long(st_ops.best_charger_type(stations), "best_charger_type", "charger_type", ["revenue"]),
        _long(kpis.energy_cost_fit(sessions), "energy_cost_fit", None, ["slope", "intercept", "r2", "n_points"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_page(stations: DataFrame, clusters=(), chargers=()) -> DataFrame:
    """Cluster averages, sessions by cluster and type, long metrics and the busiest selected stations."""
    selection = st_ops.station_multi_filter(stations, clusters, chargers).select("station_id")
    selected = stations.join(selection, "station_id", "left_semi")
    averages = st_ops.cluster_averages(stations)
    cc = st_ops.cluster_charger_sessions(selected).withColumn(
        "key", F.concat_ws(" / ", F.col("cluster_id").cast("string"), F.col("charger_type")))
    parts = [
        _long(averages, "cluster_averages", "cluster_id",
              ["stations", "avg_session_count", "avg_total_energy", "avg_total_revenue"]),
        _long(cc, "cluster_charger_sessions", "key", ["sessions"]),
        st_ops.cluster_metrics_long(averages).select(
            F.lit("cluster_metrics").alias("section"), F.lit(None).cast("int").alias("rank"),
            F.col("cluster_id").alias("key"), "metric", "value"),
        _long(st_ops.busiest_stations(selected), "busiest_stations", "station_id",
              ["session_count", "total_energy", "total_revenue"], "rank"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usage_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_page(tables.station_scan(spark, data_dir), tables.session_scan(spark, data_dir))


def cluster_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_page(tables.station_scan(spark, data_dir))
