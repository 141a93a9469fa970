"""Ingest, load, export and audit jobs over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chargegrid.operators.stations import station_totals_refresh as refresh
from chargegrid.session import run_dir
from chargegrid.sources import export, ingest, tables
from chargegrid.sources.snapshots import read_snapshot, write_snapshot


def station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.station_ingest(spark, tables.table_path(data_dir, "stations"), run_dir(spark, "station_ingest"))


def session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "session_ingest")
    return ingest.session_ingest(spark, tables.session_scan(spark, data_dir), tables.station_scan(spark, data_dir),
                                 os.path.join(out, "charging_sessions"), os.path.join(out, "quarantine"))


def station_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.station_csv_export(tables.station_scan(spark, data_dir),
                                     os.path.join(run_dir(spark, "station_csv_export"), "stations_csv"))


def session_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.session_csv_export(tables.session_scan(spark, data_dir),
                                     os.path.join(run_dir(spark, "session_csv_export"), "sessions_csv"))


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.table_audit(spark, data_dir)


def station_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored totals from the sessions and write the full station table as a new snapshot."""
    out = write_snapshot(refresh(tables.station_scan(spark, data_dir), tables.session_scan(spark, data_dir)),
                         run_dir(spark, "station_totals_refresh"), "stations")
    return read_snapshot(spark, out).select("station_id", "session_count", "total_energy", "total_revenue", "name",
                                            "city", "charger_type", "usage_cost", "status", "cluster_id")
