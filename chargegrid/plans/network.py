"""Jobs on the consolidated network: clean tables first, then how busy each station is."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chargegrid.operators import consolidate, occupancy
from chargegrid.session import run_dir
from chargegrid.sources import tables
from chargegrid.sources.snapshots import read_snapshot


def network_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean station and session tables and return each remaining station's totals."""
    return consolidate.network_consolidate(
        tables.station_scan(spark, data_dir), tables.session_scan(spark, data_dir), run_dir(spark, "network_consolidate"))


def _clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    folder = run_dir(spark, "network_consolidate")
    consolidate.network_consolidate(tables.station_scan(spark, data_dir), tables.session_scan(spark, data_dir), folder)
    return tuple(read_snapshot(spark, os.path.join(folder, name)) for name in ("stations", "charging_sessions"))


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time in use and the most sessions charging at once, per station of the clean tables."""
    return occupancy.station_occupancy(*_clean_tables(spark, data_dir))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy delivered and sessions under way in every clock hour, from the clean tables."""
    return occupancy.station_hourly_load(*_clean_tables(spark, data_dir))
