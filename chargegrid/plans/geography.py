"""Boundary and geotagging jobs over the city boundary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import geo
from chargegrid.session import run_dir
from chargegrid.sources import tables
from chargegrid.sources.boundaries import read_boundaries
from chargegrid.sources.snapshots import read_snapshot, write_snapshot


def _degrees(spark, data_dir):
    return geo.boundary_reproject(tables.boundary_scan(spark, data_dir))


def boundary_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    return _degrees(spark, data_dir).select("boundary_id", "part", "cdtfa_city", "name", "rings")


def boundary_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.boundary_extent(_degrees(spark, data_dir))


def boundary_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.boundary_name_match(tables.station_scan(spark, data_dir), tables.boundary_scan(spark, data_dir))


def point_in_boundary(spark: SparkSession, data_dir: str, grid_deg: float = geo.DEFAULT_GRID_DEG) -> DataFrame:
    return geo.point_in_boundary(tables.station_scan(spark, data_dir), geo.with_bbox(_degrees(spark, data_dir)), grid_deg)


def run_boundary_load(spark: SparkSession, source: str, out_dir: str, fmt: str | None = None) -> DataFrame:
    """Ingest polygons, quarantine malformed rings, reproject, add boxes, write ``boundaries``."""
    raw = read_boundaries(spark, source, fmt).dropDuplicates()
    checked = geo.boundary_quality(raw)
    write_snapshot(checked.where(F.col("quarantine_reason").isNotNull()), out_dir, "quarantine")
    good = checked.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    table = geo.with_bbox(geo.boundary_reproject(good)).select(
        "boundary_id", "part", "cdtfa_city", "name", "rings", "min_lon", "min_lat", "max_lon", "max_lat")
    return read_snapshot(spark, write_snapshot(table, out_dir, "boundaries"))


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_boundary_load(spark, tables.table_path(data_dir, "city_boundaries"), run_dir(spark, "boundary_load"))


def run_station_geotag(spark: SparkSession, stations: DataFrame, boundaries_deg: DataFrame, out_dir: str) -> DataFrame:
    tagged = geo.station_geotag(stations, boundaries_deg)
    return read_snapshot(spark, write_snapshot(tagged, out_dir, "station_geotag"))


def station_geotag(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_station_geotag(spark, tables.station_scan(spark, data_dir), _degrees(spark, data_dir),
                              run_dir(spark, "station_geotag"))

