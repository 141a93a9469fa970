"""City boundary polygons from Parquet or GeoJSON lines.

Both forms end up as one row per polygon part: (boundary_id, part,
cdtfa_city, name, rings) with rings as array<array<struct<x, y>>> in the
source's projected metres. GeoJSON lines hold one Feature per line with a
Polygon or MultiPolygon geometry; a MultiPolygon's parts become rows
numbered from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid import schemas
from chargegrid.sources.tables import conform

_COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
GEOJSON_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        # Read as JSON text, then parsed by geometry type: Polygon coordinates are
        # rings of [x, y]; MultiPolygon adds one level.
        T.StructField("coordinates", T.StringType()),
    ])),
])


def _rings_from(coords: F.Column) -> F.Column:
    return F.transform(coords, lambda ring: F.transform(ring, lambda p: F.struct(
        F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))))


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema(GEOJSON_FEATURE).json(path)
    props = F.map_from_entries(F.transform(F.map_entries("properties"),
                                           lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v"))))
    gtype = F.col("geometry.type")
    polys = F.when(gtype == "MultiPolygon", F.from_json("geometry.coordinates", T.ArrayType(_COORDS))) \
        .when(gtype == "Polygon", F.array(F.from_json("geometry.coordinates", _COORDS)))
    parts = raw.select(
        F.coalesce(F.try_element_at(props, F.lit("boundary_id")).try_cast("long"), F.col("id")).alias("boundary_id"),
        F.try_element_at(props, F.lit("cdtfa_city")).alias("cdtfa_city"),
        F.try_element_at(props, F.lit("name")).alias("name"),
        F.posexplode_outer(polys).alias("part", "coords"),
    )
    return parts.select("boundary_id", F.col("part").cast("int").alias("part"), "cdtfa_city", "name",
                        _rings_from(F.col("coords")).alias("rings"))


def read_boundaries(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Boundary rows from ``path``; ``fmt`` is 'parquet' or 'geojsonl' (guessed from the name if unset)."""
    if fmt is None:
        fmt = "geojsonl" if path.rstrip("/").lower().endswith((".json", ".jsonl", ".geojson", ".geojsonl")) else "parquet"
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schemas.BOUNDARIES)
    if fmt == "geojsonl":
        return read_geojson_lines(spark, path)
    raise ValueError(f"unknown boundary format {fmt!r}")
