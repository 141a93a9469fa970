"""City boundaries: reprojection, extents, name matching and point-in-polygon tagging.

Boundary rows are one polygon part each, with rings as arrays of points.
Geometry runs as Spark higher-order functions over those arrays, so no row
leaves the JVM. Points are matched to polygons through a grid-cell
equi-join: each polygon lists the cells its bounding box covers, each point
computes its one cell, and only pairs sharing a cell get the exact test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.geo import CALIFORNIA_ALBERS, AlbersConic, point_in_edges, ring_edges

# Boundary name columns tried in order by the city name match (those present are used).
NAME_COLUMNS = ["cdtfa_city", "cityname", "city", "name", "name_2", "city_name"]
DEFAULT_GRID_DEG = 0.05


def boundary_reproject(boundaries: DataFrame, projection: AlbersConic = CALIFORNIA_ALBERS) -> DataFrame:
    """Rings from projected metres (x, y) to degrees (lon, lat), keeping ring and point order."""
    def point(p):
        lon, lat = projection.inverse_columns(p["x"], p["y"])
        return F.struct(lon.alias("lon"), lat.alias("lat"))

    rings = F.transform("rings", lambda ring: F.transform(ring, point))
    keep = [c for c in boundaries.columns if c != "rings"]
    return boundaries.select(*keep, rings.alias("rings"))


def _bbox_columns():
    outer = F.get(F.col("rings"), 0)
    return [
        F.array_min(F.transform(outer, lambda p: p["lon"])).alias("min_lon"),
        F.array_min(F.transform(outer, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(outer, lambda p: p["lon"])).alias("max_lon"),
        F.array_max(F.transform(outer, lambda p: p["lat"])).alias("max_lat"),
    ]


def _with_anchor(df: DataFrame) -> DataFrame:
    """Add anchor_lon and anchor_lat: a point strictly inside the polygon.

    A horizontal line halfway between two consecutive distinct vertex
    latitudes crosses no vertex, so its crossings with all rings, sorted,
    bound alternating outside/inside spans (even-odd over outer ring and
    holes). The midpoint of the widest inside span is the anchor. Each
    intermediate array is its own column so it is computed once per row.
    """
    lats = F.array_sort(F.array_distinct(F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: p["lat"])))))
    df = df.withColumn("_lats", lats)
    mid = F.floor(F.size("_lats") / 2).cast("int")
    df = df.withColumn("anchor_lat", (F.get(F.col("_lats"), mid - 1) + F.get(F.col("_lats"), mid)) / 2)
    y = F.col("anchor_lat")

    def ring_crossings(r):
        segs = F.arrays_zip(F.slice(r, 1, F.size(r) - 1).alias("a"), F.slice(r, 2, F.size(r) - 1).alias("b"))
        xs = F.transform(segs, lambda s: F.when(
            (s["a"]["lat"] > y) != (s["b"]["lat"] > y),
            s["a"]["lon"] + F.try_divide((s["b"]["lon"] - s["a"]["lon"]) * (y - s["a"]["lat"]), s["b"]["lat"] - s["a"]["lat"])))
        return F.filter(xs, lambda x: x.isNotNull())

    df = df.withColumn("_xs", F.array_sort(F.flatten(F.transform("rings", ring_crossings))))
    xs = F.col("_xs")
    pairs = F.sequence(F.lit(0), F.greatest(F.floor(F.size(xs) / 2).cast("int") - 1, F.lit(0)))
    df = df.withColumn("_spans", F.transform(pairs, lambda j: F.struct(
        (F.get(xs, 2 * j + 1) - F.get(xs, 2 * j)).alias("w"), ((F.get(xs, 2 * j + 1) + F.get(xs, 2 * j)) / 2).alias("x"))))
    best = F.aggregate(F.col("_spans"), F.get(F.col("_spans"), 0), lambda a, sp: F.when(sp["w"] > a["w"], sp).otherwise(a))
    return df.withColumn("anchor_lon", best["x"]).drop("_lats", "_xs", "_spans")


def boundary_extent(boundaries_deg: DataFrame) -> DataFrame:
    """Bounding box of the outer ring and one interior anchor point per (boundary_id, part)."""
    return _with_anchor(boundaries_deg.select("boundary_id", "part", "rings", *_bbox_columns())).select(
        "boundary_id", "part", "min_lon", "min_lat", "max_lon", "max_lat", "anchor_lon", "anchor_lat")


def with_bbox(boundaries_deg: DataFrame) -> DataFrame:
    return boundaries_deg.select("*", *_bbox_columns())


def boundary_quality(raw: DataFrame) -> DataFrame:
    """Add ``quarantine_reason``: no ring, outer ring under 4 points, or an open outer ring."""
    outer = F.get(F.col("rings"), 0)
    first, last = F.get(outer, 0), F.get(outer, F.size(outer) - 1)
    reason = (
        F.when(F.col("rings").isNull() | (F.size("rings") < 1) | outer.isNull(), F.lit("no_ring"))
        .when(F.size(outer) < 4, F.lit("outer_ring_too_short"))
        .when(~((first["x"] == last["x"]) & (first["y"] == last["y"])), F.lit("outer_ring_not_closed"))
    )
    return raw.withColumn("quarantine_reason", reason)


def boundary_cells(boundaries: DataFrame, grid_deg: float = DEFAULT_GRID_DEG) -> DataFrame:
    """Map cells (``gy``, ``gx``) that hold part of a polygon: ``boundary_id``, and the ``edges`` that decide.

    A cell that no edge comes near is inside or outside as a whole. Inside ones
    have null ``edges``, outside ones no row. The other cells keep, by ring, the
    edges in their own row of cells from their western side on, as a ray to the
    east meets no others. So rings are cut up once, not copied to each cell.
    """
    margin = grid_deg * 1e-6  # cells overlap a little, whichever way a division rounds

    def kept(test) -> Column:
        return F.transform("edges", lambda ring: F.filter(ring, test))

    def low(edge: Column, axis: str) -> Column:
        return F.least(edge["a"][axis], edge["b"][axis])

    def high(edge: Column, axis: str) -> Column:
        return F.greatest(edge["a"][axis], edge["b"][axis])

    def cells(axis: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(f"{end}_{axis}") / grid_deg).cast("long") for end in ("min", "max")]))

    south, west = F.col("gy") * grid_deg, F.col("gx") * grid_deg
    rows = boundaries.select("boundary_id", F.transform("rings", ring_edges).alias("edges"), "min_lon", "max_lon", cells("lat").alias("gy")) \
        .withColumn("edges", kept(lambda e: (high(e, "lat") >= south - margin) & (low(e, "lat") <= south + grid_deg + margin)))
    found = rows.select("boundary_id", "edges", "gy", cells("lon").alias("gx")) \
        .withColumn("edges", kept(lambda e: high(e, "lon") >= west - margin))
    border = F.exists("edges", lambda ring: F.exists(ring, lambda e: low(e, "lon") <= west + grid_deg + margin))
    inside = point_in_edges(F.col("edges"), west + grid_deg / 2, south + grid_deg / 2)
    return found.withColumns({"border": border, "inside": inside}).where("border or inside") \
        .select("gy", "gx", "boundary_id", F.when(F.col("border"), F.col("edges")).alias("edges"))


def point_in_boundary(points: DataFrame, boundaries: DataFrame, grid_deg: float = DEFAULT_GRID_DEG,
                      id_col: str = "station_id", lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """(id, boundary_id): the lowest boundary_id whose polygon strictly contains the point, else null.

    ``boundaries`` holds rings in degrees with bounding boxes (see ``with_bbox``).
    """
    pts = points.select(F.col(id_col).alias("_id"), F.col(lat_col).alias("_lat"), F.col(lon_col).alias("_lon"))
    located = pts.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull()).select(
        "*", F.floor(F.col("_lat") / grid_deg).cast("long").alias("gy"),
        F.floor(F.col("_lon") / grid_deg).cast("long").alias("gx"))
    hits = located.join(boundary_cells(boundaries, grid_deg), ["gy", "gx"]).where(
        F.col("edges").isNull() | point_in_edges(F.col("edges"), F.col("_lon"), F.col("_lat"))
    ).groupBy("_id").agg(F.min("boundary_id").alias("boundary_id"))
    return pts.select("_id").join(hits, "_id", "left").select(F.col("_id").alias(id_col), "boundary_id")


def _name_values(boundaries: DataFrame) -> DataFrame:
    """(col_order, boundary_id, value) for the non-null name columns present, in NAME_COLUMNS order."""
    present = {c.lower(): c for c in boundaries.columns}
    cols = [present[c] for c in NAME_COLUMNS if c in present]
    entries = F.array(*[F.struct(F.lit(i).alias("o"), F.col(f"`{c}`").cast("string").alias("v"))
                        for i, c in enumerate(cols)])
    return boundaries.select("boundary_id", F.explode(entries).alias("e")) \
        .select(F.col("e.o").alias("o"), "boundary_id", F.col("e.v").alias("v")).where(F.col("v").isNotNull())


def boundary_name_match(cities: DataFrame, boundaries: DataFrame) -> DataFrame:
    """(city, boundary_id, match_kind) for each distinct non-null city text.

    Stage 1 joins lower(trim(city)) to lower(trim(value)) per name column and
    keeps the first column with a hit. Stage 2, for the rest, matches the
    untrimmed lower-case city as a literal substring of a value: every
    substring of each (short) boundary name is listed, which turns the
    containment test into an equi-join.
    """
    c = cities.select("city").where(F.col("city").isNotNull()).distinct()
    vals = _name_values(boundaries)
    exact = c.join(vals, F.lower(F.trim(c.city)) == F.lower(F.trim(vals.v))) \
        .groupBy("city").agg(F.min(F.struct("o", "boundary_id")).alias("m"))
    low = F.lower("v")
    subs = vals.select("o", "boundary_id", low.alias("lv")).select(
        "o", "boundary_id", "lv", F.explode(F.sequence(F.lit(0), F.length("lv"))).alias("i")
    ).select("o", "boundary_id", "lv", "i", F.explode(F.sequence(F.lit(0), F.length("lv") - F.col("i"))).alias("len")) \
        .select("o", "boundary_id", F.substring("lv", F.col("i") + 1, F.col("len")).alias("sub")).distinct()
    rest = c.join(exact.select("city"), "city", "left_anti")
    contains = rest.join(subs, F.lower(rest.city) == subs.sub) \
        .groupBy("city").agg(F.min(F.struct("o", "boundary_id")).alias("m"))
    found = exact.select("city", F.col("m.boundary_id").alias("boundary_id"), F.lit("exact").alias("match_kind")) \
        .unionByName(contains.select("city", F.col("m.boundary_id").alias("boundary_id"),
                                     F.lit("contains").alias("match_kind")))
    return c.join(found, "city", "left").select(
        "city", "boundary_id", F.coalesce("match_kind", F.lit("none")).alias("match_kind"))


BOUNDARY_NAME_MATCH_SQL = """
WITH c AS (SELECT DISTINCT city FROM stations WHERE city IS NOT NULL),
b AS (SELECT 0 AS o, boundary_id, cdtfa_city AS v FROM city_boundaries WHERE cdtfa_city IS NOT NULL
      UNION ALL SELECT 1, boundary_id, name FROM city_boundaries WHERE name IS NOT NULL),
e AS (SELECT c.city, arg_min(b.boundary_id, (b.o, b.boundary_id)) AS bid
      FROM c JOIN b ON lower(trim(c.city)) = lower(trim(b.v)) GROUP BY c.city),
s AS (SELECT c.city, arg_min(b.boundary_id, (b.o, b.boundary_id)) AS bid
      FROM c JOIN b ON contains(lower(b.v), lower(c.city)) WHERE c.city NOT IN (SELECT city FROM e) GROUP BY c.city)
SELECT c.city, coalesce(e.bid, s.bid) AS boundary_id,
       CASE WHEN e.bid IS NOT NULL THEN 'exact' WHEN s.bid IS NOT NULL THEN 'contains' ELSE 'none' END AS match_kind
FROM c LEFT JOIN e ON c.city = e.city LEFT JOIN s ON c.city = s.city
"""


def station_geotag(stations: DataFrame, boundaries_deg: DataFrame, grid_deg: float = DEFAULT_GRID_DEG) -> DataFrame:
    """Per station: the boundary matched by city name, the one containing its position, and whether they agree."""
    names = boundary_name_match(stations.select("city"), boundaries_deg)
    pts = point_in_boundary(stations, with_bbox(boundaries_deg) if "min_lon" not in boundaries_deg.columns
                            else boundaries_deg, grid_deg)
    s = stations.select("station_id", "city").join(names, "city", "left").join(
        pts.withColumnRenamed("boundary_id", "point_boundary_id"), "station_id", "left")
    agrees = F.when(F.col("boundary_id").isNotNull() & F.col("point_boundary_id").isNotNull(),
                    F.col("boundary_id") == F.col("point_boundary_id"))
    return s.select("station_id", "city", F.col("boundary_id").alias("name_boundary_id"),
                    F.coalesce("match_kind", F.lit("none")).alias("match_kind"), "point_boundary_id",
                    agrees.alias("agrees"))

