"""Great-circle distance and spherical bounds as Spark column expressions.

All functions return ``Column`` expressions built from Spark's math
functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km with R = 6371 and the argument capped at 1."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(least(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 1.0)))"
)


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return HAVERSINE_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


def canonical_lat_lon(lat, lon) -> tuple[Column, Column]:
    """The (lat, lon) in degrees of the unit vector that the haversine formula sees.

    The haversine formula is well defined for any angles, including a latitude
    beyond +-90 (for example swapped coordinates); it then measures the
    distance to the point with the same unit vector. Mapping to that point
    puts every position in [-90, 90] x [-180, 180] for cell assignment and bounds.
    """
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    x = F.cos(p) * F.cos(l)
    y = F.cos(p) * F.sin(l)
    z = F.sin(p)
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))


def _box_centre_km(qlat, qlon, lat_lo, lat_hi, lon_lo, lon_hi) -> tuple[Column, Column]:
    """The distance from a point to a box's centre, and a bound on that from the centre to any point of the box.

    The bound is the length of a path along the meridian, then along the
    parallel: at most half the latitude span plus half the longitude span
    times the largest cosine of a latitude in the box.
    """
    clat = (_c(lat_lo) + _c(lat_hi)) / 2
    clon = (_c(lon_lo) + _c(lon_hi)) / 2
    half_lat = F.radians((_c(lat_hi) - _c(lat_lo)) / 2)
    half_lon = F.radians((_c(lon_hi) - _c(lon_lo)) / 2)
    spans_equator = (_c(lat_lo) <= 0) & (_c(lat_hi) >= 0)
    max_cos = F.when(spans_equator, F.lit(1.0)).otherwise(
        F.cos(F.radians(F.least(F.abs(_c(lat_lo)), F.abs(_c(lat_hi))))))
    return haversine_km(qlat, qlon, clat, clon), F.lit(EARTH_RADIUS_KM) * (half_lat + max_cos * half_lon)


def min_distance_to_box_km(qlat, qlon, lat_lo, lat_hi, lon_lo, lon_hi) -> Column:
    """A lower bound on the distance from a point to any point of a lat/lon box (degrees).

    It is the largest of three valid bounds: the latitude gap along a meridian,
    the distance to the nearest meridian outside the box's longitudes,
    asin(cos(lat) * sin(min(gap, 90 degrees))), and the distance to the box's
    centre less that from there to its farthest point. The last is the close one
    for small boxes far away, which may lie in any direction.
    """
    q_lat, q_lon = _c(qlat), _c(qlon)
    lat_gap = F.greatest(F.lit(0.0), _c(lat_lo) - q_lat, q_lat - _c(lat_hi))
    inside_lon = (q_lon >= _c(lon_lo)) & (q_lon <= _c(lon_hi))
    east = F.pmod(_c(lon_lo) - q_lon, F.lit(360.0))
    west = F.pmod(q_lon - _c(lon_hi), F.lit(360.0))
    lon_gap = F.when(inside_lon, F.lit(0.0)).otherwise(F.least(east, west))
    lon_bound = F.asin(F.least(F.lit(1.0), F.cos(F.radians(q_lat)) * F.sin(F.radians(F.least(lon_gap, F.lit(90.0))))))
    to_centre, spread = _box_centre_km(qlat, qlon, lat_lo, lat_hi, lon_lo, lon_hi)
    return F.greatest(F.lit(EARTH_RADIUS_KM) * F.greatest(F.radians(lat_gap), lon_bound), to_centre - spread)


def max_distance_to_box_km(qlat, qlon, lat_lo, lat_hi, lon_lo, lon_hi) -> Column:
    """An upper bound on the distance from a point to any point of a lat/lon box (degrees): by way of the box's centre."""
    to_centre, spread = _box_centre_km(qlat, qlon, lat_lo, lat_hi, lon_lo, lon_hi)
    return F.least(to_centre + spread, F.lit(math.pi * EARTH_RADIUS_KM))


# ------------------------------------------------------------------ Albers
# California Albers equal-area conic on the GRS80 ellipsoid: semi-major axis
# 6378137 m, inverse flattening 298.257222101, standard parallels 34 and 40.5,
# central meridian -120, latitude of origin 0, false easting 0, false
# northing -4,000,000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
ALBERS_PARALLELS = (34.0, 40.5)
ALBERS_ORIGIN_LAT = 0.0
ALBERS_CENTRAL_MERIDIAN = -120.0
ALBERS_FALSE_EASTING = 0.0
ALBERS_FALSE_NORTHING = -4_000_000.0


class AlbersConic:
    """Constants of an ellipsoidal Albers equal-area conic (Snyder 1987, section 14)."""

    def __init__(self, a=GRS80_A, inv_f=GRS80_INV_F, parallels=ALBERS_PARALLELS, origin_lat=ALBERS_ORIGIN_LAT,
                 central_meridian=ALBERS_CENTRAL_MERIDIAN, false_easting=ALBERS_FALSE_EASTING,
                 false_northing=ALBERS_FALSE_NORTHING):
        f = 1.0 / inv_f
        self.a = a
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.lon0 = central_meridian
        self.fe, self.fn = false_easting, false_northing
        p1, p2 = (math.radians(p) for p in parallels)
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(math.radians(origin_lat))
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.C = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.C - self.n * q0) / self.n
        self.qp = self._q(math.pi / 2)
        e2 = self.e2
        e4, e6 = e2 * e2, e2 * e2 * e2
        # Series for latitude from authalic latitude.
        self.c2 = e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040
        self.c4 = 23 * e4 / 360 + 251 * e6 / 3780
        self.c6 = 761 * e6 / 45360

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _q(self, phi):
        e, s = self.e, math.sin(phi)
        return (1 - self.e2) * (s / (1 - self.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def inverse(self, x: float, y: float) -> tuple[float, float]:
        """(lon, lat) in degrees of projected metres (x, y)."""
        xx, yy = x - self.fe, self.rho0 - (y - self.fn)
        rho = math.hypot(xx, yy)
        theta = math.atan2(xx, yy)
        q = (self.C - rho * rho * self.n * self.n / (self.a * self.a)) / self.n
        beta = math.asin(max(-1.0, min(1.0, q / self.qp)))
        phi = beta + self.c2 * math.sin(2 * beta) + self.c4 * math.sin(4 * beta) + self.c6 * math.sin(6 * beta)
        return self.lon0 + math.degrees(theta / self.n), math.degrees(phi)

    def inverse_columns(self, x: Column, y: Column) -> tuple[Column, Column]:
        """The same inverse as Spark expressions: (lon, lat) in degrees."""
        xx = x - F.lit(self.fe)
        yy = F.lit(self.rho0) - (y - F.lit(self.fn))
        rho2 = xx * xx + yy * yy
        theta = F.atan2(xx, yy)
        q = (F.lit(self.C) - rho2 * F.lit(self.n * self.n / (self.a * self.a))) / F.lit(self.n)
        beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / F.lit(self.qp))))
        phi = beta + F.lit(self.c2) * F.sin(2 * beta) + F.lit(self.c4) * F.sin(4 * beta) + F.lit(self.c6) * F.sin(6 * beta)
        return F.lit(self.lon0) + F.degrees(theta / F.lit(self.n)), F.degrees(phi)


CALIFORNIA_ALBERS = AlbersConic()


# -------------------------------------------------------- point in polygon

def ring_edges(ring: Column) -> Column:
    """The edges of a closed ring, each a struct of its end points ``a`` and ``b``."""
    return F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))


def _edge_test(edges: Column, px: Column, py: Column) -> Column:
    """struct(crossings, on_edge) of a ray to the east from (px, py) against the edges of one ring."""
    def step(acc, s):
        x1, y1, x2, y2 = s["a"]["lon"], s["a"]["lat"], s["b"]["lon"], s["b"]["lat"]
        crosses = ((y1 > py) != (y2 > py)) & (px < F.try_divide((x2 - x1) * (py - y1), y2 - y1) + x1)
        on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0) \
            & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) \
            & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
        return F.struct(
            (acc["crossings"] + F.when(crosses, F.lit(1)).otherwise(F.lit(0))).alias("crossings"),
            (acc["on_edge"] | F.coalesce(on_edge, F.lit(False))).alias("on_edge"),
        )

    init = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("on_edge"))
    return F.aggregate(edges, init, step)


def point_in_edges(rings: Column, px: Column, py: Column) -> Column:
    """True when (px, py) is inside the first ring and in no later ring; edges count as outside.

    ``rings`` holds the edges of each ring, of which those may be missing that a
    ray to the east from the point cannot meet. Even-odd rule per ring.
    """
    tests = F.transform(rings, lambda r: _edge_test(r, px, py))
    any_edge = F.exists(tests, lambda t: t["on_edge"])
    in_outer = (F.get(tests, 0)["crossings"] % 2) == 1
    in_hole = F.exists(F.slice(tests, 2, F.greatest(F.size(tests) - 1, F.lit(1))), lambda t: (t["crossings"] % 2) == 1)
    in_hole = F.when(F.size(tests) > 1, in_hole).otherwise(F.lit(False))
    return in_outer & ~in_hole & ~any_edge


def point_in_polygon(rings: Column, px: Column, py: Column) -> Column:
    """``point_in_edges`` for whole closed rings: ``rings`` is array<array<struct<lon, lat>>>."""
    return point_in_edges(F.transform(rings, ring_edges), px, py)


def point_in_rings_py(rings, px: float, py: float) -> bool:
    """Plain-Python version of ``point_in_polygon`` for checks on small inputs."""
    def ring(r):
        cross, edge = 0, False
        for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                cross += 1
            if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                    and min(y1, y2) <= py <= max(y1, y2):
                edge = True
        return cross, edge
    res = [ring(r) for r in rings]
    if any(e for _, e in res):
        return False
    return res[0][0] % 2 == 1 and not any(c % 2 == 1 for c, _ in res[1:])
