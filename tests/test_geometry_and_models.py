"""Geometry, nearest-neighbour search, forests, clustering and silhouette against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid import oracle, schemas
from chargegrid.functions.geo import point_in_polygon, point_in_rings_py
from chargegrid.operators import geo, segments
from chargegrid.plans import geography

RING_TYPE = "array<array<struct<lon:double,lat:double>>>"


def _square_with_hole():
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]
    return [outer, hole]


def test_point_in_polygon_hole_and_edge(spark):
    rings = _square_with_hole()
    pts = [(3.0, 3.0, True), (1.5, 1.5, False), (0.0, 2.0, False), (2.0, 1.5, False), (4.0, 4.0, False), (5.0, 1.0, False)]
    df = spark.createDataFrame([([[{"lon": x, "lat": y} for x, y in r] for r in rings], px, py) for px, py, _ in pts],
                               f"rings {RING_TYPE}, px double, py double")
    got = [r[0] for r in df.select(point_in_polygon(F.col("rings"), F.col("px"), F.col("py"))).collect()]
    assert got == [e for _, _, e in pts]
    assert [point_in_rings_py(rings, px, py) for px, py, _ in pts] == got


def test_extent_anchor_is_inside(spark):
    rings = _square_with_hole()
    df = spark.createDataFrame([(1, 0, [[{"lon": x, "lat": y} for x, y in r] for r in rings])],
                               f"boundary_id long, part int, rings {RING_TYPE}")
    row = geo.boundary_extent(df).first()
    assert (row.min_lon, row.min_lat, row.max_lon, row.max_lat) == (0.0, 0.0, 4.0, 4.0)
    assert point_in_rings_py(rings, row.anchor_lon, row.anchor_lat)


def test_point_in_boundary_matches_brute_force(spark, odd_dir):
    got = {r.station_id: r.boundary_id for r in geography.point_in_boundary(spark, odd_dir).collect()}
    polys = [(r.boundary_id, [[(p.lon, p.lat) for p in ring] for ring in r.rings])
             for r in geography.boundary_reproject(spark, odd_dir).collect() if r.rings and r.rings[0]]
    for st in oracle.duckdb_rows("SELECT station_id, latitude, longitude FROM stations", odd_dir).itertuples():
        lat, lon = st.latitude, st.longitude
        ids = [] if (lat is None or lon is None or math.isnan(lat) or math.isnan(lon)) else \
            [b for b, rings in polys if point_in_rings_py(rings, lon, lat)]
        want = min(ids) if ids else None
        assert got[st.station_id] == want, st.station_id


def test_kmeans_recovers_blobs_and_silhouette_matches_numpy(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(0, 0.5, size=(30, 2)) for c in centers])
    m = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "station_id long, features array<double>")
    labels, _ = segments.station_clusters(m, max_k=3)
    lab = {r.station_id: r.cluster_id for r in labels.collect()}
    assert [lab[i] for i in (0, 30, 60)] == [0, 1, 2]
    assert all(lab[i] == i // 30 for i in range(90))
    sil = segments.silhouette(m, labels, block_rows=16).first()
    L = np.array([lab[i] for i in range(90)])
    D = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    s = []
    for i in range(90):
        own = (L == L[i]) & (np.arange(90) != i)
        a = D[i, own].mean()
        b = min(D[i, L == c].mean() for c in set(L) if c != L[i])
        s.append((b - a) / max(a, b))
    assert sil.silhouette == pytest.approx(np.mean(s), rel=1e-9)
    assert (sil.n_points, sil.n_clusters) == (90, 3)
    sampled = segments.silhouette(m, labels, sample_points=45, block_rows=16).first()
    assert sampled.n_points == 45 and abs(sampled.silhouette - np.mean(s)) < 0.05 * abs(np.mean(s))


def test_distances_of_equal_and_close_vectors_are_exact():
    rng = np.random.default_rng(8)
    a = rng.normal(0, 50, (40, 9))
    b = np.vstack([a, a + 1e-7, rng.normal(0, 50, (40, 9)), np.zeros((1, 9))])
    assert segments._distances(a, b) == pytest.approx(np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2)), rel=1e-9, abs=0)


def test_silhouette_deals_out_pairs_of_blocks_by_number(spark):
    # Made-up vectors of 64 stations in 4 blocks, so in 10 pairs of blocks.
    m = spark.range(64).select(F.col("id").alias("station_id"), F.array(F.rand(1), F.rand(2)).alias("features"))
    labels = m.select("station_id", (F.col("station_id") % 2).cast("int").alias("cluster_id"))
    plan = segments.silhouette(m, labels, block_rows=16)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [i#" in plan and ", 10" in plan


def test_station_scan_declared_schema(spark, odd_dir):
    from chargegrid.plans import jobs
    assert jobs.station_scan(spark, odd_dir).schema == schemas.STATIONS
    assert jobs.session_scan(spark, odd_dir).schema == schemas.SESSIONS
