"""Rounding, top-k plans, cell indexes and clustering at their edges, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid import schemas
from chargegrid.functions.geo import point_in_rings_py
from chargegrid.functions.money import quotient_half_up
from chargegrid.operators import geo, kpis, segments
from chargegrid.sources import ingest


def _stations(spark, active: int, total: int):
    rows = spark.range(total).select(F.col("id").alias("station_id"), F.when(F.col("id") < active, "Active").otherwise("Offline").alias("status"), F.lit("Oak").alias("city"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.STATIONS.fields])


def test_shares_are_rounded_once(spark):
    # 1 of 20,001 is 0.00499975 percent.
    none, one = spark.createDataFrame([], schemas.SESSIONS), _stations(spark, 1, 20_001)
    assert kpis.network_summary(one, none).first().station_utilization == 0.0
    assert kpis.status_breakdown(one).first().utilization == 0.0
    assert kpis.overview_kpis(one, none).first().station_utilization == 0.0
    assert kpis.city_network_summary(one, none).first().utilization == 0.0
    assert kpis.status_breakdown(_stations(spark, 1, 20_000)).first().utilization == 0.01
    assert kpis.status_breakdown(_stations(spark, 0, 0)).first().utilization == 0.0


def test_quotients_round_half_away_from_zero(spark):
    rows = [(1.0, 8, 0.13), (-1.0, 8, -0.13), (0.0049999999, 1, 0.0), (2.0, 3, 0.67), (5.0, 0, None)]
    got = spark.createDataFrame(rows, "a double, b long, want double").select(quotient_half_up(F.col("a"), F.col("b")), "want").collect()
    assert all(a == b for a, b in got)


def test_latest_sessions_are_limited_before_the_shuffle(spark):
    # Ids come in copies, in many partitions.
    table = spark.range(0, 3000, 1, 9).select(*[
        (F.floor(F.col("id") / 2) if f.name == "session_id" else F.lit(None) if "date" in f.name else F.floor(F.col("id") / 2) * 2).cast(f.dataType).alias(f.name)
        for f in schemas.SESSIONS.fields])
    for n in (100, 1000, 1200):
        got = kpis.latest_sessions(table, n)
        assert [(r["rank"], r.session_id) for r in got.orderBy("rank").collect()] == [(i + 1, 1499 - i) for i in range(n)]
    for job in (kpis.latest_sessions(table), kpis.energy_cost_fit(table)):
        plan = job._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")  # the innermost limit stands below every exchange
    fit = kpis.energy_cost_fit(table).first()
    assert (fit.slope, fit.n_points) == (pytest.approx(1.0), 1000)


def test_stations_without_a_key_are_set_aside(spark):
    table = _stations(spark, 3, 6).withColumn("station_id", F.when(F.col("station_id") > 3, None).when(F.col("station_id") == 1, 2).otherwise(F.col("station_id")).cast("long"))
    table = table.withColumn("name", F.monotonically_increasing_id().cast("string"))
    accepted, quarantine = ingest.split_station_keys(table)
    assert sorted(r.station_id for r in accepted.collect()) == [0, 3]
    assert sorted((r.reason, r.station_id) for r in quarantine.collect()) == [("conflicting_station_id", 2)] * 2 + [("null_station_id", None)] * 2


def test_cells_decide_like_whole_rings(spark):
    rng = np.random.default_rng(5)

    def ring(x, y, size, n):
        turn = np.linspace(0, 2 * np.pi, n, endpoint=False)
        r = size * rng.uniform(0.6, 1, n)
        points = [(float(x + a), float(y + b)) for a, b in zip(r * np.cos(turn), r * np.sin(turn), strict=True)]
        return [*points, points[0]]

    shapes = [(i, [ring(x, y, 0.4, 60), *([ring(x, y, 0.1, 9)] if i % 2 else [])]) for i, (x, y) in enumerate(rng.uniform(-1, 1, (6, 2)))]
    shapes.append((9, [[(0.0, 0.0), (0.5, 0.0), (0.5, 0.5), (0.0, 0.5), (0.0, 0.0)]]))  # edges along cell borders
    table = geo.with_bbox(spark.createDataFrame(shapes, "boundary_id long, rings array<array<struct<lon double, lat double>>>"))
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-1.5, 1.5, (1500, 2)))]
    points += [(2000 + i * 20 + j, i * 0.05, j * 0.05) for i in range(12) for j in range(12)]
    asked = spark.createDataFrame(points, "station_id long, longitude double, latitude double")
    got = {r.station_id: r.boundary_id for r in geo.point_in_boundary(asked, table, 0.05).collect()}
    assert got == {i: min((b for b, rings in shapes if point_in_rings_py(rings, x, y)), default=None) for i, x, y in points}
    cells = geo.boundary_cells(table, 0.05)
    whole = sum(len(r) - 1 for _, rings in shapes for r in rings) / len(shapes)
    assert cells.where("edges is null").count() > 100
    assert cells.where("edges is not null").select(F.avg(F.aggregate("edges", F.lit(0), lambda a, r: a + F.size(r)))).first()[0] < whole / 4


@pytest.mark.parametrize("vectors", [[[0.0, 1.0]] * 6, [[0.0, 1.0]] * 3 + [[5.0, 1.0]] * 3, [[float(i), 0.0] for i in range(5)]])
def test_every_label_is_used(spark, vectors):
    matrix = spark.createDataFrame(list(enumerate(vectors)), "station_id long, features array<double>")
    labels, centers = segments.station_clusters(matrix)
    got = {r.station_id: r.cluster_id for r in labels.collect()}
    assert sorted(set(got.values())) == [0, 1, 2, 3] and len(centers) == 4
    firsts = [min(i for i in got if got[i] == c) for c in range(4)]
    assert firsts == sorted(firsts)
    for i, v in enumerate(vectors):
        apart = [np.linalg.norm(np.subtract(v, c)) for c in centers]
        assert apart[got[i]] <= min(apart) + 1e-9


def test_clusters_of_one_station_and_of_none(spark):
    matrix = spark.createDataFrame([(7, [1.0, 2.0])], "station_id long, features array<double>")
    labels, centers = segments.station_clusters(matrix)
    assert [tuple(r) for r in labels.collect()] == [(7, 0)] and centers == [[1.0, 2.0]]
    assert segments.station_clusters(matrix.where("false"))[0].count() == 0
