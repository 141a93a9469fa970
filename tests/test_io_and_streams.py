"""Round trips of the ingest, load, export, store and streaming jobs on small rows built here."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from chargegrid import schemas
from chargegrid.sources import export, ingest
from chargegrid.streaming import sessions as ss


def _tmp():
    return tempfile.mkdtemp(prefix="chargegrid-test-")


def _session_rows():
    t = dt.datetime(2026, 3, 1, 8, 0, 0)
    return [
        (1, 10, 12.5, 40.0, 3.13, t),
        (2, 10, None, 30.0, None, t + dt.timedelta(days=1)),
        (3, 99, 5.0, 20.0, 1.0, t),                          # unknown station
        (4, 11, -3.0, 9000.0, 0.0, None),                    # raw meter values and no date
        (5, 11, 12.5, 40.0, 3.13, t),                        # reloaded copy of session 1 on another station
    ]


def test_station_ingest_aliases_and_quarantine(spark):
    folder = _tmp()
    raw = os.path.join(folder, "raw.csv")
    # Made-up raw station file: id alias, energy alias, a conflicting key, a repeat and an unreadable number.
    spark.createDataFrame(
        [("1", "A, \"quoted\"", "37.1", "CCS", "12.5", "3"), ("2", "B", "x", "Level 2", None, "1"),
         ("2", "B2", "1.0", "Level 2", "1.0", "1"), ("3", "C", "2.0", None, "2.0", "0"), ("3", "C", "2.0", None, "2.0", "0"),
         (None, "D", "1.0", "CCS", "1.0", "1")],
        "id string, name string, latitude string, charger_type string, total_energy_kwh string, session_count string",
    ).coalesce(1).write.option("header", True).option("escape", '"').csv(raw)
    out = ingest.station_ingest(spark, raw, os.path.join(folder, "out"), fmt="csv")
    rows = {r.station_id: r for r in out.collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].name == 'A, "quoted"' and rows[1].total_energy == 12.5 and rows[1].cluster_id == 0
    assert rows[3].total_revenue == 0.0 and rows[3].charger_type is None
    q = spark.read.parquet(os.path.join(folder, "out", "quarantine"))
    assert sorted(r.reason for r in q.collect()) == ["conflicting_station_id", "conflicting_station_id", "null_station_id"]
    assert out.columns == schemas.STATIONS.fieldNames()


def test_session_ingest_is_idempotent(spark):
    folder = _tmp()
    raw = spark.createDataFrame(_session_rows() + [_session_rows()[0]], schemas.SESSIONS)
    st = spark.createDataFrame([(10,), (11,)], "station_id long")
    table, quar = os.path.join(folder, "t"), os.path.join(folder, "q")
    first = sorted(r.session_id for r in ingest.session_ingest(spark, raw, st, table, quar).collect())
    second = sorted(r.session_id for r in ingest.session_ingest(spark, raw, st, table, quar).collect())
    assert first == second == [1, 2, 4, 5]
    assert [r.session_id for r in spark.read.parquet(quar).collect()] == [3]


def test_table_load_modes(spark):
    folder = _tmp()
    target = os.path.join(folder, "sessions")
    batch = spark.createDataFrame(_session_rows(), schemas.SESSIONS).drop("session_id").repartition(3)
    with pytest.raises(ValueError):
        ingest.table_load(spark, batch, target, "upsert")
    created = ingest.table_load(spark, batch, target, "create")
    assert sorted(r.session_id for r in created.collect()) == [1, 2, 3, 4, 5]
    with pytest.raises(FileExistsError):
        ingest.table_load(spark, batch, target, "create")
    appended = ingest.table_load(spark, batch, target, "append")
    assert sorted(r.session_id for r in appended.collect()) == list(range(1, 11))
    replaced = ingest.table_load(spark, batch, target, "replace")
    assert sorted(r.session_id for r in replaced.collect()) == list(range(11, 16))


def test_csv_exports_round_trip(spark):
    folder = _tmp()
    names = schemas.STATIONS.fieldNames()
    # Made-up text with separators, quotes, line breaks, padding and an empty string.
    row = {"station_id": 1, "name": 'Main, "North"\nLot', "city": "  Padded ", "usage_cost": "", "total_energy": None,
           "session_count": 3}
    st = spark.createDataFrame([tuple(row.get(c) for c in names)], schemas.STATIONS)
    back = export.station_csv_export(st, os.path.join(folder, "st")).first()
    assert back.name == row["name"] and back.city == row["city"] and back.usage_cost == ""
    assert back.state is None and back.total_energy_kwh == 0.0 and back.total_revenue == 0.0
    se = spark.createDataFrame(_session_rows(), schemas.SESSIONS)
    rows = export.session_csv_export(se, os.path.join(folder, "se")).collect()
    assert [r.session_id for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].session_date == "2026-03-01 08:00:00" and rows[3].session_date is None


def test_session_stream_restart_duplicates_and_late_rows(spark):
    folder = _tmp()
    source, root = os.path.join(folder, "src"), os.path.join(folder, "out")
    rows = _session_rows()
    late = (6, 10, 1.0, 5.0, 0.5, dt.datetime(2026, 3, 1, 9, 0, 0))   # arrives after later days
    batches = [rows[:2], rows[2:], [rows[0], late]]
    st = spark.createDataFrame([(10,), (11,)], "station_id long")
    for i, b in enumerate(batches[:2]):
        spark.createDataFrame(b, schemas.SESSIONS).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    ss.start_session_pipeline(spark, source + "/*/*.parquet", root, stations=st, daily=True, windows=True,
                              totals=True).awaitTermination()
    spark.createDataFrame(batches[2], schemas.SESSIONS).coalesce(1).write.parquet(os.path.join(source, "b2"))
    ss.start_session_pipeline(spark, source + "/*/*.parquet", root, stations=st, daily=True, windows=True,
                              totals=True).awaitTermination()
    assert sorted(r.session_id for r in ss.session_table(spark, root).collect()) == [1, 2, 4, 5, 6]
    daily = {(r.station_id, r.session_day): (r.daily_sessions, r.daily_energy) for r in ss.daily_table(spark, root).collect()}
    assert daily[(10, dt.date(2026, 3, 1))] == (2, 13.5)
    totals = {r.station_id: (r.session_count, r.total_energy, r.total_revenue)
              for r in ss.station_table(spark, root).collect()}
    assert totals == {10: (3, 13.5, 3.63), 11: (2, 9.5, 3.13)}
    win = {(r.station_id, r.window_start): r.sessions for r in ss.window_table(spark, root).collect()}
    assert win[(10, dt.datetime(2026, 3, 1))] == 3 and win[(10, dt.datetime(2026, 2, 23))] == 2


def test_boundary_load_from_geojson_lines(spark):
    import json

    from chargegrid.functions.geo import CALIFORNIA_ALBERS
    from chargegrid.plans.geography import run_boundary_load

    folder = _tmp()
    src = os.path.join(folder, "cities.geojsonl")
    square = [[[-1000.0, -1000.0], [1000.0, -1000.0], [1000.0, 1000.0], [-1000.0, 1000.0], [-1000.0, -1000.0]]]
    # Made-up features: a polygon, a two-part multipolygon, an open ring and a ring that is too short.
    features = [
        {"type": "Feature", "id": 1, "properties": {"CDTFA_CITY": "ALDER BAY", "NAME": "Alder Bay"},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "id": 2, "properties": {"NAME": "Two Parts"},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, [[[p[0] + 5000, p[1]] for p in square[0]]]]}},
        {"type": "Feature", "id": 3, "properties": {"NAME": "Open"},
         "geometry": {"type": "Polygon", "coordinates": [square[0][:-1]]}},
        {"type": "Feature", "id": 4, "properties": {"NAME": "Short"},
         "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]}},
    ]
    with open(src, "w") as fh:
        for f in features:
            fh.write(json.dumps(f) + "\n")
    out = run_boundary_load(spark, src, os.path.join(folder, "out"))
    rows = {(r.boundary_id, r.part): r for r in out.collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 1)]
    assert rows[(1, 0)].cdtfa_city == "ALDER BAY" and rows[(2, 1)].name == "Two Parts"
    lon, lat = CALIFORNIA_ALBERS.inverse(-1000.0, -1000.0)
    assert rows[(1, 0)].rings[0][0].lon == pytest.approx(lon) and rows[(1, 0)].rings[0][0].lat == pytest.approx(lat)
    q = {r.boundary_id: r.quarantine_reason for r in spark.read.parquet(os.path.join(folder, "out", "quarantine")).collect()}
    assert q == {3: "outer_ring_not_closed", 4: "outer_ring_too_short"}


def test_a_stream_batch_writes_one_file_a_day(spark):
    folder = _tmp()
    # Made-up sessions: every source file has rows of all 40 days.
    rows = [(i, 10, 1.0, 5.0, 0.5, dt.datetime(2026, 3, 1) + dt.timedelta(days=i % 40)) for i in range(2000)]
    spark.createDataFrame(rows, schemas.SESSIONS).repartition(4).write.parquet(os.path.join(folder, "src"))
    root = os.path.join(folder, "out")
    ss.start_session_pipeline(spark, os.path.join(folder, "src"), root, windows=True).awaitTermination()
    assert ss.session_table(spark, root).count() == 2000
    for table, days in ((ss.SessionStore(root).sessions, 40), (ss.SessionStore(root).daily, 40), (ss.SessionStore(root).windows, 46)):
        assert sum(f.endswith(".parquet") for _, _, files in os.walk(table) for f in files) == days


def test_a_stream_batch_is_not_read_back_without_need(spark, monkeypatch):
    folder, asked = _tmp(), []
    touched = ss._touched_days
    monkeypatch.setattr(ss, "_touched_days", lambda rows: asked.append(rows) or touched(rows))
    # Made-up sessions in one file, so in one batch.
    rows = [(i, 10, 1.0, 5.0, 0.5, dt.datetime(2026, 3, 1 + i)) for i in range(3)]
    spark.createDataFrame(rows, schemas.SESSIONS).coalesce(1).write.parquet(os.path.join(folder, "src"))
    ss.start_session_pipeline(spark, os.path.join(folder, "src"), os.path.join(folder, "out")).awaitTermination()
    assert len(asked) == 1
    assert ss.session_table(spark, os.path.join(folder, "out")).count() == 3
