"""Filters, clamping, name matching, alternatives and consolidation on small rows made up here, with results worked out by hand."""

import datetime as dt
import os

import pytest

from chargegrid import schemas
from chargegrid.operators import consolidate, geo, stations
from chargegrid.session import run_dir
from chargegrid.sources.snapshots import read_snapshot

NOON = dt.datetime(2024, 5, 1, 12)


def _stations(spark, *rows):
    """Station rows from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STATIONS.fieldNames()) for r in rows], schemas.STATIONS)


@pytest.fixture(scope="module")
def town(spark):
    return _stations(
        spark,
        {"station_id": 1, "city": "Elm", "charger_type": "Level 2", "status": "Active", "cluster_id": 0, "total_revenue": 10.0},
        {"station_id": 2, "city": "elm", "charger_type": "CCS", "status": "Active", "cluster_id": 2, "total_revenue": 20.0},
        {"station_id": 3, "city": "Elm", "charger_type": None, "status": None, "cluster_id": 2, "total_revenue": None},
        {"station_id": 4, "city": None, "charger_type": "Level 2", "status": "Active", "cluster_id": None, "total_revenue": 20.01})


def _ids(df):
    return sorted(r.station_id for r in df.collect())


def test_filters_keep_what_was_asked_for(town):
    assert _ids(stations.station_facet_filter(town)) == [1, 2, 3, 4]
    assert _ids(stations.station_facet_filter(town, city="Elm")) == [1, 3]
    assert _ids(stations.station_facet_filter(town, city="Elm", status="Active")) == [1]
    assert _ids(stations.station_multi_filter(town)) == [1, 2, 3, 4]
    assert _ids(stations.station_multi_filter(town, clusters={0, 2})) == [1, 2, 3]
    assert _ids(stations.station_multi_filter(town, chargers={"Level 2", "Unknown"})) == [1, 3, 4]
    assert _ids(stations.station_multi_filter(town, clusters={2}, chargers={"Level 2", "Unknown"})) == [3]
    assert _ids(stations.revenue_range_filter(town)) == [1, 2, 3, 4]
    assert _ids(stations.revenue_range_filter(town, lo=10, hi=20)) == [1, 2]
    assert _ids(stations.revenue_range_filter(town, hi=0)) == [3]


def test_new_labels_replace_old_ones_by_key(spark, town):
    labels = spark.createDataFrame([(1, 7), (3, 8), (99, 9)], "station_id long, cluster_id int")
    got = stations.cluster_writeback(town, labels)
    assert got.columns == town.columns
    assert {r.station_id: (r.cluster_id, r.city) for r in got.collect()} == {1: (7, "Elm"), 2: (2, "elm"), 3: (8, "Elm"), 4: (None, None)}


def test_meter_values_move_to_the_nearest_bound(spark, town):
    sessions = spark.createDataFrame([
        (1, 1, 3.0, 500.0, 1.0, NOON), (2, 1, 45.0, 20.0, 1.0, None), (3, 2, 121.0, 60.0, None, NOON), (4, 3, 9.0, None, 1.0, NOON),
        (5, 99, None, 1.0, 1.0, NOON), (6, None, 50.0, 60.0, 1.0, NOON), (6, None, 50.0, 60.0, 1.0, NOON)], schemas.SESSIONS)
    got = stations.session_clamp(sessions, town).collect()
    assert sorted((r.session_id, r.energy_consumed_kwh, r.duration_min, r.was_clamped) for r in got) == [
        (1, 4.0, 480.0, True), (2, 45.0, 20.0, False), (3, 120.0, 60.0, True), (4, 10.0, None, True), (5, None, 5.0, True), (6, 50.0, 60.0, False)]


def test_city_names_find_their_boundary(spark):
    cities = spark.createDataFrame([(" alder bay ",), ("Elm",), ("Oak",), ("100%",), ("Nowhere",), (None,), ("Elm",)], "city string")
    boundaries = spark.createDataFrame([
        (9, "ELM", "City of Elm"), (5, None, "elm"), (7, "ALDER BAY", None), (4, " Alder Bay", "x"), (3, "OAKLAND", None), (2, None, "Oak Hill"),
        (1, "1000 PINES", None)], "boundary_id long, cdtfa_city string, name string")
    got = {r.city: (r.boundary_id, r.match_kind) for r in geo.boundary_name_match(cities, boundaries).collect()}
    assert got == {" alder bay ": (4, "exact"), "Elm": (9, "exact"), "Oak": (3, "contains"), "100%": (None, "none"), "Nowhere": (None, "none")}


def test_consolidation_records_all_that_it_changes(spark):
    network = _stations(spark, {"station_id": 1, "name": "a"}, {"station_id": 2, "name": "a"}, {"station_id": 3, "name": "b", "session_count": 9})
    sessions = spark.createDataFrame([
        (10, 2, 5.0, 30.0, 1.25, NOON), (10, 2, 5.0, 30.0, 1.25, NOON), (11, 1, 5.0, 30.0, 1.25, NOON),  # one charge, loaded again
        (12, 1, 5.0, 30.0, 2.0, None), (13, 1, 5.0, 30.0, 2.0, None),  # without a time, two charges
        (14, None, 5.0, 30.0, 1.0, NOON), (15, 99, 5.0, 30.0, 1.0, NOON)], schemas.SESSIONS)
    folder = run_dir(spark, "tests")
    got = {tuple(r) for r in consolidate.network_consolidate(network, sessions, folder).collect()}
    assert got == {(1, 1, 1, 3, 15.0, 5.25), (3, 0, 0, 0, 0.0, 0.0)}

    def written(name, *columns):
        return sorted(tuple(r) for r in read_snapshot(spark, os.path.join(folder, name)).select(*columns).collect())

    assert written("merged_stations", "station_id", "kept_station_id") == [(2, 1)]
    assert written("removed_sessions", "session_id", "kept_session_id") == [(11, 10)]
    assert written("quarantine", "session_id", "reason") == [(14, "null_station_id"), (15, "unknown_station_id")]
    assert written("charging_sessions", "session_id", "station_id", "reloads") == [(10, 1, 1), (12, 1, 0), (13, 1, 0)]
    assert written("stations", "station_id", "name", "session_count") == [(1, "a", 3), (3, "b", 0)]
