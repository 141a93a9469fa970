"""Hand-worked cases for the business rules, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chargegrid import schemas
from chargegrid.functions.geo import CALIFORNIA_ALBERS, haversine_km
from chargegrid.operators import kpis, segments, stations, timeseries


def _stations(spark, rows):
    """Station rows from dicts; unspecified columns are null."""
    names = schemas.STATIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.STATIONS)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, schemas.SESSIONS)


@pytest.mark.parametrize("text,price,fee,label", [
    (None, 0.0, 0.0, ""),
    ("Free", 0.0, 0.0, "Free"),
    ("FREE", 0.0, 0.0, "Free"),
    ("n/a", 0.0, 0.0, "n/a"),
    ("1.2.3", 0.0, 0.0, "1.2.3"),
    ("$0.10/kWh", 0.10, 0.0, "$0.10/kWh"),
    ("$0.25/kWh + $1 session fee", 0.25, 1.0, "$0.25/kWh + $1 session fee"),
    ("0.30 per kWh", 0.30, 0.0, "0.30 per kWh"),
    ("-0.05/kWh", -0.05, 0.0, "-0.05/kWh"),
    ("25c/kWh", 25.0, 0.0, "25c/kWh"),
    ("$1,000", 1.0, 0.0, "$1,000"),
    ("Level 2: $0.20/kWh", 2.0, 0.20, "Level 2: $0.20/kWh"),
    ("", 0.0, 0.0, ""),
])
def test_tariff_cases(spark, text, price, fee, label):
    row = stations.tariff_normalize(_stations(spark, [{"station_id": 1, "usage_cost": text}])).first()
    assert (row.price_per_kwh, row.session_fee, row.label) == (pytest.approx(price), pytest.approx(fee), label)


def test_haversine_cases(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (37.7749, -122.4194, 37.3382, -121.8863)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(67.573993, abs=1e-6)
    assert got[0] / 45.0 * 3600 == pytest.approx(8895.594, abs=1e-3)


def test_daily_features_example(spark):
    day = dt.date(2026, 1, 1)
    daily = spark.createDataFrame([(1, day, 2, 2.0), (1, day + dt.timedelta(2), 4, 4.0), (1, day + dt.timedelta(4), 1, 1.0)],
                                  "station_id long, session_day date, daily_sessions long, daily_energy double")
    dense = timeseries.daily_gap_fill(daily)
    lag = {r.session_day: r for r in timeseries.lag_features(dense).collect()}
    roll = {r.session_day: r for r in timeseries.rolling_features(dense).collect()}
    days = [day + dt.timedelta(i) for i in range(5)]
    assert [lag[d].sessions_lag_1 for d in days] == [0, 2, 0, 4, 0]
    assert [roll[d].sessions_roll_3 for d in days] == pytest.approx([0, 2, 1, 2, 4 / 3])
    assert [roll[d].sessions_roll_7 for d in days] == pytest.approx([0, 2, 1, 2, 1.5])
    assert dense.agg(F.sum("daily_sessions")).first()[0] == 7


def test_eligibility_and_holdout(spark):
    start = dt.date(2026, 1, 1)
    rows = [(1, start + dt.timedelta(i * 6), 1, 1.0) for i in range(29)]
    rows += [(2, start + dt.timedelta(i), 1, 1.0) for i in range(30)]
    daily = spark.createDataFrame(rows, "station_id long, session_day date, daily_sessions long, daily_energy double")
    eligible = timeseries.forecast_eligible(daily)
    assert [r.station_id for r in eligible.collect()] == [2]
    split = timeseries.holdout_split(timeseries.daily_gap_fill(daily), eligible)
    counts = {r.is_holdout: r["count"] for r in split.groupBy("is_holdout").count().collect()}
    assert counts == {False: 16, True: 14}


def test_energy_cost_fit_example(spark):
    s = _sessions(spark, [(1, 1, 10.0, 60.0, 3.5, None), (2, 1, 20.0, 60.0, 6.0, None), (3, 1, 40.0, 60.0, 11.0, None)])
    row = kpis.energy_cost_fit(s).first()
    assert (row.slope, row.intercept, row.r2, row.n_points) == (pytest.approx(0.25), pytest.approx(1.0), pytest.approx(1.0), 3)


def test_rating_example(spark):
    st = _stations(spark, [{"station_id": 1, "usage_cost": "$0.25/kWh + $1 session fee"}])
    s = _sessions(spark, [(1, 1, 10.0, 60.0, 3.5, None), (2, 1, 20.0, 60.0, 6.0, None), (3, 1, 40.0, 60.0, 11.01, None)])
    got = {r.session_id: (r.rated_cost, r.cost_differs) for r in stations.session_rating(s, st).collect()}
    assert got == {1: (3.5, False), 2: (6.0, False), 3: (11.0, True)}


def test_idle_station_features_are_zero(spark):
    st = _stations(spark, [{"station_id": 1, "latitude": 1.0, "longitude": 2.0, "charger_type": "CCS"}])
    s = _sessions(spark, [(1, 99, 10.0, 60.0, 3.5, None)])
    row = stations.station_features(st, s).first()
    assert (row.total_sessions, row.avg_energy, row.avg_duration, row.total_energy, row.total_revenue) == (0, 0, 0, 0, 0)


def test_cluster_insights_tie_goes_to_lowest_type(spark):
    feats = spark.createDataFrame([(i, 0.0, 0.0, t, 1, 1.0, 1.0, 1.0, 1.0) for i, t in
                                   enumerate(["Level 2", "CCS", "Level 2", "CCS"])],
                                  "station_id long, latitude double, longitude double, charger_type string, "
                                  "total_sessions long, avg_energy double, avg_duration double, total_energy double, "
                                  "total_revenue double")
    labels = feats.select("station_id", F.lit(0).alias("cluster_id"))
    assert stations.cluster_insights(feats, labels).first().common_charger == "CCS"


def test_cluster_count_rule():
    assert [segments.cluster_count(n) for n in (1, 2, 3, 4, 9)] == [1, 2, 3, 4, 4]


def test_kpi_advice_thresholds(spark):
    k = spark.createDataFrame([(60.0, 0.25, 15.0)], "utilization double, revenue_per_kwh double, energy_per_session double")
    assert sorted(tuple(r) for r in kpis.kpi_advice(k).collect()) == [("action", "optimal"), ("label", "Good")]
    k2 = spark.createDataFrame([(40.0, 0.1, 5.0)], "utilization double, revenue_per_kwh double, energy_per_session double")
    assert [tuple(r) for r in kpis.kpi_advice(k2).collect()] == [
        ("label", "Low"), ("action", "expand_marketing"), ("action", "review_pricing"), ("action", "promote_longer_sessions")]


def test_albers_check_values():
    lon, lat = CALIFORNIA_ALBERS.inverse(0.0, 0.0)
    assert (lon, lat) == (pytest.approx(-120.0, abs=1e-6), pytest.approx(38.016365, abs=1e-6))
    lon, lat = CALIFORNIA_ALBERS.inverse(-212000.0, -24000.0)
    assert (lon, lat) == (pytest.approx(-122.410436, abs=1e-6), pytest.approx(37.776230, abs=1e-6))
    assert not math.isnan(lon)
