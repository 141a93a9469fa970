"""Results that jobs store beside what they return: models, rejections and streams that start empty."""

import os

import pytest
from pyspark.sql import functions as F

from chargegrid import schemas
from chargegrid.plans import forecasting, jobs
from chargegrid.session import run_dir
from chargegrid.sources import tables
from chargegrid.streaming import sessions as ss


def test_forecasts_without_an_eligible_station(spark, small_dir):
    root = run_dir(spark, "tests")
    few = tables.session_scan(spark, small_dir).where("session_date < '2026-01-05'")
    assert forecasting.run_forecast_training(spark, few, root, n_trees=2).count() == 0
    weekly = forecasting.run_forecast_publish(spark, few, root).collect()
    assert len(weekly) == 7 and all(r.sessions == 0 and r.energy == 0 for r in weekly)


def test_requests_without_candidates_are_recorded(spark):
    good, bad = (1, 37.0, -122.0, 0.3, 1.0, "Active"), (None, 37.0, -122.0, 0.3, 1.0, "Active")
    rows = [(1, 37.0, -122.0, 50.0, 3.0, [good]), (2, 37.0, -122.0, 50.0, 3.0, []), (3, 37.0, -122.0, 50.0, 3.0, [bad])]
    out = run_dir(spark, "tests")
    kept = jobs.run_candidate_conform(spark, spark.createDataFrame(rows, schemas.REQUESTS), out)
    assert {r.request_id for r in kept.collect()} == {1}
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert {(r.request_id, r.reject_reason) for r in rejected} == {(2, "no_candidates"), (3, "no_candidates")}


def test_first_stream_batch_of_unknown_stations(spark, small_dir):
    batch = tables.session_scan(spark, small_dir).limit(5)
    nobody = spark.createDataFrame([(-1,)], "station_id long")
    folder = ss.SessionStore(run_dir(spark, "tests"))
    assert ss.ingest_batch(spark, batch, 0, folder, nobody).count() == 0
    everybody = batch.select("station_id").distinct()
    later = tables.session_scan(spark, small_dir).join(everybody, "station_id", "left_semi").limit(5)
    assert ss.ingest_batch(spark, later, 1, folder, everybody).count() > 0


def test_replayed_batches_count_once(spark, small_dir):
    stations, sessions = tables.station_scan(spark, small_dir), tables.session_scan(spark, small_dir)
    store_ = ss.SessionStore(run_dir(spark, "tests"))
    for batch_id, part in ((0, 0), (1, 1), (1, 1), (2, 2), (3, 0), (3, 0)):  # batches 1 and 3 are replayed; 3 repeats 0's rows
        new = ss.ingest_batch(spark, sessions.where(f"session_id % 3 = {part}"), batch_id, store_, stations)
        ss.update_totals(spark, store_, new, batch_id, stations)
    names = ["station_id", "session_count", "total_energy", "total_revenue"]
    once = stations.select("station_id").join(sessions.dropDuplicates(["session_id"]), "station_id", "left").groupBy("station_id").agg(
        F.count("session_id"), F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)), F.coalesce(F.sum("cost"), F.lit(0.0)))
    found = {r[0]: r[1:] for r in ss.station_table(spark, store_.root).select(*names).collect()}
    expected = {r[0]: r[1:] for r in once.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], abs=0.006) for k in found)
    last = ss.ingest_batch(spark, sessions.limit(0), 4, store_, stations)
    assert last.count() == 0


def test_busy_station_is_split_in_the_billing_audit(spark, small_dir):
    plan = jobs.session_billing_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan
