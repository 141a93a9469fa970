"""Backtest and city outlook obey their laws on the smallest tables, with small forests."""

import pytest
from pyspark.sql import functions as F

from chargegrid.plans import forecasting, jobs


def test_backtest_covers_the_first_holdout_week(spark, small_dir):
    got = forecasting.forecast_backtest(spark, small_dir, n_trees=5)
    first = forecasting.forecast_fit(spark, small_dir, n_trees=5).where("target = 'sessions'")
    eligible = forecasting.forecast_eligible(spark, small_dir).count()
    assert eligible and got.count() == 7 * eligible
    one = {(r.station_id, r.forecast_day): r for r in got.where("step = 1").collect()}
    known = {(r.station_id, r.session_day): r for r in first.collect() if (r.station_id, r.session_day) in one}
    assert len(known) == eligible
    for at, r in known.items():
        assert one[at].sessions == pytest.approx(max(r.predicted, 0.0)) and one[at].actual_sessions == r.actual


def test_outlook_adds_up_to_the_forecast(spark, small_dir):
    got = forecasting.demand_outlook(spark, small_dir, n_trees=5).collect()
    ahead = forecasting.forecast_recursive(spark, small_dir, n_trees=5).join(jobs.station_scan(spark, small_dir), "station_id", "left_semi")
    sessions, energy, stations = ahead.agg(F.sum("sessions"), F.sum("energy"), F.countDistinct("station_id")).first()
    assert sum(r.stations for r in got) == stations
    assert sum(r.next_sessions for r in got) == pytest.approx(sessions) and sum(r.next_energy for r in got) == pytest.approx(energy)
    assert all(r.session_change == pytest.approx(r.next_sessions - r.last_sessions) for r in got)
