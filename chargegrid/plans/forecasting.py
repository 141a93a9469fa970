"""Forecast jobs: train per-station models, forecast the next week and publish it.

``forecast_training`` builds the daily features, fits one forest per station
and target, stores the models and a metrics report under a UTC run stamp.
``forecast_publish`` loads the latest stored models, forecasts 7 days per
station, sums them into a weekly forecast and stores it with its peak day.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from chargegrid.operators import forecast as fc
from chargegrid.operators import timeseries as ts
from chargegrid.session import run_dir, shared_root
from chargegrid.sources import store, tables
from chargegrid.sources.snapshots import read_snapshot, write_snapshot


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Where reports and models of the tables under ``data_dir`` are kept."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "store", key)


def _features(spark, data_dir):
    return ts.forecast_features(tables.session_scan(spark, data_dir))


def _daily(spark, data_dir):
    return ts.station_daily(tables.session_scan(spark, data_dir))


def station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def forecast_eligible(spark: SparkSession, data_dir: str, min_days: int = ts.MIN_ACTIVE_DAYS) -> DataFrame:
    return ts.forecast_eligible(_daily(spark, data_dir), min_days)


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_gap_fill(_daily(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.lag_features(ts.daily_gap_fill(_daily(spark, data_dir)))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.rolling_features(ts.daily_gap_fill(_daily(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.calendar_features(ts.daily_gap_fill(_daily(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str, days: int = ts.HOLDOUT_DAYS) -> DataFrame:
    daily = _daily(spark, data_dir)
    return ts.holdout_split(ts.daily_gap_fill(daily), ts.forecast_eligible(daily), days) \
        .select("station_id", "session_day", "is_holdout")


def forecast_fit(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    return fc.forecast_fit(_features(spark, data_dir), n_trees)


def forecast_recursive(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    return fc.fit_and_forecast(_features(spark, data_dir), n_trees)


METRICS_SCHEMA = "station_id long, target string, mae double, rmse double, n_train long, n_holdout long"


def run_forecast_training(spark: SparkSession, sessions: DataFrame, root: str, n_trees: int = fc.N_TREES) -> DataFrame:
    """Fit, store models, score the holdout, store the metrics report; returns the metrics."""
    feats = ts.forecast_features(sessions)
    run_id = store.utc_run_id()
    store.save_forecast_models(fc.fit_models(feats, n_trees), root, run_id)
    models = store.load_forecast_models(spark, root, fc.MODEL_SCHEMA)
    metrics = fc.forecast_metrics(fc.predict_holdout(feats, models), feats.select("station_id", "is_holdout"))
    store.save_report(metrics, root, "forecast_metrics", run_id)
    return store.load_report(spark, root, "forecast_metrics", METRICS_SCHEMA, run_id).drop("run_id")


def forecast_training(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    return run_forecast_training(spark, tables.session_scan(spark, data_dir), store_root(spark, data_dir), n_trees)


WEEKLY_SCHEMA = "weekday int, day_name string, sessions long, energy double"


def run_forecast_publish(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Forecast 7 days from the latest stored models, store weekly totals and the peak."""
    models = store.load_forecast_models(spark, root, fc.MODEL_SCHEMA)
    if models is None:
        models = spark.createDataFrame([], fc.MODEL_SCHEMA)
    daily = ts.station_daily(sessions)
    eligible = ts.forecast_eligible(daily)
    dense = ts.daily_gap_fill(daily.join(eligible.select("station_id"), "station_id", "left_semi"))
    weekly = fc.weekly_forecast(fc.forecast_recursive(dense, models))
    run_id = store.save_report(weekly, root, "weekly_forecast")
    saved = store.load_report(spark, root, "weekly_forecast", WEEKLY_SCHEMA, run_id).drop("run_id")
    store.save_report(fc.forecast_peak(saved), root, "forecast_peak", run_id)
    return saved


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from the stored models of these tables, training them first if none are stored."""
    root = store_root(spark, data_dir)
    if store.load_forecast_models(spark, root, fc.MODEL_SCHEMA) is None:
        forecast_training(spark, data_dir)
    return run_forecast_publish(spark, tables.session_scan(spark, data_dir), root)


def forecast_baseline_comparison(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    """Forest holdout error per station and target next to the same-day-last-week baseline."""
    feats = _features(spark, data_dir)
    return fc.baseline_comparison(fc.forecast_fit(feats, n_trees), fc.seasonal_naive_holdout(feats))


def forecast_backtest(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    """Forecast the week after each station's training days, compare it with what happened and store the errors."""
    feats = _features(spark, data_dir)
    compared = fc.with_actuals(fc.fit_and_forecast(feats, n_trees, after_training=True), feats)
    saved = read_snapshot(spark, write_snapshot(compared, run_dir(spark, "forecast_backtest"), "compared"))
    store.save_report(fc.errors_by_step(saved), store_root(spark, data_dir), "forecast_backtest")
    return saved


def demand_outlook(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    """In which cities charging demand will rise over the next 7 days."""
    feats = _features(spark, data_dir)
    return fc.demand_outlook(feats, fc.fit_and_forecast(feats, n_trees), tables.station_scan(spark, data_dir))
